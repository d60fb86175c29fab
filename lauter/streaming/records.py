"""Streaming jobs that process raw records on arrival."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lauter import files
from lauter.functions.text import is_missing
from lauter.functions.time import hour_start
from lauter.plans.layers import MedallionPipeline
from lauter.plans.live_counts import INITIAL_BATCH_ID, StreamingCounts
from lauter.plans.merge import REPLACES_COLUMN, merge_by_key, write_upserts
from lauter.session import settings
from lauter.storage.sinks import write_single_file
from lauter.streaming.runner import StreamRunner


def stream_bronze_to_gold(
    pipeline: MedallionPipeline,
    runner: StreamRunner,
    compact_every: int = 100,
    max_file_rows: int = 5_000_000,
) -> StreamingQuery:
    """Incrementally update silver and gold to match a batch run over all bronze records.

    Records are deduplicated by id, keeping the lowest ``ingest_seq`` regardless of arrival order. An index stored
    with the checkpoint tracks the retained records and the ones they replace. Gold is updated from those deltas
    without scanning silver, so this job must be silver's only writer. New ids only append files, which are
    compacted every ``compact_every`` batches. Both layers exist as empty tables until the first record arrives.
    """
    if pipeline.schema is None:
        raise ValueError("a stream needs a declared schema")
    spark = pipeline.silver.spark
    silver = pipeline.silver
    key = struct(*pipeline.cleaning.key)
    records = pipeline.bronze.record_stream(pipeline.schema)
    state_path = f"{runner.checkpoint}/listings"
    counts = StreamingCounts(
        spark,
        state_path,
        pipeline.gold_path,
        pipeline.count_keys,
        pipeline.count_name,
        silver.keys,
        records.schema,
    )

    def to_change_records(df: DataFrame) -> DataFrame:
        return df.select(
            to_json(key).alias("id"),
            bitwise_not("ingest_seq").alias("message_id"),
            lit(None).cast("timestamp_ntz").alias("changed_at"),
            lit(False).alias("is_deleted"),
            *counts.groups.fields,
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_replay = files.exists(
            spark, start_marker := f"{state_path}/begun/{batch_id}"
        )
        files.touch(spark, start_marker)
        with files.scratch_folder(spark) as scratch_dir:
            cleaned_df = files.materialize(pipeline.cleaning(batch_df), scratch_dir)
            counts.advance(batch_id, to_change_records(cleaned_df))
            if is_replay:
                # A replayed batch may be partially written, and only reading silver shows which rows are there.
                merge_by_key(silver, cleaned_df, key, bitwise_not("ingest_seq"))
            else:
                old_keys = when(
                    isnotnull("replaced"),
                    struct(*(f"replaced.{name}" for name in silver.keys)),
                )
                merged_df = counts.groups.merged_in(batch_id).select(
                    col("id").alias("_won"), old_keys.alias(REPLACES_COLUMN)
                )
                write_upserts(
                    silver,
                    cleaned_df.join(merged_df, to_json(key) == col("_won")).drop(
                        "_won"
                    ),
                    key,
                )
        if (batch_id + 1) % compact_every == 0:
            silver.compact(batch_df.schema, max_file_rows)
        counts.publish()

    if not counts.has_started():
        silver.create()
        silver.recover()
        if silver.stored_columns():
            counts.advance(
                INITIAL_BATCH_ID,
                to_change_records(pipeline.cleaning(silver.read(records.schema))),
            )
        counts.publish()
    return runner.each_batch(records, upsert_batch)


def compute_hourly_quality(records: DataFrame, alert_percent: int = 5) -> DataFrame:
    """Count total, missing-id, missing-country and late records per arrival hour, and add an ``alert`` flag."""
    return (
        records.groupBy(hour_start("landed_at").alias("hour_start"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_missing("id")).alias("n_no_id"),
            count_if(is_missing("country")).alias("n_no_country"),
            count_if(col("landed_at").cast("date") > col("snapshot_date")).alias(
                "n_late"
            ),
        )
        .withColumn(
            "alert",
            100 * greatest("n_no_id", "n_no_country") > alert_percent * col("n_rows"),
        )
    )


def monitor_quality(
    records: DataFrame, path: str, runner: StreamRunner, alert_percent: int = 5
) -> StreamingQuery:
    """Overwrite the hourly quality table after each micro-batch. State and output hold one row per hour."""
    hourly_df = compute_hourly_quality(records, alert_percent)
    # Partial aggregation leaves few rows to shuffle, so more partitions would only add state store overhead.
    with settings(records.sparkSession, {"spark.sql.shuffle.partitions": "2"}):
        return runner.each_batch(
            hourly_df, lambda batch_df, _: write_single_file(batch_df, path), "complete"
        )
