"""Streaming jobs for the change data capture (CDC) feed."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lauter.files import materialize, scratch_folder
from lauter.functions import json
from lauter.functions.time import to_epoch_seconds
from lauter.operators import changes
from lauter.plans.latest import LatestStateTable
from lauter.plans.live_counts import StreamingCounts
from lauter.schema import as_struct
from lauter.storage.layout import load_partition_dirs, write_folders
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.sinks import write_single_file
from lauter.storage.state import BatchState
from lauter.streaming.runner import StreamRunner

HOURLY_SCHEMA = "hour_start timestamp_ntz, country string, n_upserts bigint, n_deletes bigint, n_late bigint"
SEEN_PERIOD = timedelta(hours=6)


def foreach_deduplicated_batch(
    messages: DataFrame, handler: Callable[[DataFrame, int], None], runner: StreamRunner
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, deduplicated by message ID across the stream's full history.

    A watermark would miss old duplicates or drop late originals, and without one the state store would
    grow unbounded. Seen IDs are instead stored in a table under the checkpoint, partitioned by publish
    period. Duplicates share a period, so each batch reads only the partitions its messages fall in.
    """
    spark = messages.sparkSession
    seen_table = PartitionedTable(
        spark, f"{runner.checkpoint}/seen_messages", ("period",), layout="per_task"
    )

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(
            "period",
            floor(to_epoch_seconds("published_at") / SEEN_PERIOD.total_seconds()),
        )
        seen_ids = seen_table.matching(batch, "message_id bigint, batch bigint").where(
            col("batch") < batch_id
        )
        duplicate_ids = seen_ids.join(
            batch.select("message_id").distinct(), "message_id", "semi"
        )
        with scratch_folder(spark) as tmp_dir:
            new_df = materialize(
                changes.deduplicate_messages(batch).join(
                    duplicate_ids, "message_id", "anti"
                ),
                tmp_dir,
            )
            seen_table.append(
                new_df.select(
                    "message_id", "period", lit(batch_id).cast("bigint").alias("batch")
                )
            )
            handler(new_df.drop("period"), batch_id)

    return runner.each_batch(messages, deduplicate_batch)


def land_messages(
    messages: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append each message exactly once as a JSON line, partitioned by ``publish_date``.

    Each batch overwrites its own subpartition, so replays are idempotent.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partition_cols = {
            "publish_date": changes.publish_date(),
            "batch": lit(batch_id),
        }
        lines = batch.withColumns(partition_cols).select(
            *partition_cols, json.encode(*batch.columns).alias("value")
        )
        write_folders(
            lines, path, list(partition_cols), replace=True, file_format="text"
        )

    return foreach_deduplicated_batch(messages, write_batch, runner)


def read_landed_messages(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the messages written by ``land_messages``, including their ``publish_date``."""
    reader = spark.read.format("json").schema(
        StructType([*schema, *as_struct("publish_date date")])
    )
    return load_partition_dirs(spark, reader, path).drop("batch")


def upsert_latest_state(
    messages: DataFrame, table: LatestStateTable, runner: StreamRunner
) -> StreamingQuery:
    """Merge the latest valid message for each ID into ``table``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, changes.get_latest_valid_changes(batch, table.fields))

    return runner.each_batch(messages, merge_batch)


def update_live_counts(
    messages: DataFrame, counts: StreamingCounts, runner: StreamRunner
) -> StreamingQuery:
    """Apply each batch's changes to ``counts``, which must already be initialized."""
    return runner.each_batch(
        messages, lambda batch, batch_id: counts.apply(batch_id, batch)
    )


def drop_consecutive_duplicates(
    messages: DataFrame,
    output_path: str,
    state_path: str,
    runner: StreamRunner,
    ttl: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Drop messages that repeat the previous one for their ID, and write the rest to one partition per batch.

    Messages must arrive in publish order. The state holds one content hash per ID seen within
    ``ttl`` of the latest message's timestamp; older IDs are evicted.
    """
    state = BatchState(messages.sparkSession, state_path)

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        if state.has_applied(batch_id):
            return
        last_seen_df = state.read(changes.LAST_SEEN_SCHEMA)
        deduplicated_df = changes.deduplicate_by_content(batch, last_seen_df, ttl)
        deduplicated_df.write.mode("overwrite").parquet(
            f"{output_path}/batch={batch_id}"
        )
        state.advance(batch_id, changes.update_last_seen(batch, last_seen_df, ttl))

    return runner.each_batch(messages, deduplicate_batch)


def count_hourly_changes(
    messages: DataFrame,
    totals: BatchState,
    late_path: str,
    runner: StreamRunner,
    allowed_lateness: timedelta = timedelta(hours=2),
    publish_path: str | None = None,
) -> StreamingQuery:
    """Maintain counts by event hour and country in ``totals``, and write late messages to ``late_path``.

    Lateness is computed per message, since a watermark would make it depend on batch boundaries.
    If ``publish_path`` is set, the counts are also written there as a single file for downstream tools.
    """

    def aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where("is_late").drop("is_late").write.mode("overwrite").parquet(
            f"{late_path}/batch={batch_id}"
        )
        hourly_totals = totals.add(
            batch_id, changes.hourly_counts(batch), ["hour_start", "country"]
        )
        if publish_path:
            write_single_file(hourly_totals, publish_path)

    return foreach_deduplicated_batch(
        changes.with_late_flag(messages, allowed_lateness), aggregate_batch, runner
    )
