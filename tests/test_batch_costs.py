"""Tests that read and shuffle costs stay low for small batches, regardless of the existing table size."""

import json
from datetime import date, datetime

from pyspark.sql.functions import col, lit, struct, to_json

from lauter.operators.walks import Walks
from lauter.plans.ingest import get_feed_snapshot_table, land_complete_crawls
from lauter.plans.latest import LatestStateTable
from lauter.plans.layers import MedallionPipeline
from lauter.plans.live_counts import StreamingCounts
from lauter.sources.paged import RESPONSE_SCHEMA
from lauter.storage.bronze import BronzeTable
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.sinks import append_rows
from lauter.streaming import pages, records
from lauter.streaming.runner import StreamRunner
from tests.helpers import to_multiset, measured

STORED_ROW_COUNT = 500_000


def changes(spark, count: int, message_id: int, country: str):
    return spark.range(0, count, 1, 4).select(
        col("id").cast("string"),
        lit(message_id).cast("bigint").alias("message_id"),
        lit(datetime(2025, 5, 1).isoformat()).cast("timestamp_ntz").alias("changed_at"),
        lit(False).alias("is_deleted"),
        lit(country).alias("country"),
    )


def test_latest_state_merge_does_not_read_existing_rows(spark, tmp_path):
    state = LatestStateTable(spark, str(tmp_path / "latest"), ["country"])
    state.merge(0, changes(spark, 1000, 0, "A"))
    with measured(spark) as metrics:
        state.merge(1, changes(spark, 10, 1, "B"))
    assert metrics["rows_read"] <= 10
    assert to_multiset(state.read().select("country")) == {("A",): 990, ("B",): 10}


def test_streaming_counts_read_only_pages_with_changed_ids(spark, tmp_path):
    counts = StreamingCounts(
        spark, str(tmp_path / "state"), str(tmp_path / "gold"), ["country"]
    )
    counts.advance(0, changes(spark, STORED_ROW_COUNT, 0, "A"))
    with measured(spark) as metrics:
        counts.advance(1, changes(spark, 10, 1, "B"))
        counts.publish()
    assert metrics["rows_read"] < STORED_ROW_COUNT / 20
    assert to_multiset(counts.gold()) == to_multiset(
        [("A", STORED_ROW_COUNT - 10), ("B", 10)]
    )


def test_incremental_batch_avoids_full_silver_scan(spark, table, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "bronze"))
    silver = PartitionedTable(spark, str(tmp_path / "silver"))
    pipeline = MedallionPipeline(
        bronze,
        silver,
        str(tmp_path / "gold"),
        count_keys=["country"],
        schema="id string, country string",
    )
    line = to_json(struct("id", lit("A").alias("country")))
    runner = StreamRunner(str(tmp_path / "checkpoint"))
    bronze.append(
        spark.range(100_000).select(
            col("id").alias("ingest_seq"), line.alias("raw_line")
        )
    )
    records.stream_bronze_to_gold(pipeline, runner).awaitTermination()
    new_rows = [
        (200_000 + i, json.dumps({"id": 99_997 + i, "country": "B"})) for i in range(5)
    ]
    bronze.append(table("ingest_seq bigint, raw_line string", new_rows))
    with measured(spark) as metrics:
        records.stream_bronze_to_gold(pipeline, runner).awaitTermination()
    assert metrics["rows_read"] < 100_000 / 5
    assert (
        to_multiset(pipeline.gold())
        == to_multiset(silver.read().groupBy("country").count())
        == to_multiset([("A", 100_000), ("B", 2)])
    )


def test_ingesting_small_feed_does_not_shuffle_bodies_of_other_feeds(
    spark, table, tmp_path
):
    bronze = get_feed_snapshot_table(spark, str(tmp_path / "bronze"))
    inbox = str(tmp_path / "inbox")
    day = date(2025, 5, 1)

    def ingest_and_measure_shuffle(responses_df) -> int:
        append_rows(responses_df, inbox)
        stream_df = spark.readStream.schema(RESPONSE_SCHEMA).parquet(inbox)
        runner = StreamRunner(str(tmp_path / "checkpoint"))
        with measured(spark) as metrics:
            pages.ingest_complete_walks(
                stream_df, str(tmp_path / "held"), bronze, runner, feed_groups=1
            ).awaitTermination()
        return metrics["shuffle_bytes"]

    body_expr = "if(id < 2000, to_json(transform(sequence(1, 30), n -> md5(concat(id, '/', n)))), '[]') AS body"
    request_exprs = (
        "1L AS feed_id",
        f"DATE '{day}' AS run_date",
        "int(id) AS page",
        "1 AS attempt",
        "200 AS http_status",
    )
    large_feed_bytes = ingest_and_measure_shuffle(
        spark.range(1, 2001).selectExpr(*request_exprs, body_expr)
    )
    small_feed_bytes = ingest_and_measure_shuffle(
        table(
            RESPONSE_SCHEMA,
            [(2, day, 1, 1, 5, 1, 200, "[1]"), (2, day, 2, 1, 5, 1, 200, "[]")],
        )
    )
    assert small_feed_bytes < large_feed_bytes / 100
    assert to_multiset(bronze.line_counts("feed_id")) == to_multiset(
        [(1, 1999 * 30), (2, 1)]
    )


def test_land_complete_crawls_counts_only_crawled_feeds(spark, table, tmp_path):
    bronze = get_feed_snapshot_table(spark, str(tmp_path / "bronze"))
    day = date(2025, 5, 1)
    position_exprs = (
        "1L AS feed_id",
        f"DATE '{day}' AS run_date",
        "int(id) AS page",
        "0 AS pos",
    )
    bronze.land(spark.range(5000).selectExpr(*position_exprs, "'{}' AS raw_line"))
    crawls = Walks.of(
        table(
            RESPONSE_SCHEMA,
            [(2, day, 1, 1, 5, 1, 200, "[1]"), (2, day, 2, 1, 5, 1, 200, "[]")],
        )
    )
    landing_log = PartitionedTable(spark, str(tmp_path / "log"), ["run_date"])
    with measured(spark) as metrics:
        land_complete_crawls(crawls, bronze, day, landing_log)
    assert metrics["rows_read"] < 100
    assert landing_log.read().select(
        "feed_id", "outcome", "bronze_records"
    ).collect() == [(2, "landed", 1)]
