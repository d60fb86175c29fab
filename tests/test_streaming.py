"""Check that streaming jobs match batch results despite out-of-order input and replayed micro-batches."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from lauter.operators.changes import LAST_SEEN_SCHEMA
from lauter.operators.fields import parse_fields
from lauter.plans.ingest import get_feed_snapshot_table
from lauter.plans.latest import LatestStateTable
from lauter.plans.layers import MedallionPipeline
from lauter.plans.live_counts import StreamingCounts
from lauter.queries import live_sql
from lauter.schema import RECORD_SCHEMA
from lauter.sources.paged import RESPONSE_SCHEMA
from lauter.sources.tables import load_table
from lauter.storage.bronze import BronzeTable
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.state import BatchState
from lauter.streaming import changes, pages, records
from lauter.streaming.runner import StreamRunner, replay, slices
from tests.helpers import assert_table_matches_sql, assert_matches_sql, to_multiset


@dataclass(frozen=True)
class CrashingStreamRunner(StreamRunner):
    """Stream runner that crashes after writing a micro-batch but before committing it to the checkpoint."""

    def each_batch(self, stream, process_batch, output_mode="append"):
        def process_batch_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        return super().each_batch(stream, process_batch_and_crash, output_mode)


@pytest.fixture
def with_crashes(tmp_path):
    """Run ``job(stream, runner)`` for each input batch, with a crash and restart on every batch after the first."""

    def run_batches(batches: Iterable, job: Callable) -> None:
        checkpoint_path = str(tmp_path / "checkpoint")
        for batch_index, stream in enumerate(batches):
            if batch_index:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    job(
                        stream, CrashingStreamRunner(checkpoint_path)
                    ).awaitTermination()
            job(stream, StreamRunner(checkpoint_path)).awaitTermination()

    return run_batches


@pytest.fixture
def shuffled(spark, odd_dir, tmp_path):
    """Replay a table as two batches in its file's random row order, which also spreads duplicates across batches."""

    def replay_table(table_name: str) -> Iterable:
        df = load_table(spark, odd_dir, table_name).withColumn(
            "arrival", col("_metadata.row_index")
        )
        return (
            stream.drop("arrival")
            for stream in replay(df, "arrival", str(tmp_path / "inbox"), 2)
        )

    return replay_table


def test_messages_land_exactly_once_with_all_fields(
    spark, odd_dir, shuffled, with_crashes, tmp_path
):
    path = str(tmp_path / "bronze")
    with_crashes(
        shuffled("brewery_changes"),
        lambda stream, runner: changes.land_messages(stream, path, runner),
    )
    landed_df = changes.read_landed_messages(
        spark, path, load_table(spark, odd_dir, "brewery_changes").schema
    )
    assert_matches_sql(
        landed_df,
        odd_dir,
        "SELECT DISTINCT *, published_at::DATE AS publish_date FROM brewery_changes",
    )


def test_latest_state_upsert_matches_sql(
    spark, odd_dir, shuffled, with_crashes, tmp_path
):
    state = LatestStateTable(spark, str(tmp_path / "silver"))
    with_crashes(
        shuffled("brewery_changes"),
        lambda stream, runner: changes.upsert_latest_state(stream, state, runner),
    )
    assert_table_matches_sql(state.read(), odd_dir, live_sql.STREAM_SILVER_UPSERT)


def test_streaming_counts_match_sql(spark, odd_dir, shuffled, with_crashes, tmp_path):
    counts = StreamingCounts(spark, str(tmp_path / "state"), str(tmp_path / "gold"))
    counts.start(load_table(spark, odd_dir, "breweries"))
    with_crashes(
        shuffled("brewery_changes"),
        lambda stream, runner: changes.update_live_counts(stream, counts, runner),
    )
    assert_matches_sql(counts.gold(), odd_dir, live_sql.STREAM_GOLD_COUNTS)


def test_hourly_counts_and_late_messages_match_sql(
    spark, odd_dir, shuffled, with_crashes, tmp_path
):
    totals = BatchState(spark, str(tmp_path / "hours"))
    late_path = str(tmp_path / "late")
    batches = shuffled("brewery_changes")
    with_crashes(
        batches,
        lambda stream, runner: changes.count_hourly_changes(
            stream, totals, late_path, runner
        ),
    )
    assert_matches_sql(
        totals.read(changes.HOURLY_SCHEMA), odd_dir, live_sql.STREAM_HOURLY_CHANGES
    )
    sql = """SELECT DISTINCT * FROM brewery_changes
             WHERE change_kind IN ('upsert', 'delete') AND published_at > changed_at + INTERVAL 2 HOUR"""
    assert_table_matches_sql(spark.read.parquet(late_path), odd_dir, sql)


def test_drops_consecutive_duplicates_across_batches_and_evicts_inactive_ids(
    spark, odd_dir, with_crashes, tmp_path
):
    output_path = str(tmp_path / "kept")
    state_path = str(tmp_path / "state")
    batches = replay(
        load_table(spark, odd_dir, "brewery_changes"),
        "published_at",
        str(tmp_path / "inbox"),
        4,
    )
    with_crashes(
        batches,
        lambda stream, runner: changes.drop_consecutive_duplicates(
            stream, output_path, state_path, runner
        ),
    )
    assert_table_matches_sql(
        spark.read.parquet(output_path), odd_dir, live_sql.STREAM_DROP_REPEATS
    )
    last_seen_times = [
        row.published_at
        for row in BatchState(spark, state_path).read(LAST_SEEN_SCHEMA).collect()
    ]
    assert max(last_seen_times) - min(last_seen_times) <= timedelta(hours=1)


def test_ingest_handles_out_of_order_pages(
    spark, odd_dir, shuffled, with_crashes, tmp_path
):
    bronze = get_feed_snapshot_table(spark, str(tmp_path / "bronze"))
    buffer_path = str(tmp_path / "held")
    with_crashes(
        shuffled("api_pages"),
        lambda stream, runner: pages.ingest_complete_walks(
            stream, buffer_path, bronze, runner
        ),
    )
    assert_table_matches_sql(
        parse_fields(bronze.raw_lines(), "id string, country string"),
        odd_dir,
        live_sql.STREAM_PAGE_INGEST,
    )


def test_crawl_is_buffered_until_complete_and_retracted_after_failed_retry(
    spark, table, tmp_path
):
    bronze = get_feed_snapshot_table(spark, str(tmp_path / "bronze"))
    runner = StreamRunner(str(tmp_path / "checkpoint"))
    responses = [(1, 1, 200, '[{"id": 1}]'), (2, 1, 200, "[]"), (1, 2, 500, "")]
    log_rows = [
        (7, date(2025, 5, 1), *row[:2], 5, order, *row[2:])
        for order, row in enumerate(responses)
    ]
    row_counts = []
    for stream in replay(
        table(RESPONSE_SCHEMA, log_rows), "elapsed_ms", str(tmp_path / "in")
    ):
        pages.ingest_complete_walks(
            stream, str(tmp_path / "held"), bronze, runner
        ).awaitTermination()
        row_counts.append(len(bronze.raw_lines().collect()))
    assert row_counts == [0, 1, 0]


def test_bronze_to_gold_stream_keeps_earliest_record_when_it_arrives_late(
    spark, odd_dir, with_crashes, tmp_path
):
    bronze = BronzeTable(spark, str(tmp_path / "bronze"))
    silver = PartitionedTable(spark, str(tmp_path / "silver"))
    pipeline = MedallionPipeline(
        bronze, silver, str(tmp_path / "gold"), schema=RECORD_SCHEMA
    )
    reversed_batches = reversed(
        list(slices(load_table(spark, odd_dir, "bronze_lines"), "ingest_seq", 2))
    )
    with_crashes(
        map(bronze.append, reversed_batches),
        lambda _, runner: records.stream_bronze_to_gold(pipeline, runner),
    )
    assert_matches_sql(pipeline.gold(), odd_dir, live_sql.STREAM_LAYERED_RUN)
    assert to_multiset(silver.read()) == to_multiset(pipeline.cleaned())


def test_quality_monitor_matches_sql(spark, odd_dir, shuffled, with_crashes, tmp_path):
    path = str(tmp_path / "quality")
    with_crashes(
        shuffled("brewery_snapshots"),
        lambda stream, runner: records.monitor_quality(stream, path, runner),
    )
    assert_matches_sql(
        spark.read.parquet(path), odd_dir, live_sql.STREAM_QUALITY_MONITOR
    )


def test_processing_time_trigger_picks_up_new_files(spark, odd_dir, shuffled, tmp_path):
    path = str(tmp_path / "quality")
    batches = shuffled("brewery_snapshots")
    query = records.monitor_quality(
        next(batches),
        path,
        StreamRunner(str(tmp_path / "checkpoint"), every="100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        list(batches)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        spark.read.parquet(path), odd_dir, live_sql.STREAM_QUALITY_MONITOR
    )
