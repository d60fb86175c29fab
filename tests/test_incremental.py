"""Tests that merges, SCD2 history and streaming counts are idempotent and independent of input batching."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from lauter.operators.calendar import Calendar
from lauter.plans import latest
from lauter.plans.history import Scd2Table
from lauter.plans.latest import LatestStateTable
from lauter.plans.live_counts import StreamingCounts
from lauter.plans.merge import (
    apply_changes,
    merge_by_key,
    merge_snapshot,
    remove_outdated_copies,
    with_null_version,
)
from lauter.queries.common_sql import CHANGES_CTE
from lauter.queries.history_sql import BREWERY_HISTORY
from lauter.queries.live_sql import STREAM_GOLD_COUNTS
from lauter.queries.silver_sql import SILVER_UPSERT
from lauter.sources.tables import load_table
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.state import BatchState
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    run_sql,
)


@pytest.fixture
def silver(spark, tmp_path) -> PartitionedTable:
    return PartitionedTable(spark, str(tmp_path / "silver"))


@pytest.fixture
def newest_changes_first(spark, odd_dir):
    changes_df = load_table(spark, odd_dir, "brewery_changes")
    is_recent = (
        col("changed_at") > lit(datetime(2025, 3, 9).isoformat()).cast("timestamp_ntz")
    ).eqNullSafe(True)
    return [changes_df.where(is_recent), changes_df.where(~is_recent)]


def test_merge_rewrites_only_affected_partitions(silver, table):
    schema = "id string, country string, version int"
    silver.replace_all(
        table(
            schema,
            [("moves", "A", 1), ("stays", "B", 5), (None, "C", 1), ("goes", "C", 1)],
        )
    )
    files_before = list_data_files(silver.root)
    changes = [
        ("moves", "D", 2, False),
        ("stays", "A", 4, False),
        (None, "C", 2, False),
        ("goes", None, 2, True),
    ]
    merge_by_key(
        silver,
        table(f"{schema}, gone boolean", changes),
        struct("id"),
        col("version"),
        "gone",
    )
    assert to_multiset(silver.read()) == to_multiset(
        [("moves", "D", 2), ("stays", "B", 5), (None, "C", 2)]
    )
    assert len(files_before & list_data_files(silver.root)) == 1


def test_apply_changes_is_order_independent_and_idempotent(
    spark, silver, odd_dir, newest_changes_first, tmp_path
):
    silver.replace_all(with_null_version(load_table(spark, odd_dir, "breweries")))
    side_table_paths = str(tmp_path / "invalid"), str(tmp_path / "deleted")
    for batch_df in newest_changes_first:
        apply_changes(silver, batch_df, *side_table_paths)
    files_after_merge = list_data_files(silver.root)
    apply_changes(
        silver, load_table(spark, odd_dir, "brewery_changes"), *side_table_paths
    )
    assert list_data_files(silver.root) == files_after_merge

    columns, expected = run_sql(odd_dir, SILVER_UPSERT)
    assert to_multiset(silver.read().select(columns)) == to_multiset(expected)
    invalid_sql = f"WITH {CHANGES_CTE} SELECT DISTINCT message_id FROM brewery_changes ANTI JOIN valid USING (message_id)"
    assert_matches_sql(
        spark.read.parquet(side_table_paths[0]).select("message_id"),
        odd_dir,
        invalid_sql,
    )


def test_merge_snapshot_soft_deletes_and_restores_delisted_rows(silver, table):
    def merge_and_read(*rows):
        merge_snapshot(
            silver, table("id string, country string", rows), compared=["country"]
        )
        return to_multiset(silver.read("id string, outcome string, country string"))

    silver.replace_all(table("id string, country string", [("a", "A"), ("b", "B")]))
    assert merge_and_read(("a", "C"), ("c", "C"), (None, "C")) == to_multiset(
        [("a", "updated", "C"), ("b", "delisted", "B"), ("c", "inserted", "C")]
    )
    assert merge_and_read(("a", "C"), ("b", "A")) == to_multiset(
        [("a", "unchanged", "C"), ("b", "updated", "A"), ("c", "delisted", "C")]
    )


def test_remove_outdated_copies_reports_removed_rows_and_is_idempotent(
    spark, silver, odd_dir
):
    breweries_df = load_table(spark, odd_dir, "breweries")
    silver.replace_all(breweries_df)
    files_before = list_data_files(silver.root)
    removed_df = remove_outdated_copies(silver)
    assert to_multiset(silver.read()) == to_multiset(
        breweries_df.join(removed_df, "ingest_seq", "anti")
    )
    files_after = list_data_files(silver.root)
    assert (
        len(files_before - files_after)
        == removed_df.select("country").distinct().count()
    )
    assert remove_outdated_copies(silver).isEmpty()
    assert list_data_files(silver.root) == files_after


def test_incremental_scd2_history_matches_full_rebuild(spark, odd_dir, tmp_path):
    raw_df = load_table(spark, odd_dir, "brewery_snapshots")
    history = Scd2Table(spark, str(tmp_path / "history"))
    closed_version_files = set()
    for day in Calendar.of(raw_df).dates:
        history.extend(raw_df.where(col("snapshot_date") == day))
        assert closed_version_files <= list_data_files(history.root)
        closed_version_files = {
            path
            for path in list_data_files(history.root)
            if not path.parent.name.endswith("null")
        }
    files_before_replay = list_data_files(history.root)
    history.extend(raw_df)
    assert list_data_files(history.root) == files_before_replay
    assert_matches_sql(history.read(), odd_dir, BREWERY_HISTORY)


def test_latest_state_appends_small_batches_and_eventually_compacts(spark, tmp_path):
    state = LatestStateTable(spark, str(tmp_path / "latest"), fields=(), buckets=1)

    def merge_and_count(batch_id: int, n_ids: int) -> int:
        version_exprs = (
            f"{batch_id}L AS message_id",
            "TIMESTAMP_NTZ '2025-05-01' AS changed_at",
        )
        state.merge(
            batch_id,
            spark.range(n_ids).selectExpr(
                "string(id) AS id", *version_exprs, "false AS is_deleted"
            ),
        )
        return spark.read.parquet(state.root).count()

    assert [
        merge_and_count(*batch)
        for batch in [(0, 100), (1, 10), (1, 10), (2, 60), (3, 40)]
    ] == [100, 110, 110, 170, 100]
    assert to_multiset(state.read().select("message_id")) == {
        (3,): 40,
        (2,): 20,
        (0,): 40,
    }


def test_streaming_counts_recover_from_partially_applied_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    monkeypatch.setattr(latest, "MAX_SMALL_FILES", 1)
    counts = StreamingCounts(spark, str(tmp_path / "state"), str(tmp_path / "gold"))
    counts.start(load_table(spark, odd_dir, "breweries"))
    changes_df = load_table(spark, odd_dir, "brewery_changes")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchState, "advance", simulate_crash)
        counts.apply(0, changes_df.where("id < 'id2'"))
    counts.apply(0, changes_df)
    assert_matches_sql(counts.gold(), odd_dir, STREAM_GOLD_COUNTS)


def test_streaming_counts_ignore_stale_changes_and_replayed_batches(
    spark, odd_dir, newest_changes_first, tmp_path
):
    counts = StreamingCounts(spark, str(tmp_path / "state"), str(tmp_path / "gold"))
    for _ in range(2):
        counts.start(load_table(spark, odd_dir, "breweries"))
        for batch_id, batch_df in enumerate(newest_changes_first * 2):
            counts.apply(batch_id, batch_df)
    assert_matches_sql(counts.gold(), odd_dir, STREAM_GOLD_COUNTS)
