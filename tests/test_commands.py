"""End-to-end tests for the table and streaming CLI commands, using each command's output as the next one's input."""

import json
from datetime import datetime

import pytest

from lauter.operators.fields import parse_fields
from lauter.plans.history import Scd2Table
from lauter.plans.ingest import get_feed_snapshot_table
from lauter.plans.latest import LatestStateTable
from lauter.queries import history_sql, live_sql
from lauter.schema import MESSAGE_SCHEMA
from lauter.sources.parquet import read_parquet
from lauter.sources.tables import load_table
from lauter.streaming.changes import read_landed_messages
from tests.helpers import (
    assert_table_matches_sql,
    assert_matches_sql,
    to_multiset,
    list_data_files,
)


def test_reloaded_table_supports_repair_upsert_and_compaction(
    spark, lauter, table, tmp_path
):
    silver_path, merged_path, gold_path = (
        tmp_path / name for name in ("silver", "merged", "gold")
    )

    def reload(run_date: str, *records: dict) -> None:
        for page, payload in enumerate([records, []], 1):
            (tmp_path / f"{page}.json").write_text(json.dumps(payload))
        source_args = (
            "--url",
            tmp_path.as_uri() + "/{page}.json",
            "--connections",
            1,
            "--run-date",
            run_date,
        )
        lauter(
            "reload",
            *source_args,
            "--bronze",
            tmp_path / "bronze",
            "--silver",
            silver_path,
            "--gold",
            gold_path,
        )

    reload(
        "2025-05-01",
        {"id": "moves", "country": "A"},
        {"id": "stays", "country": "A", "latitude": "1.5", "taps": 3},
    )
    reload("2025-05-02", {"id": "moves", "country": "B"})
    lauter("repair", "--silver", silver_path, "--removed", tmp_path / "removed")
    removed_df = read_parquet(spark, str(tmp_path / "removed"))
    assert removed_df.select("id", "country", "kept.country").collect() == [
        ("moves", "A", "B")
    ]
    repaired_df = read_parquet(spark, str(silver_path)).select("id", "country", "taps")
    assert to_multiset(repaired_df) == to_multiset(
        [("moves", "B", None), ("stays", "A", 3)]
    )

    message = {
        "message_id": 1,
        "changed_at": datetime(2025, 5, 3),
        "change_kind": "upsert",
        "id": "n",
        "country": "A",
    }
    table(
        MESSAGE_SCHEMA, [tuple(map(message.get, MESSAGE_SCHEMA.names))]
    ).write.parquet(str(tmp_path / "changes"))
    batch_args = "--changes", tmp_path / "changes", "--state", tmp_path / "state"
    with pytest.raises(ValueError, match="would drop.*taps"):
        lauter("upsert", "--silver", silver_path, *batch_args)
    for _ in range(2):
        lauter(
            "upsert", "--silver", merged_path, "--start-from", silver_path, *batch_args
        )
    assert len(list_data_files(merged_path)) == 3
    lauter("compact", "--silver", merged_path)
    assert len(list_data_files(merged_path)) == 2
    merged_df = read_parquet(spark, str(merged_path)).select(
        "id", "country", "latitude"
    )
    assert to_multiset(merged_df) == to_multiset(
        [("moves", "B", None), ("stays", "A", 1.5), ("n", "A", None)]
    )


def test_point_in_time_restore_and_scd2_history_match_sql(
    spark, lauter, odd_dir, tmp_path
):
    snapshot_args = ("--snapshots", f"{odd_dir}/brewery_snapshots.parquet")
    silver_path = str(tmp_path / "silver")
    lauter(
        "restore",
        *snapshot_args,
        "--silver",
        silver_path,
        "--moment",
        "2025-05-06T14:00+02:00",
    )
    with pytest.raises(ValueError, match="no usable record"):
        lauter(
            "restore", *snapshot_args, "--silver", silver_path, "--moment", "2015-05-06"
        )
    restored_df = read_parquet(spark, silver_path).withColumnRenamed(
        "written_on", "snapshot_date"
    )
    assert_table_matches_sql(restored_df, odd_dir, history_sql.SILVER_AS_OF)
    lauter("history", *snapshot_args, "--output", tmp_path / "history")
    assert_matches_sql(
        Scd2Table(spark, str(tmp_path / "history")).read(),
        odd_dir,
        history_sql.BREWERY_HISTORY,
    )


def read_landed(spark, path):
    return read_landed_messages(spark, path, MESSAGE_SCHEMA)


def read_latest(spark, path):
    return LatestStateTable(spark, path).read()


def read_bronze(spark, path):
    return parse_fields(
        get_feed_snapshot_table(spark, path).raw_lines(), "id string, country string"
    )


STREAMS = {
    "stream-land": ("brewery_changes", read_landed, live_sql.STREAM_BRONZE_LANDING),
    "stream-latest": ("brewery_changes", read_latest, live_sql.STREAM_SILVER_UPSERT),
    "stream-counts": ("brewery_changes", read_parquet, live_sql.STREAM_GOLD_COUNTS),
    "stream-drop-repeats": (
        "brewery_changes",
        read_parquet,
        live_sql.STREAM_DROP_REPEATS,
    ),
    "stream-hourly": ("brewery_changes", read_parquet, live_sql.STREAM_HOURLY_CHANGES),
    "stream-pages": ("api_pages", read_bronze, live_sql.STREAM_PAGE_INGEST),
    "stream-quality": (
        "brewery_snapshots",
        read_parquet,
        live_sql.STREAM_QUALITY_MONITOR,
    ),
}


@pytest.mark.parametrize("command", STREAMS)
def test_stream_command_processes_all_available_input(
    spark, lauter, odd_dir, tmp_path, command
):
    source_table, read_output, sql = STREAMS[command]
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "output")
    load_table(spark, odd_dir, source_table).write.parquet(inbox)
    extra_args = {
        "stream-counts": ["--silver", f"{odd_dir}/breweries.parquet"],
        "stream-hourly": ["--late", tmp_path / "late"],
    }
    path_args = "--inbox", inbox, "--output", output, "--state", tmp_path / "state"
    lauter(command, *path_args, "--max-files", 1, *extra_args.get(command, []))
    assert_table_matches_sql(read_output(spark, output), odd_dir, sql)
