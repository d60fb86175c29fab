"""Tests for the bronze layer and plain JSON Lines I/O. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from lauter.plans.ingest import FETCH_POSITION_SCHEMA, get_daily_version_table
from lauter.session import settings
from lauter.sources.jsonl import read_json_lines, read_numbered_lines
from lauter.storage.bronze import BronzeTable
from lauter.storage.sinks import write_json_lines
from tests.helpers import to_multiset, list_data_files

LINES_SCHEMA = "ingest_seq bigint, raw_line string"


def landed(spark, table, path, *lines: str) -> BronzeTable:
    bronze = BronzeTable(spark, str(path))
    assert bronze.land(table(LINES_SCHEMA, list(enumerate(lines)))) == len(lines)
    return bronze


def test_raw_lines_round_trip_unchanged(spark, table, tmp_path):
    lines = [
        '{"a": 1.10,  "b": null, "é": "\\u00e9", "a": -0}',
        "{}",
        "",
        "17",
        '{"cut',
        "two\nlines",
    ]
    stored_df = landed(spark, table, tmp_path, *lines).raw_lines()
    assert to_multiset(stored_df) == to_multiset(
        (seq, line, seq < 2) for seq, line in enumerate(lines)
    )


def test_compressed_lines_preserve_number_formatting(spark, table, tmp_path):
    BronzeTable(spark, str(tmp_path), compression="gzip").land(
        table(LINES_SCHEMA, [(0, '{"id": 1.10}')])
    )
    assert {path.suffix for path in list_data_files(tmp_path)} == {".gz"}
    assert BronzeTable(spark, str(tmp_path)).records(text_fields=["id"]).collect() == [
        (0, "1.10")
    ]


def test_only_non_empty_batch_overwrites_snapshot(spark, table, tmp_path):
    landed(spark, table, tmp_path, '{"id": 1}', '{"id": 2}')
    landed(spark, table, tmp_path, '{"id": 3}')
    assert landed(spark, table, tmp_path).records().collect() == [(0, 3)]


def test_failed_write_preserves_previous_snapshot(spark, table, tmp_path):
    bronze = landed(spark, table, tmp_path, '{"id": 1}')
    line = when(col("id") < 99, "{}").otherwise(raise_error("made-up failure"))
    with pytest.raises(Exception, match="made-up failure"):
        bronze.land(
            spark.range(100).select(
                col("id").alias("ingest_seq"), line.alias("raw_line")
            )
        )
    assert bronze.records().collect() == [(0, 1)]


def test_schema_inference_keeps_nested_and_all_null_fields(spark, table, tmp_path):
    lines = (
        '{"id": 1.10, "gap": null, "hours": {"opens": 9}, "tags": ["a"], "big": 288956451737760154118}',
        "{broken",
    )
    records_df = landed(spark, table, tmp_path, *lines).records(
        text_fields=["id", "country"]
    )
    assert dict(records_df.dtypes) == {
        "ingest_seq": "bigint",
        "id": "string",
        "country": "string",
        "big": "decimal(21,0)",
        "gap": "string",
        "hours": "struct<opens:bigint>",
        "tags": "array<string>",
    }
    assert to_multiset(records_df) == to_multiset(
        [(0, "1.10", None, 288956451737760154118, None, (9,), ["a"]), (1, *[None] * 6)]
    )


def test_colliding_field_names_get_suffix(spark, table, tmp_path):
    line = '{"ID": "upper", "id": 1.50, "ingest_seq": 99, "more": [{"X": 1, "x": 2}]}'
    record = (
        landed(spark, table, tmp_path, line)
        .records(text_fields=["id"])
        .first()
        .asDict(recursive=True)
    )
    assert record == {
        "ingest_seq": 0,
        "id": "1.50",
        "ID_2": "upper",
        "ingest_seq_2": 99,
        "more": [{"X": 1, "x_2": 2}],
    }


def test_declared_numeric_field_accepts_quoted_numbers(spark, table, tmp_path):
    bronze = landed(
        spark,
        table,
        tmp_path,
        '{"x": "-1.5"}',
        '{"x": 2}',
        '{"x": "unknown"}',
        '{"x": [1]}',
    )
    assert to_multiset(bronze.records("x double")) == to_multiset(
        [(0, -1.5), (1, 2.0), (2, None), (3, None)]
    )


def test_reloading_run_date_overwrites_only_that_version(spark, table, tmp_path):
    bronze = get_daily_version_table(spark, str(tmp_path))

    def land(day: int, line: str) -> None:
        bronze.land(
            table(
                f"{FETCH_POSITION_SCHEMA}, raw_line string",
                [(1, date(2025, 5, day), 1, 0, line)],
            )
        )

    land(1, '{"old": 1}')
    first_version_files = list_data_files(tmp_path)
    land(2, '{"new": "first try"}')
    land(2, '{"new": "second try"}')
    assert first_version_files < list_data_files(tmp_path)
    records_df = bronze.records()
    assert to_multiset(records_df.select("old", "new")) == to_multiset(
        [(1, None), (None, "second try")]
    )
    assert records_df.where(col("run_date") == date(2025, 5, 1)).count() == 1


def test_export_preserves_nulls_and_microseconds_and_skips_empty_batch(
    spark, table, tmp_path
):
    schema = "gap string, at timestamp_ntz"
    row = (None, datetime(2025, 3, 9, 2, 30, 0, 123456))
    assert write_json_lines(table(schema, [("earlier", None)]), str(tmp_path))
    assert write_json_lines(table(schema, [row]), str(tmp_path))
    assert not write_json_lines(table(schema), str(tmp_path))
    assert read_json_lines(spark, str(tmp_path), schema).collect() == [row]
    assert read_json_lines(spark, str(tmp_path)).columns == ["at", "gap"]


def test_plain_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(300)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:100]))
    (tmp_path / "b.jsonl").write_text("\n".join(lines[100:]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = read_numbered_lines(spark, str(tmp_path)).collect()
    assert [row.raw_line for row in sorted(rows)] == lines
    assert len({row.ingest_seq for row in rows}) == len(lines)
