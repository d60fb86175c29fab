"""Tests for the bronze/silver/gold reload through the Python API and the CLI."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from lauter import cli
from lauter.operators.clean import clean, first_per_key
from lauter.plans.audit import (
    CountValidationError,
    PublishValidator,
    ReconciliationError,
    load_daily_layers,
    reconcile,
)
from lauter.plans.layers import MedallionPipeline, run_stages
from lauter.queries.reload_sql import LAYERED_RUN
from lauter.sources.tables import load_table
from lauter.storage.bronze import BronzeTable
from lauter.storage.partitioned import PartitionedTable
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    list_data_files,
)

RECORDS = [
    {
        "id": "a",
        "country": "Ireland",
        "brewery_type": "micro",
        "name": "plain",
        "hours": {"opens": "9"},
        "gap": None,
    },
    {
        "id": "a",
        "country": "Poland",
        "brewery_type": "closed",
        "name": "loses to the earlier copy",
    },
    {"id": "b", "country": " Ireland ", "brewery_type": "micro", "name": "padded"},
    {
        "id": "c",
        "country": None,
        "brewery_type": "micro",
        "name": "must not displace the next",
    },
    {"id": "c", "country": "Poland", "brewery_type": None, "name": "null type"},
    {"id": "d", "country": "  ", "brewery_type": "micro", "name": "blank country"},
    {
        "id": None,
        "country": "\tIreland",
        "brewery_type": "micro",
        "name": "first null id",
    },
    {"country": "Ireland", "brewery_type": "micro", "name": "second null id"},
    {"id": "e", "country": "A/B", "brewery_type": "micro", "name": "slash"},
    {"id": "f", "brewery_type": "micro", "name": "absent country"},
]
EXPECTED_COUNTS = [
    ("Ireland", "micro", 2),
    ("Poland", None, 1),
    ("", "micro", 1),
    ("\tIreland", "micro", 1),
    ("A/B", "micro", 1),
]


@pytest.fixture
def layers(spark, tmp_path) -> MedallionPipeline:
    bronze_path, silver_path, gold_path = (
        str(tmp_path / name) for name in ("bronze", "silver", "gold")
    )
    return MedallionPipeline(
        BronzeTable(spark, bronze_path), PartitionedTable(spark, silver_path), gold_path
    )


@pytest.fixture
def landing(table):
    def make_ingest_fn(records: list[dict]):
        # The last line is intentionally malformed.
        lines = list(enumerate([*map(json.dumps, records), "{broken"]))
        return lambda bronze: bronze.land(
            table("ingest_seq bigint, raw_line string", lines)
        )

    return make_ingest_fn


@pytest.fixture
def command(lauter, layers):
    path_args = [
        "--bronze",
        layers.bronze.root,
        "--silver",
        layers.silver.root,
        "--gold",
        layers.gold_path,
    ]
    return lambda *options: lauter("reload", *path_args, *options)


def test_pipeline_cleans_and_aggregates_idempotently(layers, landing):
    for _ in range(2):
        layers.run(landing(RECORDS))
        assert to_multiset(layers.gold()) == to_multiset(EXPECTED_COUNTS)
    silver_df = layers.silver.read()
    assert silver_df.where("id = 'a'").first().asDict(recursive=True) == RECORDS[0] | {
        "ingest_seq": 0
    }
    assert to_multiset(clean(silver_df)) == to_multiset(silver_df)
    assert len(list_data_files(layers.gold_path)) == 1


def test_silver_stores_empty_objects_and_oversized_integers_as_strings(layers, landing):
    record = {
        "id": "a",
        "country": "A",
        "meta": {},
        "hours": {"x": {}},
        "huge": 10**41 + 1,
        "{} 1": 7,
        "long": 10**37,
    }
    layers.run(
        landing(
            [
                record,
                {
                    "id": "b",
                    "country": "A",
                    "hours": {},
                    "huge": 1,
                    "note": "{} " + "1" * 50,
                },
            ]
        )
    )
    actual = layers.silver.read().where("id = 'a'").first().asDict(recursive=True)
    stringified_fields = {"meta": "{}", "hours": {"x": "{}"}, "huge": str(10**41 + 1)}
    assert actual == record | stringified_fields | {
        "ingest_seq": 0,
        "brewery_type": None,
        "note": None,
    }


def test_stale_country_partitions_remain_until_full_refresh(layers, landing):
    layers.run(landing(RECORDS))
    layers.run(landing(RECORDS[:1]))
    expected_with_stale = to_multiset([("Ireland", "micro", 1), *EXPECTED_COUNTS[1:]])
    assert to_multiset(layers.gold()) == expected_with_stale

    full_refresh_pipeline = replace(layers, full_refresh=True)
    full_refresh_pipeline.run(landing(RECORDS[-1:]))
    assert to_multiset(layers.gold()) == expected_with_stale
    full_refresh_pipeline.run(landing(RECORDS[:1]))
    assert layers.gold().collect() == [("Ireland", "micro", 1)]
    assert len(list_data_files(layers.silver.root)) == 1


def test_missing_bronze_fails_without_modifying_silver(
    spark, layers, landing, tmp_path
):
    layers.run(landing(RECORDS))
    files_before = list_data_files(tmp_path)
    pipeline = replace(
        layers, bronze=BronzeTable(spark, str(tmp_path / "missing")), full_refresh=True
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        pipeline.run(lambda bronze: None)
    assert list_data_files(tmp_path) == files_before


def test_failing_stage_retries_twice_and_blocks_downstream_stages(spark, tmp_path):
    calls, failures = [], [OSError()] * 4

    def run_flaky_silver():
        calls.append("silver")
        if failures:
            raise failures.pop()

    stages = {
        "bronze": lambda: calls.append("bronze"),
        "silver": run_flaky_silver,
        "gold": lambda: calls.append("gold"),
    }
    with pytest.raises(OSError):
        run_stages(spark, stages, progress=str(tmp_path))
    assert calls == ["bronze", "silver", "silver", "silver"]

    calls.clear()
    for _ in range(2):
        run_stages(spark, stages, progress=str(tmp_path))
    assert calls == ["silver", "silver", "gold"]


def test_restart_ignores_uncommitted_files_from_interrupted_write(
    layers, landing, table, tmp_path
):
    def crash_during_write():
        for staging_dir in ("_temporary/0", ".spark-staging-1/country_folder=x"):
            table("country string", [("Leftover",)]).write.parquet(
                f"{layers.silver.root}/{staging_dir}"
            )
        raise SimulatedCrash

    progress_path = str(tmp_path / "progress")
    with pytest.raises(SimulatedCrash):
        stages = layers.stages(landing(RECORDS)) | {"silver": crash_during_write}
        run_stages(layers.silver.spark, stages, progress=progress_path)
    layers.run(landing([]), progress=progress_path)
    assert to_multiset(layers.gold()) == to_multiset(EXPECTED_COUNTS)


def test_first_per_key_deduplicates_without_ordering(table):
    deduped_df = first_per_key(
        table("id string, n int", [("a", 1), ("a", 2), (None, 3), (None, 4)]),
        ["id"],
        [],
    )
    assert to_multiset(deduped_df.select("id")) == to_multiset([("a",), (None,)])


def test_cli_ingests_from_paginated_api(command, layers, tmp_path):
    for page, records in enumerate([RECORDS[:4], RECORDS[4:], []], 1):
        (tmp_path / f"{page}-of-100.json").write_text(json.dumps(records))
    url = tmp_path.as_uri() + "/{page}-of-{per_page}.json"
    command("--url", url, "--max-pages", 1)
    assert layers.gold().collect() == EXPECTED_COUNTS[:1]
    command("--url", url, "--per-page", 500)
    assert to_multiset(layers.gold()) == to_multiset(EXPECTED_COUNTS)


def test_cli_quarantines_rejected_lines_and_validates_gold_before_publishing(
    spark, command, layers, tmp_path
):
    def run_reload(records: list) -> None:
        for page, content in enumerate([records, []], 1):
            (tmp_path / f"{page}.json").write_text(json.dumps(content))
        validation_args = "--quarantine", tmp_path / "rejected", "--min-percent", 80
        command(
            "--url",
            tmp_path.as_uri() + "/{page}.json",
            "--full-refresh",
            "--retries",
            0,
            *validation_args,
        )

    run_reload([*RECORDS, None])
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "rejected")).select(
            "pos", "reason", "kept.pos", "raw_line"
        )
    ) == to_multiset(
        [
            (1, "repeated_id", 0, json.dumps(RECORDS[1])),
            (3, "no_country", None, json.dumps(RECORDS[3])),
            (7, "repeated_id", 6, json.dumps(RECORDS[7])),
            (9, "no_country", None, json.dumps(RECORDS[9])),
            (10, "malformed", None, "null"),
        ]
    )
    with pytest.raises(CountValidationError, match="total 1 "):
        run_reload(RECORDS[:1])
    assert to_multiset(layers.gold()) == to_multiset(EXPECTED_COUNTS)


def test_cli_runs_stages_individually(command, layers, odd_dir):
    for stage in ("bronze", "silver", "gold"):
        assert not list_data_files(layers.gold_path)
        command(
            "--responses",
            f"{odd_dir}/api_pages.parquet",
            "--on-error",
            "truncate",
            "--stage",
            stage,
        )
    assert_matches_sql(layers.gold(), odd_dir, LAYERED_RUN)


def test_downstream_stage_requires_only_its_input_and_output_paths(
    lauter, command, layers, landing
):
    layers.run(landing(RECORDS), "bronze")
    for stage, path_args in (
        ("silver", ["--bronze", layers.bronze.root]),
        ("gold", ["--gold", layers.gold_path]),
    ):
        lauter("reload", "--stage", stage, "--silver", layers.silver.root, *path_args)
    assert to_multiset(layers.gold()) == to_multiset(EXPECTED_COUNTS)
    with pytest.raises(ValueError, match="cannot hold both"):
        command("--url", "https://listings.example/{page}")


@pytest.mark.parametrize(
    "arguments",
    ["--stage gold --gold g", "--stage bronze --bronze b", "--lines l --bronze b"],
)
def test_cli_reports_missing_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["reload", *arguments.split()])
    assert "needs --" in capsys.readouterr().err


def test_cli_aggregates_externally_written_partitions(lauter, table, layers, tmp_path):
    for country in ("Ireland", "Poland"):
        df = table("country string, brewery_type string", [(country, None)] * 2)
        df.write.parquet(f"{tmp_path}/old/{country}/listings.parquet")
    lauter(
        "reload",
        "--stage",
        "gold",
        "--silver",
        f"{tmp_path}/old/*/listings.parquet",
        "--gold",
        layers.gold_path,
    )
    assert to_multiset(layers.gold()) == to_multiset(
        [("Ireland", None, 2), ("Poland", None, 2)]
    )


def test_cli_supports_custom_schema_and_columns(command, layers, tmp_path):
    lines = [
        '{"sku": 1, "shop": " x", "size": 2}',
        '{"sku": 1, "shop": "y"}',
        '{"sku": 2, "shop": "x ", "size": 2}',
    ]
    (tmp_path / "stock.jsonl").write_text("\n".join(lines))
    column_args = "--key sku --require shop --trim shop --split-by size --count-by shop size --count-name items".split()
    command(
        "--lines",
        tmp_path / "stock.jsonl",
        "--schema",
        "sku int, shop string, size int",
        *column_args,
    )
    assert [row.asDict() for row in layers.gold().collect()] == [
        {"shop": "x", "size": 2, "items": 2}
    ]


def test_reconciliation_detects_duplicate_record(spark, odd_dir, tmp_path):
    raw_df = load_table(spark, odd_dir, "brewery_snapshots")
    silver, gold = (
        PartitionedTable(spark, str(tmp_path / name), ["snapshot_date"])
        for name in ("silver", "gold")
    )
    load_daily_layers(raw_df, silver, gold)
    silver.append(raw_df.where(raw_df.snapshot_date == date(2025, 5, 2)).limit(1))
    with pytest.raises(ReconciliationError, match="2025, 5, 2"):
        reconcile(raw_df, silver, gold)


def test_publish_validator_compares_against_last_published_total(
    spark, table, tmp_path
):
    validator = PublishValidator(spark, str(tmp_path / "gold"))
    published = [
        validator.offer(table("brewery_count bigint", [(total,)]))[1]
        for total in (0, 100, 79, 70, 80, 64)
    ]
    assert published == [False, True, False, False, True, True]
    assert validator.serving_total() == 64
