"""Tests for partitioned tables, single-file writes, batch state and scratch directories."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from lauter import files
from lauter.queries.silver import silver_balanced_write, silver_compaction
from lauter.session import settings
from lauter.sources.parquet import read_mixed_parquet, read_parquet
from lauter.storage import partitioned
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.sinks import write_single_file
from lauter.storage.state import BatchState
from tests.helpers import SimulatedCrash, to_multiset, list_data_files, run_sql
from tests.odd_tables import EDGE_CASE_KEYS

SCHEMA = "country string, n bigint"


@pytest.fixture
def silver(spark, tmp_path) -> PartitionedTable:
    return PartitionedTable(spark, str(tmp_path / "clean table"))


def test_partition_keys_round_trip_with_one_file_per_partition(silver, table):
    rows = [(key, i) for key in [*EDGE_CASE_KEYS, None] for i in range(3)]
    silver.replace_all(table(SCHEMA, rows).repartition(5))
    assert (
        to_multiset(silver.read())
        == to_multiset(silver.read(SCHEMA))
        == to_multiset(rows)
    )
    data_files = list_data_files(silver.root)
    assert (
        len(data_files)
        == len({str(path.parent).lower() for path in data_files})
        == len(EDGE_CASE_KEYS) + 1
    )


def test_lookup_reads_only_matching_partition(silver, table):
    silver.replace_all(table(SCHEMA, [(key, 1) for key in [*EDGE_CASE_KEYS, None]]))
    for key in ("", "014", "a=b %2F *?[x]{y}", None):
        result_df = silver.lookup(key, schema=SCHEMA)
        assert result_df.collect() == [(key, 1)]
        assert len(result_df.inputFiles()) == 1
    assert silver.lookup("nowhere", schema=SCHEMA).collect() == []


def test_only_large_partitions_are_split_into_multiple_files(spark, silver):
    country = when(col("id") % 10 > 0, "Large").otherwise(
        (col("id") % 400).cast("string")
    )
    df = spark.range(0, 40_000, 1, 8).select(
        country.alias("country"), xxhash64("id").alias("n")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        silver.replace_all(df)
    file_counts = to_multiset(silver.file_sizes(SCHEMA).select("country"))
    assert file_counts.pop(("Large",)) >= 4
    assert set(file_counts.values()) == {1}
    assert silver.read().count() == 40_000


def test_one_file_layout_and_compaction_ignore_advisory_partition_size(spark, silver):
    df = spark.range(0, 40_000, 1, 8).select(
        lit("Large").alias("country"), xxhash64("id").alias("n")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}):
        replace(silver, layout="one_file").replace_all(df)
        assert len(list_data_files(silver.root)) == 1
        silver.append(df)
        silver.compact(max_file_rows=50_000)
        assert len(list_data_files(silver.root)) == 2
        silver.compact()
    assert silver.file_sizes(SCHEMA).select("file_rows").collect() == [(80_000,)]


def test_replace_all_clears_stale_partitions_at_every_level(spark, table, tmp_path):
    nested_table = PartitionedTable(spark, str(tmp_path), ("country", "n"))
    nested_table.replace_all(table(SCHEMA, [("A", 1), ("A", 2), ("B", 3)]))
    nested_table.replace_all(table(SCHEMA, [("A", 2)]))
    assert spark.read.parquet(nested_table.root).select("country", "n").collect() == [
        ("A", 2)
    ]


def test_partition_overwrite_preserves_other_partitions(silver, table):
    silver.replace_all(table(SCHEMA, [("A", 1), ("A", 2), ("B", 3)]))
    files_before = list_data_files(silver.root)
    silver.replace_folders(table(SCHEMA, [("A", 4), ("C", 5)]))
    silver.replace_folders(table(SCHEMA))
    assert to_multiset(silver.read()) == to_multiset([("A", 4), ("B", 3), ("C", 5)])
    assert len(files_before & list_data_files(silver.root)) == 1


def test_failed_write_preserves_existing_data(spark, silver, table, tmp_path):
    gold_path = str(tmp_path / "gold")
    silver.replace_all(table(SCHEMA, [("A", 1)]))
    write_single_file(table(SCHEMA, [("A", 1)]), gold_path)
    failing_df = spark.range(100).select(
        lit("A").alias("country"), (1 / (col("id") - 99)).cast("bigint").alias("n")
    )
    for write in (
        silver.replace_folders,
        silver.replace_all,
        lambda df: write_single_file(df, gold_path),
    ):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert (
        silver.read().collect() == spark.read.parquet(gold_path).collect() == [("A", 1)]
    )


def test_rewrite_leaves_no_data_in_emptied_partition(spark, silver, table):
    silver.replace_all(table(SCHEMA, [("A", 1), ("B", 2)]))
    existing_df = silver.read()
    silver.rewrite(
        existing_df.withColumn("country", lit("B")), silver.folders_in(existing_df)
    )
    assert (
        to_multiset(silver.read())
        == to_multiset(read_parquet(spark, f"{silver.root}/*"))
        == to_multiset([("B", 1), ("B", 2)])
    )
    assert silver.lookup("A", schema=SCHEMA).collect() == []
    assert to_multiset(
        spark.read.parquet(silver.root).drop("country_folder")
    ) == to_multiset(silver.read())
    assert files.list_directory(spark, f"{silver.root}/_journal") == []


def test_compaction_interrupted_between_partitions_loses_no_rows(
    silver, table, monkeypatch
):
    rows = [("A", 1), ("B", 2), ("C", 3), ("A", 4), ("B", 5)]
    silver.append(table(SCHEMA, rows[:3]))
    silver.append(table(SCHEMA, rows[3:]))
    files_before = list_data_files(silver.root)
    original_write = partitioned.write_folders

    def write_partially_and_crash(df, *args, **kwargs):
        original_write(df.where("n = 1"), *args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(partitioned, "write_folders", write_partially_and_crash)
        silver.compact()
    assert silver.read().count() == 4

    silver.compact()
    compacted_files = list_data_files(silver.root)
    assert to_multiset(silver.read()) == to_multiset(rows)
    assert len(compacted_files) == 3
    assert len(compacted_files & files_before) == 1
    silver.compact()
    assert list_data_files(silver.root) == compacted_files


def test_duplicate_rows_are_distributed_across_write_tasks(spark, silver):
    duplicates_df = files.materialize(
        spark.range(0, 4000, 1, 1).select(lit("A").alias("country"))
    )
    silver.replace_all(duplicates_df, max_file_rows=100)
    assert to_multiset(
        silver.file_sizes("country string").select("file_rows")
    ) == to_multiset([(100,)] * 40)
    assert len({path.name.split("-")[1] for path in list_data_files(silver.root)}) > 1


def test_balanced_write_respects_row_and_file_count_limits(on_all_tables):
    def check(spark, data_dir):
        sql = "SELECT trim(country, ' '), count(*) FROM brewery_snapshots WHERE country IS NOT NULL GROUP BY 1"
        expected_counts = dict(run_sql(data_dir, sql)[1])
        partition_stats = silver_balanced_write(spark, data_dir).collect()
        row_limit = max(100, -(-sum(expected_counts.values()) // 100))
        assert to_multiset(row[:2] for row in partition_stats) == to_multiset(
            expected_counts.items()
        )
        for row in partition_stats:
            assert row.max_file_rows <= row_limit
            assert row.n_files <= (
                1 if row.n_rows <= row_limit else 2 * -(-row.n_rows // row_limit)
            )

    on_all_tables(check)


def test_compaction_leaves_one_file_per_country(on_all_tables):
    sql = """
        SELECT trim(country, ' '), count(*), count(DISTINCT message_id), count(DISTINCT CAST(published_at AS DATE)), 1
        FROM brewery_changes WHERE change_kind = 'upsert' AND country IS NOT NULL GROUP BY 1
    """

    def check(spark, data_dir):
        assert to_multiset(silver_compaction(spark, data_dir)) == to_multiset(
            run_sql(data_dir, sql)[1]
        )

    on_all_tables(check)


def test_read_mixed_parquet_merges_different_schemas(spark, silver, table):
    old_schema = "country string, size int, x string, code string, hours struct<opens:int>, tags string"
    new_schema = "country string, size decimal(21,0), x double, code int, hours struct<closes:int>, tags array<int>, more int"
    silver.append(table(old_schema, [("A", 1, "0.5", "07", {"opens": 9}, "ipa")]))
    silver.append(
        table(new_schema, [("A", Decimal(10**20), 1.5, 8, {"closes": 22}, [1], 3)])
    )
    rows = read_mixed_parquet(spark, silver.root, "x double").orderBy("x").collect()
    assert [row.hours.asDict() for row in rows] == [
        {"opens": 9, "closes": None},
        {"opens": None, "closes": 22},
    ]
    assert [(row.size, row.x, row.code, row.tags, row.more) for row in rows] == [
        (1, 0.5, "07", "ipa", None),
        (10**20, 1.5, "8", "[1]", 3),
    ]


def test_externally_written_files_can_mix_schemas_within_one_directory(spark, tmp_path):
    for name, size in (("a/1", 1), ("a/2", "two"), ("b c/1", 3), ("b c/2", 4)):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pyarrow.parquet.write_table(
            pyarrow.table({"size": [size]}), tmp_path / f"{name}.parquet"
        )
    assert to_multiset(read_mixed_parquet(spark, str(tmp_path))) == to_multiset(
        [("1",), ("two",), ("3",), ("4",)]
    )


def test_write_single_file_overwrites_without_leftover_files(spark, tmp_path):
    for n_rows in (5, 50):
        write_single_file(spark.range(0, n_rows, 1, 4), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 50
    assert sorted(
        path.suffix for path in tmp_path.iterdir() if path.suffix != ".crc"
    ) == ["", ".parquet"]


def test_batch_state_is_idempotent_and_recovers_from_failed_batch(
    spark, table, tmp_path
):
    state = BatchState(spark, str(tmp_path))
    batch_df = table(SCHEMA, [(None, 1)])
    for batch_id in (0, 0, 5, 3):
        state.add(batch_id, batch_df, ["country"])
    with pytest.raises(PySparkException):
        state.advance(
            6,
            spark.range(1).select(
                raise_error("made-up failure").cast("bigint").alias("n")
            ),
        )
    assert state.add(6, batch_df, ["country"]).collect() == [(None, 3)]


def test_scratch_directory_is_shared_and_deleted_only_on_success(spark):
    with files.scratch_folder(spark) as deleted_dir:
        assert deleted_dir.startswith(files.get_shared_directory(spark))
        assert files.materialize(spark.range(3), deleted_dir).count() == 3
    with pytest.raises(SimulatedCrash), files.scratch_folder(
        spark, files.create_scratch_directory(spark, "test")
    ) as retained_dir:
        raise SimulatedCrash
    assert not Path(urlparse(deleted_dir).path).exists()
    assert Path(urlparse(retained_dir).path).exists()


def test_shared_directory_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_directory(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(SimulatedCrash), settings(spark, overrides):
        raise SimulatedCrash
    assert [spark.conf.get(key) for key in overrides] == ["8", "false"]
