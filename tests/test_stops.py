"""Crash recovery tests: a job interrupted mid-write loses no data and creates no duplicates when rerun."""

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat, lit

from lauter import files
from lauter.plans.audit import PublishValidator
from lauter.plans.layers import MedallionPipeline
from lauter.plans.live_counts import StreamingCounts
from lauter.plans.merge import apply_changes, with_null_version
from lauter.queries import live_sql, silver_sql
from lauter.schema import RECORD_SCHEMA
from lauter.sources.jsonl import read_json_lines
from lauter.sources.parquet import read_parquet
from lauter.sources.tables import load_table
from lauter.storage.bronze import BronzeTable
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.sinks import append_new, write_json_lines
from lauter.streaming import changes, records
from lauter.streaming.runner import StreamRunner, replay, slices
from tests.helpers import (
    SimulatedCrash,
    assert_table_matches_sql,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    killed_before_job_commit,
    run_sql,
)

SCHEMA = "country string, n bigint"


@pytest.fixture
def silver(spark, tmp_path) -> PartitionedTable:
    return PartitionedTable(spark, str(tmp_path / "silver"))


def test_retrying_interrupted_append_writes_rows_exactly_once(
    spark, silver, table, tmp_path
):
    df = table(SCHEMA, [("A", 1), ("B", 2)])
    unpartitioned_path = str(tmp_path / "plain")
    for root, append in (
        (silver.root, silver.append),
        (unpartitioned_path, lambda df: append_new(df, unpartitioned_path, "n")),
    ):
        with killed_before_job_commit(root):
            append(df)
        append(df)
        assert to_multiset(spark.read.parquet(root).select(df.columns)) == to_multiset(
            df
        )


def test_recover_completes_append_interrupted_during_file_move(
    silver, table, monkeypatch
):
    df = table(SCHEMA, [("A", 1), ("B", 2)])
    original_move = files.move_data

    def move_one_partition_and_crash(spark, source, target):
        name = next(filter(files.is_data, files.list_directory(spark, source)))
        original_move(spark, f"{source}/{name}", f"{target}/{name}")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_data", move_one_partition_and_crash)
        silver.append(df)
    assert read_parquet(silver.spark, f"{silver.root}/*").count() == 1
    silver.recover()
    assert to_multiset(silver.read()) == to_multiset(df)


def test_retrying_interrupted_merge_matches_uninterrupted_result(
    spark, silver, odd_dir, tmp_path
):
    silver.replace_all(with_null_version(load_table(spark, odd_dir, "breweries")))
    changes_df = load_table(spark, odd_dir, "brewery_changes")
    inserts_df = changes_df.where("change_kind = 'upsert'").withColumns(
        {
            "id": concat(lit("new "), "id"),
            "country": lit("Newland"),
            "message_id": col("message_id") + 10**9,
        }
    )
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns("brewery_changes.*")
    )
    changes_df.union(inserts_df).coalesce(1).write.parquet(str(tmp_path / "messages"))
    shutil.copy(
        next((tmp_path / "messages").glob("*.parquet")),
        data_dir / "brewery_changes.parquet",
    )
    merge_args = (
        load_table(spark, data_dir, "brewery_changes"),
        str(tmp_path / "invalid"),
        str(tmp_path / "deleted"),
    )
    for directory in (f"{silver.root}/_journal", f"{silver.root}/_appends"):
        with killed_before_job_commit(directory):
            apply_changes(silver, *merge_args)
    apply_changes(silver, *merge_args)
    assert_table_matches_sql(silver.read(), data_dir, silver_sql.SILVER_UPSERT)


def test_restarted_streaming_counts_match_uninterrupted_result(
    spark, odd_dir, tmp_path
):
    counts = StreamingCounts(spark, str(tmp_path / "state"), str(tmp_path / "gold"))
    runner = StreamRunner(str(tmp_path / "checkpoint"))
    with killed_before_job_commit(counts.groups.root):
        counts.start(load_table(spark, odd_dir, "breweries"))
    counts.start(load_table(spark, odd_dir, "breweries"))
    for stream in replay(
        load_table(spark, odd_dir, "brewery_changes"),
        "published_at",
        str(tmp_path / "inbox"),
        1,
    ):
        with killed_before_job_commit(counts.groups.root):
            changes.update_live_counts(stream, counts, runner).awaitTermination()
        changes.update_live_counts(stream, counts, runner).awaitTermination()
    assert_matches_sql(counts.gold(), odd_dir, live_sql.STREAM_GOLD_COUNTS)


def test_restarted_bronze_to_gold_stream_matches_batch_result(
    spark, silver, table, odd_dir, tmp_path
):
    pipeline = MedallionPipeline(
        BronzeTable(spark, str(tmp_path / "bronze")),
        silver,
        str(tmp_path / "gold"),
        schema=RECORD_SCHEMA,
    )
    first_df, second_df = slices(
        load_table(spark, odd_dir, "bronze_lines"), "ingest_seq", 2
    )
    pipeline.bronze.append(second_df)
    pipeline.load_silver()
    pipeline.bronze.append(
        first_df.union(
            table(first_df.schema, [(10**9, '{"id": "new", "country": "Newland"}')])
        )
    )
    with killed_before_job_commit(f"{silver.root}/_appends"):
        records.stream_bronze_to_gold(
            pipeline, StreamRunner(str(tmp_path / "checkpoint"))
        ).awaitTermination()
    records.stream_bronze_to_gold(
        pipeline, StreamRunner(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    assert to_multiset(pipeline.gold()) == to_multiset(
        [*run_sql(odd_dir, live_sql.STREAM_LAYERED_RUN)[1], ("Newland", None, 1)]
    )
    assert to_multiset(silver.read()) == to_multiset(pipeline.cleaned())


def test_task_failure_during_write_preserves_existing_data(spark, table, tmp_path):
    unshuffled_table = PartitionedTable(
        spark, str(tmp_path / "table"), layout="per_task"
    )
    export_path = str(tmp_path / "export")
    failing_df = spark.range(100).select(
        lit("B").alias("country"), (1 / (col("id") - 99)).cast("bigint").alias("n")
    )
    for write in (
        unshuffled_table.replace_all,
        lambda df: write_json_lines(df, export_path),
    ):
        write(table(SCHEMA, [("A", 1)]))
        with pytest.raises(PySparkException):
            write(failing_df)
    assert (
        unshuffled_table.read().collect()
        == read_json_lines(spark, export_path).collect()
        == [("A", 1)]
    )


def test_publish_validator_retains_baseline_after_crash(
    spark, table, tmp_path, monkeypatch
):
    validator = PublishValidator(spark, str(tmp_path / "gold"))
    original_write = DataFrameWriter.parquet

    def try_publish(total: int) -> bool:
        return validator.offer(table("brewery_count bigint", [(total,)]))[1]

    def truncate_gold_and_crash(writer, path):
        if path != validator.gold_path:
            return original_write(writer, path)
        original_write(table("brewery_count bigint").write.mode("overwrite"), path)
        raise SimulatedCrash

    assert try_publish(1000)
    published_files = list_data_files(validator.gold_path)
    with killed_before_job_commit(tmp_path):
        try_publish(900)
    assert list_data_files(validator.gold_path) == published_files
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DataFrameWriter, "parquet", truncate_gold_and_crash)
        try_publish(950)
    assert not try_publish(1)
    assert validator.serving_total() == 950
