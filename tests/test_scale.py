"""Scalability tests for physical plans and data skew handling."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from lauter.files import materialize
from lauter.operators import skew
from lauter.operators.walks import Walks
from lauter.queries import formats, history, ingest, quality, reports, steps
from lauter.queries.history_sql import SILVER_AS_OF
from lauter.queries.quality_sql import SILVER_QUARANTINE
from lauter.queries.reports_sql import GOLD_STANDARD_COUNTRIES
from lauter.session import settings
from lauter.storage.partitioned import PartitionedTable
from tests.helpers import assert_matches_sql, to_multiset, get_physical_plan

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
}


@pytest.fixture
def hot_rows(spark):
    """Return 30,000 skewed rows: half have key 0 and some have a null key."""
    id_col = col("id")
    return spark.range(30_000).withColumn(
        "key", when(id_col % 2 == 0, 0).when(id_col % 7 > 0, id_col % 1000)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, hot_rows, how):
    lookup_df = hot_rows.where("key < 500 OR key IS NULL").groupBy("key").count()
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = skew.salted_join(
            hot_rows, lookup_df, ["key"], "id", how
        ).withColumn("task", spark_partition_id())
        rows = joined_df.collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        hot_rows.join(lookup_df, "key", how)
    )
    assert max(to_multiset((row.task,) for row in rows).values()) < len(rows) / 5


def test_lookup_is_broadcast_only_within_size_threshold(spark, hot_rows, monkeypatch):
    lookup = skew.Lookup.of(hot_rows.groupBy("key").count(), ["key"])
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "Broadcast" in get_physical_plan(lookup.join(hot_rows, "id"))
        monkeypatch.setattr(skew, "BROADCAST_BYTES", lookup.n_bytes - 1)
        assert "Broadcast" not in get_physical_plan(lookup.join(hot_rows, "id"))


def test_large_lookup_join_distributes_duplicate_rows_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 100 = 0, id, 0) AS key"
    )
    lookup = skew.Lookup.of(skewed_df.groupBy("key").count(), ["key"])
    with settings(spark, SKEW_JOIN_SETTINGS):
        rows = (
            lookup.join(skewed_df, None)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        skewed_df.join(lookup.rows, "key")
    )
    assert max(to_multiset((row.task,) for row in rows).values()) < len(rows) / 5


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(history.silver_as_of, SILVER_AS_OF, id="silver_as_of"),
        pytest.param(
            quality.silver_quarantine, SILVER_QUARANTINE, id="silver_quarantine"
        ),
        pytest.param(
            reports.gold_standard_countries,
            GOLD_STANDARD_COUNTRIES,
            id="gold_standard_countries",
        ),
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_prefix_sum_accumulates_across_blocks(table):
    rows = [
        (key, position, position)
        for key in "ab"
        for position in range(1, 40)
        if position % 10 < 6
    ]
    result_df = skew.with_exclusive_prefix_sum(
        table("key string, at int, n int", rows),
        ["key"],
        "at",
        "n",
        "before",
        block_size=3,
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, sum(n for key, pos, n in rows if key == row[0] and pos < row[1]))
        for row in rows
    )


def test_large_feed_is_parsed_in_parallel_regardless_of_log_compression(spark):
    request_exprs = (
        "1L AS feed_id",
        "DATE '2025-05-01' AS run_date",
        "int(id) AS page",
        "1 AS attempt",
        "1 AS per_page",
    )
    log_df = materialize(
        spark.range(1, 20_001, 1, 1).selectExpr(
            *request_exprs, "200 AS http_status", "'[{}]' AS body"
        )
    )
    crawls = Walks.of(log_df)
    for records_df in (crawls.records(), crawls.records_by_feed()):
        assert re.search(
            r"ShuffledHashJoin[^\n]*BuildRight", get_physical_plan(records_df)
        )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        rows_per_task = to_multiset(crawls.records().select(spark_partition_id()))
    assert rows_per_task.total() == 20_000
    assert max(rows_per_task.values()) < 20_000 / 3


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(steps.dedup_by_key(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    count_plan = get_physical_plan(steps.group_count(spark, sample_dir))
    assert "ReadSchema: struct<brewery_type:string,country:string>" in count_plan
    assert "EqualTo(country,Valdrenia)" in get_physical_plan(
        steps.filter_equals(spark, sample_dir)
    )


def test_reading_selected_partitions_uses_partition_pruning(spark, table, tmp_path):
    silver = PartitionedTable(spark, str(tmp_path))
    df = table("country string", [("A",), ("B",)])
    silver.replace_all(df)
    pruned_df = silver.snapshot().rows(silver.folders_in(df.limit(1)))
    assert re.search(
        r"PartitionFilters: \[[^\]]*country_folder", get_physical_plan(pruned_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        formats.decode_pages,
        formats.jsonl_typed_scan,
        history.distinct_countries,
        history.snapshot_diff,
        ingest.flatten_pages,
        quality.column_profile,
        quality.fetch_health,
        reports.gold_subtotals,
    ],
)
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample_dir, query
):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_physical_plan(query(spark, sample_dir)),
    )
