"""Tests that sketch estimates match the exact results within their error bounds."""

import pytest
from pyspark.sql.functions import col, hll_sketch_estimate, length, lit, when

from lauter.operators import sketches
from lauter.queries import estimates
from tests.helpers import run_sql

CLEAN_ROWS_SQL = """(SELECT * REPLACE (trim(country, ' ') AS country) FROM brewery_snapshots
           WHERE id IS NOT NULL AND country IS NOT NULL)"""


def within_tolerance(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_gold_counts_within_tolerance(on_all_tables):
    sql = f"SELECT country, brewery_type, count(*), count(DISTINCT id) FROM {CLEAN_ROWS_SQL} GROUP BY ALL"

    def check(spark, data_dir):
        _, exact = run_sql(data_dir, sql)
        actual = estimates.approx_gold_counts(spark, data_dir).collect()
        assert {row[:3]: row[3] for row in actual} == {
            row[:3]: within_tolerance(row[3]) for row in exact
        }
        assert all(row.approx_breweries >= 1 for row in actual)

    on_all_tables(check)


def test_approx_ids_to_date_within_tolerance(on_all_tables):
    sql = f"""
        SELECT day, country, count(DISTINCT snapshot_date),
               count(DISTINCT id) FILTER (snapshot_date = day), count(DISTINCT id)
        FROM (SELECT DISTINCT snapshot_date AS day, country FROM {CLEAN_ROWS_SQL}) JOIN {CLEAN_ROWS_SQL} USING (country)
        WHERE snapshot_date <= day GROUP BY ALL
    """

    def check(spark, data_dir):
        actual = estimates.approx_ids_to_date(spark, data_dir).collect()
        assert {row[:3]: row[3:] for row in actual} == {
            row[:3]: within_tolerance(row[3:]) for row in run_sql(data_dir, sql)[1]
        }

    on_all_tables(check)


def test_approx_delay_quantiles_within_rank_tolerance(on_all_tables):
    sql = """
        SELECT CAST(changed_at AS DATE), list_sort(list(epoch_us(published_at) - epoch_us(changed_at)))
        FROM (SELECT DISTINCT * FROM brewery_changes WHERE changed_at IS NOT NULL) GROUP BY 1
    """

    def check(spark, data_dir):
        delays_by_date = dict(run_sql(data_dir, sql)[1])
        actual = estimates.approx_delay_quantiles(spark, data_dir).collect()
        assert sorted(row.change_date for row in actual) == sorted(delays_by_date)
        for row in actual:
            delays = delays_by_date[row.change_date]
            assert (row.n_messages, row.max_us) == (len(delays), delays[-1])
            for percentile in (50, 95, 99):
                rank, tolerance = (
                    percentile / 100 * len(delays),
                    0.005 * len(delays) + 1,
                )
                assert row[f"p{percentile}_us"] in [
                    delay
                    for i, delay in enumerate(delays, 1)
                    if abs(i - rank) <= tolerance
                ]

    on_all_tables(check)


def test_approx_hot_keys_within_tolerance(on_all_tables):
    sql = """SELECT 'id', id, count(*) FROM brewery_snapshots GROUP BY id
             UNION ALL SELECT 'country', country, count(*) FROM brewery_snapshots GROUP BY country"""

    def check(spark, data_dir):
        exact = {row[:2]: row[2] for row in run_sql(data_dir, sql)[1]}
        total = sum(exact.values()) / 2
        actual = estimates.approx_hot_keys(spark, data_dir).collect()
        assert {row[:2] for row in actual} >= {
            key for key, count in exact.items() if count >= total / 100
        }
        for row in actual:
            assert row.total_rows == total
            assert exact[row[:2]] >= total / 200
            assert abs(row.approx_rows - exact[row[:2]]) <= total / 200

    on_all_tables(check)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_id = col("id")
    key = (
        when(row_id % 100 == 0, "hot")
        .when(row_id % 250 == 1, "warm")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(0, 500_000, 1, 300).select(
        key.alias("id"), lit("A").alias("country")
    )
    assert sketches.find_frequent_values(df, ["id"]).collect() == [
        ("id", "hot", within_tolerance(5000), 500_000)
    ]
    summary = (
        sketches.build_id_sketches(df, ["country"])
        .select(hll_sketch_estimate("ids"), length("ids"))
        .first()
    )
    assert summary[0] == within_tolerance(493_002)
    assert summary[1] < 20_000
    with pytest.raises(ValueError, match="resolve"):
        sketches.find_frequent_values(df, ["id"], min_share=0.0001)
