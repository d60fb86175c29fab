"""Check that every catalog query with reference SQL returns the same rows as DuckDB."""

from importlib import import_module

import pytest

from lauter.queries import catalog
from lauter.queries.reports_sql import TOP_CITIES
from tests.helpers import assert_matches_sql

# These queries have no exact expected result, so other modules test their properties instead.
WITHOUT_SQL = {
    "approx_delay_quantiles",
    "approx_gold_counts",
    "approx_hot_keys",
    "approx_ids_to_date",
    "gold_star_schema",
    "jsonl_export",
    "nearest_breweries",
    "predict_missing_country",
    "predict_missing_type",
    "silver_balanced_write",
    "silver_compaction",
    "suspect_record_scores",
}


@pytest.mark.parametrize(
    "name", [name for name in catalog.all_queries() if name not in WITHOUT_SQL]
)
def test_query_matches_reference_sql(on_all_tables, name):
    query = catalog.all_queries()[name]
    sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
    on_all_tables(
        lambda spark, data_dir: assert_matches_sql(
            query(spark, data_dir), data_dir, sql
        )
    )


def test_query_command_writes_result_to_output_path(spark, lauter, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    lauter("query", "top_cities", odd_dir, "--output", output_path)
    assert_matches_sql(spark.read.parquet(output_path), odd_dir, TOP_CITIES)
