"""Approximate aggregations using sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_estimate

from lauter.operators import sketches
from lauter.operators.snapshots import SNAPSHOT_DATE_COLUMN
from lauter.queries.workspace import Workspace
from lauter.schema import GOLD_KEYS
from lauter.sources.tables import load_table


def approx_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct breweries per country and type across all snapshots.

    An id is counted in every group it has appeared in. ``n_rows`` is exact.
    """
    group_sketches = sketches.build_id_sketches(
        load_table(spark, data_dir, "brewery_snapshots"), GOLD_KEYS
    )
    return group_sketches.select(
        *GOLD_KEYS, "n_rows", hll_sketch_estimate("ids").alias("approx_breweries")
    )


def approx_ids_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and country, then use them to estimate cumulative distinct breweries per country.

    Sketches are mergeable, so adding a day does not require rescanning historical rows.
    """
    workspace = Workspace(spark, data_dir)
    daily_sketches = sketches.build_id_sketches(
        workspace.table("brewery_snapshots"), [SNAPSHOT_DATE_COLUMN, "country"]
    )
    sketch_table = workspace.partitioned("sketches", SNAPSHOT_DATE_COLUMN)
    sketch_table.replace_folders(daily_sketches)
    return sketches.estimate_cumulative_distinct(
        sketch_table.read(daily_sketches.schema)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the change feed's arrival delay, to help choose streaming watermarks.

    Returns one row per change date, with delays in microseconds. The count and the maximum are exact.
    """
    return sketches.estimate_delay_quantiles(
        load_table(spark, data_dir, "brewery_changes")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids and countries that account for at least 1% of the raw rows.

    Such values are placeholders or sources of skew. Null is counted as a value.
    """
    return sketches.find_frequent_values(
        load_table(spark, data_dir, "brewery_snapshots"), ["id", "country"]
    )
