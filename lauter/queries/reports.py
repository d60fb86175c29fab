"""Dashboard reports built on the brewery counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from lauter.operators import counts
from lauter.queries.workspace import Workspace
from lauter.schema import GOLD_KEYS
from lauter.sources.tables import load_table
from lauter.storage.sinks import write_single_file


def gold_standard_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct ids by country and type, mapping country codes and misspellings to standard names.

    A country missing from ``country_spellings`` keeps its stored name and has ``matched`` set to false,
    so no rows are dropped.
    """
    spellings = load_table(spark, data_dir, "country_spellings")
    return (
        counts.standardise_countries(
            load_table(spark, data_dir, "breweries"), spellings
        )
        .groupBy("matched", "world_region", *GOLD_KEYS)
        .agg(count("*").alias("n_rows"), count_distinct("id").alias("n_ids"))
    )


def gold_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by country and type, with all subtotals and shares.

    ``grain`` identifies the aggregation level, which also distinguishes a null type from a rolled-up column.
    """
    return counts.compute_subtotals(load_table(spark, data_dir, "breweries"))


def gold_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the counts to one row per country and one column per type.

    Null and empty types count as ``n_missing`` and unknown ones as ``n_other``, so the columns sum to
    ``n_total``.
    """
    return counts.pivot_counts_by_type(load_table(spark, data_dir, "breweries"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cities with the most breweries in each country.

    The grouping key includes state because city names are not unique. Ranks start at 1 and have no ties.
    """
    return counts.get_top_cities(load_table(spark, data_dir, "breweries"))


def single_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row counts by country and write date to a single file, then read it back."""
    workspace = Workspace(spark, data_dir)
    write_single_file(
        counts.count_by(workspace.table("breweries"), ["country", "written_on"]),
        workspace.path("freshness"),
    )
    published = spark.read.parquet(workspace.path("freshness"))
    return published.withColumn("n_files", lit(len(published.inputFiles())))
