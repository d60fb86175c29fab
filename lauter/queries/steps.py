"""Individual cleaning and aggregation steps, run in isolation to show the effect of each rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from lauter.operators.clean import first_per_key, require, trim_columns
from lauter.operators.counts import count_by
from lauter.operators.walks import Walks
from lauter.schema import GOLD_KEYS, GOLD_MEASURE
from lauter.sources.tables import load_table

_SHOWN = ("ingest_seq", "snapshot_date", "id", "name", "brewery_type", "country")


def _load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "brewery_snapshots").select(*_SHOWN)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a non-null country."""
    return require(_load_raw_records(spark, data_dir), "country")


def filter_equals(
    spark: SparkSession, data_dir: str, country: str = "Valdrenia"
) -> DataFrame:
    """Return the raw records whose country exactly matches ``country``."""
    return _load_raw_records(spark, data_dir).where(col("country") == country)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two gold grouping columns from the raw records, keeping duplicates."""
    return _load_raw_records(spark, data_dir).select(*GOLD_KEYS)


def replace_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with the country column trimmed."""
    return trim_columns(_load_raw_records(spark, data_dir), "country")


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw country value with its row count and trimmed form."""
    return count_by(
        _load_raw_records(spark, data_dir), ["country"], "n_rows"
    ).withColumn("trimmed", trim("country"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, keeping the earliest ingested record."""
    return first_per_key(_load_raw_records(spark, data_dir), ["id"], ["ingest_seq"])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries in silver, which are its partition values."""
    return load_table(spark, data_dir, "breweries").select("country").distinct()


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by country and type, giving the gold aggregation without cleaning."""
    return count_by(_load_raw_records(spark, data_dir), name="n_rows")


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver counts with columns renamed for reporting."""
    counts = count_by(load_table(spark, data_dir, "breweries"))
    return counts.withColumnsRenamed(
        {"brewery_type": "category", GOLD_MEASURE: "listings"}
    )


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records fetched per run date across all feeds."""
    pages = Walks.of(load_table(spark, data_dir, "api_pages")).pages
    return pages.groupBy("run_date").agg(F.sum("n_records").alias("n_records"))
