"""Bronze ingestion jobs for paginated API responses. The ``api_pages`` table simulates the live API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at

from lauter.functions import json
from lauter.operators.fields import coverage_by_version, parse_fields
from lauter.operators.walks import PAGE_KEYS, Walks
from lauter.plans.ingest import (
    LANDING_LOG_SCHEMA,
    get_daily_version_table,
    get_feed_snapshot_table,
    land_complete_crawls,
    land_crawls_by_date,
    land_walks,
)
from lauter.queries.workspace import Workspace
from lauter.schema import text_schema
from lauter.sources.fetchers import RecordedFetcher
from lauter.sources.paged import PagedSource
from lauter.sources.tables import load_table


def _fetch_walks(request_log: DataFrame, max_pages: int | None = None) -> Walks:
    return Walks.of(
        PagedSource(RecordedFetcher.settled(request_log), max_pages=max_pages).fetch(
            request_log
        ),
        max_pages,
    )


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through every crawl and return each page's record count and first and last id.

    Returns one row per page, stopping before the first page that is missing, failed, empty or not a JSON
    array. Retried pages use the latest attempt. ``is_short`` flags pages with fewer records than
    requested; these do not stop pagination.
    """
    pages = _fetch_walks(load_table(spark, data_dir, "api_pages")).pages_with_bodies()
    id_columns = (
        json.decode(element_at("records", index), text_schema("id"))["id"].alias(name)
        for name, index in (("first_id", 1), ("last_id", -1))
    )
    return pages.withColumn(
        "records", json.array_elements(col("body"), col("n_records"))
    ).select(
        *PAGE_KEYS,
        "n_records",
        (col("n_records") < col("per_page")).alias("is_short"),
        *id_columns,
    )


def page_limit(
    spark: SparkSession, data_dir: str, max_pages: int | None = 3
) -> DataFrame:
    """Fetch at most ``max_pages`` pages per crawl for a trial run, and number the records.

    Returns one row per record. Pages beyond the limit are never requested; None or 0 disables the limit.
    """
    records = _fetch_walks(
        load_table(spark, data_dir, "api_pages"), max_pages
    ).numbered_records()
    return parse_fields(records, text_schema("id")).select(
        *PAGE_KEYS, "pos", "record_no", "id"
    )


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each crawl's pages into sequentially numbered records, keeping duplicates."""
    records = Walks.of(load_table(spark, data_dir, "api_pages")).numbered_records()
    return parse_fields(records, text_schema("id", "name")).select(
        "feed_id", "run_date", "record_no", "id", "name"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds one run date at a time and return the final contents of bronze.

    Each feed retains its latest non-empty crawl, even if a failure truncated it. Returns one row per
    record, including duplicates. ``n_fields`` counts all fields in the record, to show that unknown and
    null fields are preserved.
    """
    workspace = Workspace(spark, data_dir)
    crawls = _fetch_walks(workspace.table("api_pages")).materialized()
    bronze = get_feed_snapshot_table(spark, workspace.path("bronze"))
    land_crawls_by_date(crawls, bronze, on_error="truncate")
    lines = bronze.raw_lines().withColumn("n_fields", json.field_count(col("raw_line")))
    output_fields = ("id", "name", "brewery_type", "country")
    return parse_fields(lines, text_schema(*output_fields)).select(
        *bronze.position_columns, *output_fields, "n_fields"
    )


def bronze_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only complete crawls and return the outcome of every crawl.

    A partial fetch would look like brewery closures, so it is marked ``refused`` and the feed retains its
    previous snapshot. ``bronze_date`` and ``bronze_records`` describe the feed's snapshot after each run.
    """
    workspace = Workspace(spark, data_dir)
    crawls = Walks.of(workspace.table("api_pages")).materialized()
    bronze = get_feed_snapshot_table(spark, workspace.path("bronze"))
    landing_log = workspace.partitioned("landing_log", "run_date", layout="per_task")
    landing_log.create()
    for run_date in crawls.dates():
        land_complete_crawls(crawls, bronze, run_date, landing_log)
    return landing_log.read(LANDING_LOG_SCHEMA)


def bronze_versioned_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each daily fetch as a version and return field coverage per version.

    The latest date is ingested twice to simulate a rerun, which overwrites only that version.
    """
    workspace = Workspace(spark, data_dir)
    crawls = Walks.of(workspace.table("api_pages")).materialized()
    versioned_table = get_daily_version_table(spark, workspace.path("bronze"))
    if landed_dates := land_crawls_by_date(
        crawls, versioned_table, on_error="truncate"
    ):
        land_walks(crawls, versioned_table, max(landed_dates), on_error="truncate")
    return coverage_by_version(versioned_table.raw_lines())
