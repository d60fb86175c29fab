"""Ingest fetched pages into the bronze layer."""

import logging
from datetime import date
from itertools import count
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from lauter import files
from lauter.operators.walks import (
    CRAWL_KEYS,
    Walks,
    has_records,
    is_complete,
    drop_superseded_crawls,
)
from lauter.sources.paged import PagedSource
from lauter.storage.bronze import BronzeTable
from lauter.storage.partitioned import PartitionedTable

log = logging.getLogger(__name__)

FETCH_POSITION_SCHEMA = "feed_id bigint, run_date date, page int, pos int"
LANDING_LOG_SCHEMA = "feed_id bigint, run_date date, outcome string, stop_page int, bronze_date date, bronze_records bigint"

OnError = Literal["raise", "skip", "truncate"]


class IncompleteFetchError(RuntimeError):
    """A walk ended at a failed request instead of at the end of its feed."""


def get_feed_snapshot_table(spark: SparkSession, root: str) -> BronzeTable:
    """Return a bronze table that holds the most recently landed crawl of each feed."""
    return BronzeTable(spark, root, FETCH_POSITION_SCHEMA, ("feed_id",))


def get_daily_version_table(spark: SparkSession, root: str) -> BronzeTable:
    """Return a bronze table that retains every daily version. Filters on ``run_date`` use partition pruning."""
    return BronzeTable(spark, root, FETCH_POSITION_SCHEMA, ("run_date",))


def fetch_and_land(
    source: PagedSource,
    feeds: DataFrame,
    bronze: BronzeTable,
    run_date: date,
    on_error: OnError = "raise",
    store: str | None = None,
) -> int:
    """Fetch each ``feed_id`` for ``run_date`` and land the records as described in ``land_walks``.

    Calling again with the same ``store`` resumes an interrupted fetch. A fetch rejected as incomplete
    restarts from scratch instead, since its stored failures would be rejected again.
    """
    spark = bronze.spark
    store = store or files.create_scratch_directory(spark, "fetch")
    candidate_dirs = (f"{store}/{run_date}-try-{attempt}" for attempt in count(1))
    attempt_dir = next(
        path for path in candidate_dirs if not files.exists(spark, f"{path}/_refused")
    )
    responses = source.fetch(feeds.withColumn("run_date", lit(run_date)), attempt_dir)
    try:
        return land_responses(responses, bronze, run_date, on_error, source.max_pages)
    except IncompleteFetchError:
        files.touch(spark, f"{attempt_dir}/_refused")
        raise


def land_responses(
    responses: DataFrame,
    bronze: BronzeTable,
    run_date: date | None = None,
    on_error: OnError = "raise",
    max_pages: int | None = None,
) -> int:
    """Run ``land_walks`` on a response log, filtering out ineligible crawls first to avoid parsing them."""
    if run_date is not None:
        responses = responses.where(col("run_date") == run_date)
    elif on_error != "skip":
        responses = drop_superseded_crawls(responses)
    return land_walks(Walks.of(responses, max_pages), bronze, run_date, on_error)


def land_walks(
    walks: Walks,
    bronze: BronzeTable,
    run_date: date | None = None,
    on_error: OnError = "raise",
) -> int:
    """Land the crawls for ``run_date``, or each feed's latest crawl by default, and return the record count.

    Empty crawls never overwrite existing data. ``on_error`` controls how incomplete crawls are handled:
    ``"raise"`` fails before writing, ``"skip"`` ignores the crawl, and ``"truncate"`` lands the records read so far.
    """
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}"
        )
    if run_date is not None:
        walks = walks.on(run_date)
    if on_error == "raise":
        _require_complete(walks if run_date else walks.where(_is_not_superseded()))
    if run_date is None:
        walks = walks.latest(complete_only=on_error == "skip")
    if on_error == "skip":
        walks = walks.where(is_complete())
    n_records = bronze.land(
        walks.records_by_feed() if "feed_id" in bronze.partition_by else walks.records()
    )
    log.info("landed %d records in %s", n_records, bronze.root)
    return n_records


def land_crawls_by_date(
    walks: Walks, bronze: BronzeTable, on_error: OnError = "raise"
) -> dict[date, int]:
    """Land all crawls in date order and return the record count for each date."""
    files.ensure_directory(bronze.spark, bronze.root)
    return {
        run_date: land_walks(walks, bronze, run_date, on_error)
        for run_date in walks.dates()
    }


def _is_not_superseded() -> Column:
    return coalesce(col("run_date") >= col("latest_date"), lit(True))


def _require_complete(walks: Walks) -> None:
    if incomplete := walks.ends.where(~is_complete()).first():
        raise IncompleteFetchError(
            f"feed {incomplete.feed_id} on {incomplete.run_date} stopped at page {incomplete.stop_page}: {incomplete.stop_reason}"
        )


def land_complete_crawls(
    walks: Walks, bronze: BronzeTable, run_date: date, landing_log: PartitionedTable
) -> None:
    """Land one day's complete crawls and log all of its crawls to a date-partitioned ``LANDING_LOG_SCHEMA`` table.

    A crawl's ``outcome`` is refused, empty or landed. Each feed's resulting date and record count are read from bronze.
    """
    land_walks(walks, bronze, run_date, on_error="skip")
    outcome = (
        when(~is_complete(), "refused").when(has_records(), "landed").otherwise("empty")
    )
    outcomes = files.materialize(
        walks.on(run_date).ends.select(
            *CRAWL_KEYS, outcome.alias("outcome"), "stop_page"
        )
    )
    # This filter removes no rows, but triggers dynamic partition pruning of the feeds that were not crawled.
    crawled_feeds = outcomes.where(col("run_date") == run_date).select("feed_id")
    bronze_counts = (
        bronze.line_counts(*CRAWL_KEYS)
        .join(crawled_feeds, "feed_id", "semi")
        .toDF("feed_id", "bronze_date", "bronze_records")
    )
    landing_log.replace_folders(
        outcomes.join(bronze_counts, "feed_id", "left").fillna({"bronze_records": 0})
    )


def summarise_crawls(walks: Walks) -> DataFrame:
    """Return each crawl's page, record and retried-page counts, and whether it completed."""
    counts = walks.pages.groupBy(*CRAWL_KEYS).agg(
        F.count("*").alias("n_pages"),
        F.sum("n_records").alias("n_records"),
        count_if(col("attempt") > 1).alias("n_retried"),
    )
    summary = walks.ends.join(counts, list(CRAWL_KEYS), "left").fillna(0)
    return summary.select(*counts.columns, is_complete().alias("complete"))
