"""Reconstruct the records a client would have read from a log of paginated responses.

A *crawl* is one pass over one feed on one day: pages 1, 2, ... up to the first page with no
records. The log has one row per request, with ``feed_id``, ``run_date``, ``page``, ``attempt``,
``per_page``, ``http_status`` and ``body``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    try_add,
    when,
)

from lauter.files import materialize
from lauter.functions import json
from lauter.operators.calendar import Calendar
from lauter.operators.clean import first_per_key
from lauter.operators.skew import lookup_join, with_exclusive_prefix_sum

CRAWL_KEYS = ("feed_id", "run_date")
PAGE_KEYS = (*CRAWL_KEYS, "page")
REQUEST_KEYS = (*PAGE_KEYS, "attempt")

# Page outcomes, encoded as integers so they can be aggregated without a sort.
_OUTCOMES = ["absent", "failed", "not_array", "empty", "records", "limit"]
_ABSENT, _FAILED, _NOT_ARRAY, _EMPTY, _RECORDS, _LIMIT = range(len(_OUTCOMES))


def status_ok() -> Column:
    """True if the request received a response with a non-error HTTP status."""
    return coalesce(col("http_status") < 400, lit(False))


def with_record_count(responses: DataFrame) -> DataFrame:
    """Add ``n_records``, which is null unless the request succeeded and returned a JSON array.

    Parsing is skipped if the column already exists.
    """
    if "n_records" in responses.columns:
        return responses
    return responses.withColumn(
        "n_records", when(status_ok(), json.array_length(col("body")))
    )


def explode_response_bodies(responses: DataFrame, *columns: str) -> DataFrame:
    """Explode valid responses to one row per element: ``columns``, 0-based ``pos``, ``raw_line`` and ``is_record``."""
    elements = when(
        col("n_records") > 0, json.array_elements(col("body"), col("n_records"))
    )
    exploded_df = with_record_count(responses).select(
        *columns, posexplode(elements).alias("pos", "raw_line")
    )
    return exploded_df.withColumn("is_record", col("raw_line").startswith("{"))


def get_latest_attempts(responses: DataFrame) -> DataFrame:
    """Return the latest attempt for each page."""
    return first_per_key(responses, PAGE_KEYS, [desc("attempt")])


def is_complete() -> Column:
    """True if the crawl ended without a failure, at an empty page or at its page limit."""
    return col("stop_reason").isin("empty", "limit")


def has_records() -> Column:
    """True if the crawl read at least one page of records."""
    return col("stop_page") > 1


def drop_superseded_crawls(responses: DataFrame) -> DataFrame:
    """Drop crawls older than their feed's latest non-empty crawl. Only first pages are parsed."""
    non_empty_first_pages = get_page_outcomes(responses.where(col("page") == 1)).where(
        col("outcome") == _RECORDS
    )
    latest_dates = non_empty_first_pages.groupBy("feed_id").agg(
        F.max("run_date").alias("newest")
    )
    joined_df = lookup_join(
        responses, latest_dates, ["feed_id"], spread_by="page", how="left"
    )
    return joined_df.where(
        col("newest").isNull() | (col("run_date") >= col("newest"))
    ).drop("newest")


def get_page_outcomes(responses: DataFrame) -> DataFrame:
    """Return each page's latest attempt, without its body, with ``n_records`` and ``outcome`` for ``find_crawl_ends``."""
    outcome = (
        when(~status_ok(), _FAILED)
        .when(col("n_records").isNull(), _NOT_ARRAY)
        .when(col("n_records") == 0, _EMPTY)
        .otherwise(_RECORDS)
    )
    classified_df = with_record_count(responses).select(
        *REQUEST_KEYS, "per_page", "n_records", outcome.alias("outcome")
    )
    return get_latest_attempts(classified_df)


def find_crawl_ends(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Return each crawl's ``stop_page`` and ``stop_reason``: absent, failed, not_array, empty or limit.

    ``latest_date`` is the date of the feed's latest non-empty crawl, and ``latest_complete_date`` is
    the date of the latest one that is also complete.
    """

    def build_entry(page: Column, outcome: Column) -> Column:
        return struct(page.alias("page"), outcome.alias("outcome"))

    def get_latest_run_date(condition: Column) -> Column:
        return F.max(when(condition, col("run_date"))).over(
            Window.partitionBy("feed_id")
        )

    # The first missing page is either page 1 or follows a logged page. Listing these candidates avoids a sort.
    entries = array(
        build_entry(col("page"), col("outcome")),
        build_entry(try_add("page", lit(1)), lit(_ABSENT)),
        build_entry(lit(1), lit(_ABSENT)),
        *([build_entry(lit(max_pages + 1), lit(_LIMIT))] if max_pages else []),
    )
    return (
        pages.select(*CRAWL_KEYS, inline(entries))
        .where(col("page") >= 1)
        .groupBy(*PAGE_KEYS)
        .agg(F.max("outcome").alias("outcome"))
        .where(col("outcome") != _RECORDS)
        .groupBy(*CRAWL_KEYS)
        .agg(
            F.min("page").alias("stop_page"),
            lit(_OUTCOMES)[min_by("outcome", "page")].alias("stop_reason"),
        )
        .withColumn("latest_date", get_latest_run_date(has_records()))
        .withColumn(
            "latest_complete_date", get_latest_run_date(has_records() & is_complete())
        )
    )


def get_pages_before_end(
    crawl_ends: DataFrame, pages: DataFrame, pages_per_block: int = 1024
) -> DataFrame:
    """Return the pages before each crawl's ``stop_page``, joined with the columns of ``crawl_ends``.

    Each ``crawl_ends`` row is replicated per block of pages to spread a long crawl's join across tasks.
    """
    blocks = crawl_ends.withColumn(
        "block", explode(sequence(lit(0), floor(col("stop_page") / pages_per_block)))
    )
    pages = pages.where(col("page") >= 1).withColumn(
        "block", floor(col("page") / pages_per_block)
    )
    return (
        pages.join(blocks, [*CRAWL_KEYS, "block"])
        .where(col("page") < col("stop_page"))
        .drop("block")
    )


def _join_response_bodies(
    pages: DataFrame, bodies: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Use a shuffle hash join with ``pages`` as the build side to avoid sorting the bodies.

    Without the hint, Spark picks a strategy from the log's file size. JSON compresses so well that Spark may
    broadcast the bodies and parse them all in the single task that holds the pages.
    """
    return bodies.join(pages.hint("shuffle_hash"), list(join_keys))


@dataclass(frozen=True)
class Walks:
    """The crawls in a response log: where each stopped (``ends``) and the ``pages`` before that point.

    Both are computed from a few bytes of metadata per page. Bodies are joined last, on the unique
    request key, so long feeds do not cause skew.
    """

    responses: DataFrame
    ends: DataFrame
    pages: DataFrame
    calendar: Calendar | None = None

    @classmethod
    def of(cls, responses: DataFrame, max_pages: int | None = None) -> "Walks":
        """Validate each response body once and materialize the page outcomes in shared storage."""
        observation = Observation()
        run_dates = array_join(collect_set("run_date").cast("array<string>"), " ")
        page_outcomes = materialize(
            get_page_outcomes(responses).observe(observation, run_dates.alias("days"))
        )
        calendar = Calendar(
            tuple(sorted(map(date.fromisoformat, observation.get["days"].split())))
        )
        crawl_ends = find_crawl_ends(page_outcomes, max_pages)
        return cls(
            responses,
            crawl_ends,
            get_pages_before_end(crawl_ends, page_outcomes),
            calendar,
        )

    def dates(self) -> tuple[date, ...]:
        """Return the sorted run dates, scanning the log only if ``calendar`` is not set."""
        return (self.calendar or Calendar.of(self.responses, "run_date")).dates

    def materialized(self) -> "Walks":
        """Return a copy with ``pages`` materialized, for jobs that read them more than once."""
        return replace(self, pages=materialize(self.pages))

    def where(self, condition: Column) -> "Walks":
        """Filter the crawls by a condition on the columns of ``ends``."""
        return replace(
            self, ends=self.ends.where(condition), pages=self.pages.where(condition)
        )

    def on(self, run_date: date) -> "Walks":
        """Return the crawls for ``run_date``. Response bodies from other dates are not read."""
        date_filter = col("run_date") == run_date
        return Walks(self.responses.where(date_filter), self.ends, self.pages).where(
            date_filter
        )

    def latest(self, complete_only: bool = False) -> "Walks":
        """Return the latest non-empty crawl for each feed."""
        return self.where(
            col("run_date")
            == col("latest_complete_date" if complete_only else "latest_date")
        )

    def pages_with_bodies(self) -> DataFrame:
        """Return ``pages`` joined with their response ``body``."""
        return _join_response_bodies(
            self.pages, self.responses.select(*REQUEST_KEYS, "body"), REQUEST_KEYS
        )

    def records(self) -> DataFrame:
        """Return one row per record, including duplicates, with its crawl keys, ``page``, ``pos`` and ``raw_line``."""
        return explode_response_bodies(self.pages_with_bodies(), *PAGE_KEYS)

    def records_by_feed(self, pages_per_group: int = 1024) -> DataFrame:
        """Like ``records``, but partitioned for writing: short feeds in one task, long feeds split by page range.

        Both sides are repartitioned before the join to avoid shuffling the bodies twice.
        """
        bodies, pages = (
            df.withColumn("group", floor(col("page") / pages_per_group)).repartition(
                "feed_id", "group"
            )
            for df in (self.responses.select(*REQUEST_KEYS, "body"), self.pages)
        )
        return explode_response_bodies(
            _join_response_bodies(pages, bodies, [*REQUEST_KEYS, "group"]), *PAGE_KEYS
        )

    def numbered_records(self) -> DataFrame:
        """Like ``records``, but with a 1-based ``record_no`` within each crawl."""
        pages = with_exclusive_prefix_sum(
            self.pages, CRAWL_KEYS, "page", "n_records", "earlier"
        )
        records = explode_response_bodies(
            replace(self, pages=pages).pages_with_bodies(), *PAGE_KEYS, "earlier"
        )
        return records.withColumn("record_no", col("earlier") + col("pos") + 1).drop(
            "earlier"
        )
