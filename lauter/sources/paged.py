"""Reader for a paginated API with an unknown page count, fetching pages and feeds in parallel."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from lauter import files
from lauter.operators.skew import salted_join
from lauter.operators.walks import PAGE_KEYS, CRAWL_KEYS, with_record_count
from lauter.schema import as_struct
from lauter.session import SIZE_BASED_SCAN_SETTINGS, settings

MAX_PAGE_SIZE = 100

RESPONSE_SCHEMA = "feed_id bigint, run_date date, page int, attempt int, per_page int, elapsed_ms int, http_status int, body string"

Fetcher = Callable[[DataFrame], DataFrame]
"""Maps requests to rows of ``RESPONSE_SCHEMA``.

A request has the first five of those columns, ``timeout`` in seconds, and ``is_last_attempt``. A request
with no response counts as failed, whether it is returned with a null ``http_status`` or omitted.
A row for page 1 must always be returned, so that every crawl appears in the log.
"""

_PAGES_PER_BLOCK = 1024
# Disable the idle timeout: requests have their own, and a worker waiting on a slow API must not be treated as stalled.
_FETCH_SETTINGS = {
    **SIZE_BASED_SCAN_SETTINGS,
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "0",
}


@dataclass(frozen=True)
class PagedSource:
    """Fetches batches of consecutive pages until pagination ends for every crawl.

    The first batch has ``first_wave`` pages per crawl and each later one grows by a factor of ``growth``, up
    to ``largest_wave``, which limits both over-fetching and the work lost to an interruption.
    A failed request is retried up to ``retries`` times, with a delay that starts at ``backoff`` seconds
    and doubles each time. ``max_pages`` of None or 0 means no limit.
    """

    fetcher: Fetcher
    per_page: int = MAX_PAGE_SIZE
    max_pages: int | None = None
    timeout: float = 10
    retries: int = 0
    backoff: float = 0
    first_wave: int = 64
    growth: int = 8
    largest_wave: int = 1 << 21

    def __post_init__(self) -> None:
        if (
            min(
                self.per_page,
                self.timeout,
                self.first_wave,
                self.growth,
                self.largest_wave,
            )
            <= 0
        ):
            raise ValueError(
                "per_page, timeout, growth and the sizes of waves must be positive"
            )
        if min(self.max_pages or 0, self.retries, self.backoff) < 0:
            raise ValueError("max_pages, retries and backoff must not be negative")

    def fetch(self, crawls: DataFrame, checkpoint_dir: str | None = None) -> DataFrame:
        """Fetch the crawls identified by ``feed_id`` and ``run_date``, and return the response log.

        Each attempt at each batch is written to ``checkpoint_dir`` before the next starts. Losing an
        executor therefore causes no refetch, and an interrupted fetch resumes where it left off when
        called again with the same crawls, options and ``checkpoint_dir``.
        """
        spark = crawls.sparkSession
        checkpoint_dir = checkpoint_dir or files.create_scratch_directory(
            spark, "fetch"
        )
        crawls = crawls.select(*CRAWL_KEYS).distinct()
        paths = []
        for first, last in self._waves():
            batch_paths = self._fetch_wave(
                _expand_page_range(crawls, first, last),
                checkpoint_dir,
                f"pages-{first}-{last}",
            )
            paths += batch_paths
            non_empty = _read_page_batches(spark, checkpoint_dir, batch_paths).where(
                col("n_records") > 0
            )
            if (
                last == self.max_pages
                or non_empty.where(col("page") == last).coalesce(1).isEmpty()
            ):
                break
            crawls = (
                non_empty.groupBy(*CRAWL_KEYS)
                .count()
                .where(col("count") > last - first)
                .select(*CRAWL_KEYS)
            )
        return _read_page_batches(spark, checkpoint_dir, paths)

    def _fetch_wave(
        self, pages: DataFrame, checkpoint_dir: str, batch_name: str
    ) -> list[str]:
        """Fetch a batch of pages, retrying failures, and return the output path of each attempt."""
        spark, paths = pages.sparkSession, []
        for attempt in range(1, self.retries + 2):
            if paths:
                pages = files.materialize(
                    _get_pages_to_retry(
                        pages, _read_page_batches(spark, checkpoint_dir, paths[-1:])
                    )
                )
                if pages.isEmpty():
                    break
            paths.append(f"{checkpoint_dir}/wave={batch_name}-attempt-{attempt}")
            self._request_once(pages, attempt, paths[-1])
        return paths

    def _waves(self) -> Iterator[tuple[int, int]]:
        first, batch_size = 1, self.first_wave
        while True:
            last = first + batch_size - 1
            yield first, min(last, self.max_pages or last)
            first = last + 1
            batch_size = min(batch_size * self.growth, self.largest_wave)

    def _request_once(self, pages: DataFrame, attempt: int, path: str) -> None:
        spark = pages.sparkSession
        if files.exists(spark, f"{path}/_fetched"):
            return
        if attempt > 1:
            time.sleep(self.backoff * 2 ** (attempt - 2))
        requests = pages.select(
            *PAGE_KEYS,
            lit(attempt).alias("attempt"),
            lit(min(self.per_page, MAX_PAGE_SIZE)).alias("per_page"),
            lit(float(self.timeout)).alias("timeout"),
            lit(attempt > self.retries).alias("is_last_attempt"),
        )
        responses = with_record_count(
            self.fetcher(requests).to(as_struct(RESPONSE_SCHEMA))
        )
        with settings(spark, _FETCH_SETTINGS):
            responses.write.parquet(path, mode="overwrite", partitionBy="run_date")
        files.touch(spark, f"{path}/_fetched")


def _read_page_batches(
    spark: SparkSession, checkpoint_dir: str, paths: list[str]
) -> DataFrame:
    schema = as_struct(f"{RESPONSE_SCHEMA}, n_records int")
    return (
        spark.read.schema(schema)
        .option("basePath", checkpoint_dir)
        .parquet(*paths)
        .select(schema.names)
    )


def _expand_page_range(crawls: DataFrame, first: int, last: int) -> DataFrame:
    """Generate pages ``first`` to ``last`` per crawl. Long ranges are repartitioned by block before exploding."""
    block_starts = sequence(lit(first), lit(last), lit(_PAGES_PER_BLOCK))
    blocks = crawls.select(*CRAWL_KEYS, explode(block_starts).alias("start"))
    if last - first >= _PAGES_PER_BLOCK:
        blocks = blocks.repartition(
            crawls.sparkSession.sparkContext.defaultParallelism, *CRAWL_KEYS, "start"
        )
    pages = sequence("start", least(col("start") + _PAGES_PER_BLOCK - 1, lit(last)))
    # The filter removes nothing here, but Spark pushes it down through a join to the response log scan.
    return blocks.select(*CRAWL_KEYS, explode(pages).alias("page")).where(
        col("page").between(first, last)
    )


def _get_pages_to_retry(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the pages with no successful response, excluding any after a crawl's first empty page."""
    successful = responses.where(col("n_records").isNotNull())
    end_pages = (
        successful.where(col("n_records") == 0)
        .groupBy(*CRAWL_KEYS)
        .agg(F.min("page").alias("end_page"))
    )
    pages = salted_join(pages, end_pages, CRAWL_KEYS, spread_by="page", how="left")
    pages_in_range = pages.where(
        col("end_page").isNull() | (col("page") < col("end_page"))
    )
    return pages_in_range.join(successful, list(PAGE_KEYS), "anti").select(*PAGE_KEYS)
