"""Page fetchers that either call the live API or replay recorded responses."""

import http.client
import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from lauter.operators.walks import PAGE_KEYS, REQUEST_KEYS
from lauter.schema import as_struct
from lauter.sources.paged import RESPONSE_SCHEMA

_RESPONSES_PER_BATCH = 64
_EMPTY_ARRAY = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*")


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url`` and return its status and body; both are None on a timeout, connection error or unreadable body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode(
                response.headers.get_content_charset("utf-8")
            )
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException, UnicodeDecodeError, LookupError):
        return None, None


@dataclass(frozen=True)
class HttpFetcher:
    """Sends HTTP requests from the executors, at most ``connections`` at a time.

    ``url`` is a template such as ``https://host/listings?page={page}&per_page={per_page}``, which
    may also use ``{feed_id}`` and ``{run_date}``. Pass a custom ``get`` to add headers or a connection pool.
    """

    url: str
    connections: int = 8
    get: Callable[[str, float], tuple[int | None, str | None]] = http_get

    def __post_init__(self) -> None:
        if "{page" not in self.url:
            raise ValueError(
                "the URL needs a {page} placeholder, or the walk would never end"
            )

    def __call__(self, requests: DataFrame) -> DataFrame:
        sorted_requests = requests.repartition(
            self.connections, *PAGE_KEYS
        ).sortWithinPartitions(*PAGE_KEYS)
        fetch = partial(
            self._fetch_batches, to_arrow_schema(as_struct(RESPONSE_SCHEMA))
        )
        return sorted_requests.mapInArrow(fetch, RESPONSE_SCHEMA)

    def _fetch_batches(
        self, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        for responses in batched(self._fetch_each(requests), _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(responses), schema)

    def _fetch_each(self, requests: Iterable[dict]) -> Iterator[dict]:
        """Send requests in order, skipping finished crawls, so each task over-fetches a crawl by at most one page."""
        finished_crawl_key = None
        for request in requests:
            crawl_key = request["feed_id"], request["run_date"]
            if crawl_key == finished_crawl_key:
                continue
            start_time = time.monotonic()
            status, body = self.get(self.url.format_map(request), request["timeout"])
            elapsed_ms = int(1000 * (time.monotonic() - start_time))
            yield request | {
                "elapsed_ms": elapsed_ms,
                "http_status": status,
                "body": body,
            }
            if _ends_pagination(status, body, request["is_last_attempt"]):
                finished_crawl_key = crawl_key


def _ends_pagination(
    status: int | None, body: str | None, is_last_attempt: bool
) -> bool:
    if status is None or status >= 400 or body is None:
        return is_last_attempt
    return (
        _EMPTY_ARRAY.fullmatch(body) is not None
        or is_last_attempt
        and not _is_array(body)
    )


def _is_array(body: str) -> bool:
    try:
        return isinstance(
            json.loads(body, parse_int=str, parse_float=str, parse_constant=int), list
        )
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class RecordedFetcher:
    """Replays recorded responses, matching each request by page and attempt.

    With ``last_only``, the first attempt gets the last recorded response and later attempts get none.
    """

    log: DataFrame
    last_only: bool = False

    @classmethod
    def settled(cls, log: DataFrame) -> "RecordedFetcher":
        """Create a fetcher that replays each page's final response, so no retries are needed."""
        return cls(log, last_only=True)

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Match responses using only their key columns, so the bodies pass through a single semi-join."""
        replay_attempt = lit(1) if self.last_only else col("attempt")
        log_keys = self.log.select(
            *PAGE_KEYS, col("attempt").alias("logged"), replay_attempt.alias("attempt")
        )
        matched_keys = (
            log_keys.join(requests, list(REQUEST_KEYS), "semi")
            .groupBy(*PAGE_KEYS)
            .agg(F.max("logged").alias("attempt"))
        )
        responses = self.log.join(matched_keys, list(REQUEST_KEYS), "semi").withColumn(
            "attempt", replay_attempt
        )
        unmatched_first_pages = requests.where(col("page") == 1).join(
            log_keys, list(REQUEST_KEYS), "anti"
        )
        return responses.unionByName(unmatched_first_pages, allowMissingColumns=True)
