"""Tests for paginated fetching. The API is stubbed by a directory of page files served over ``file:`` URLs."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import col

from lauter.operators.walks import (
    REQUEST_KEYS,
    Walks,
    get_page_outcomes,
    get_pages_before_end,
    find_crawl_ends,
)
from lauter.plans.ingest import (
    IncompleteFetchError,
    get_feed_snapshot_table,
    fetch_and_land,
    summarise_crawls,
    land_walks,
)
from lauter.sources.fetchers import HttpFetcher, RecordedFetcher, http_get
from lauter.sources.paged import RESPONSE_SCHEMA, PagedSource
from lauter.sources.tables import load_table
from tests.helpers import SimulatedCrash, to_multiset, list_data_files

DAY = date(2025, 5, 1)


@pytest.fixture
def one_feed(table):
    return table("feed_id bigint, run_date date", [(7, DAY)])


def make_stub_fetcher(directory: Path, *pages: int | str | None) -> HttpFetcher:
    """Build a file-backed fetcher. Each page is a record count, a response body, or None for a failed request."""
    directory.mkdir(exist_ok=True)
    for page_number, page in enumerate(pages, 1):
        if page is not None:
            body = (
                page
                if isinstance(page, str)
                else json.dumps([{"id": f"{page_number}.{pos}"} for pos in range(page)])
            )
            (directory / f"7-{page_number}.json").write_text(body)
    return HttpFetcher(directory.as_uri() + "/{feed_id}-{page}.json", connections=2)


def logged(table, *responses: tuple[int, int, int | None, str | None]):
    """Build a response log DataFrame from ``(page, attempt, status, body)`` tuples."""
    return table(
        RESPONSE_SCHEMA,
        [
            (7, DAY, page, attempt, 2, 1, *response)
            for page, attempt, *response in responses
        ],
    )


class SpyFetcher:
    """Fetcher wrapper that records forwarded requests and raises SimulatedCrash on call number ``stop_at``."""

    def __init__(self, fetcher, stop_at: int | None = None):
        self.fetcher = fetcher
        self.stop_at = stop_at
        self.calls = 0
        self.requests = []

    def __call__(self, requests):
        self.calls += 1
        if self.calls == self.stop_at:
            raise SimulatedCrash
        self.requests += requests.collect()
        return self.fetcher(requests)


@pytest.mark.parametrize(
    ("pages", "max_pages", "n_records", "complete"),
    [
        pytest.param((2, 2, 1, 0), None, 5, True, id="to the end"),
        pytest.param((2, 1, 2, 0), 0, 5, True, id="a short page ends nothing"),
        pytest.param((2, 2, 1, 0), 2, 4, True, id="limited"),
        pytest.param((2, 0, 2, None), None, 2, True, id="nothing after the end counts"),
        pytest.param((2, None, 2, 0), None, 2, False, id="a failed request"),
        pytest.param((2, '{"id": 1}', 0), None, 2, False, id="a body that is no array"),
        pytest.param((0,), None, 0, True, id="an empty feed"),
    ],
)
def test_crawl_stop_conditions(
    one_feed, tmp_path, pages, max_pages, n_records, complete
):
    source = PagedSource(
        make_stub_fetcher(tmp_path, *pages), max_pages=max_pages, first_wave=3
    )
    summary_df = summarise_crawls(Walks.of(source.fetch(one_feed), max_pages))
    assert summary_df.select("n_records", "complete").collect() == [
        (n_records, complete)
    ]


def test_incomplete_crawl_overwrites_snapshot_only_in_truncate_mode(
    spark, one_feed, tmp_path
):
    bronze = get_feed_snapshot_table(spark, str(tmp_path / "bronze"))
    complete, incomplete, empty = (
        Walks.of(
            PagedSource(make_stub_fetcher(tmp_path / name, *pages)).fetch(one_feed)
        )
        for name, pages in (("good", (2, 1, 0)), ("broken", (2, None)), ("empty", (0,)))
    )
    assert land_walks(complete, bronze) == 3
    files_before = list_data_files(bronze.root)

    with pytest.raises(
        IncompleteFetchError, match="feed 7 on 2025-05-01 stopped at page 2"
    ):
        land_walks(incomplete, bronze)
    assert (
        land_walks(incomplete, bronze, on_error="skip")
        == land_walks(empty, bronze)
        == 0
    )
    assert list_data_files(bronze.root) == files_before

    assert (
        land_walks(incomplete, bronze, on_error="truncate")
        == bronze.raw_lines().count()
        == 2
    )


def test_records_are_independent_of_request_batch_size(spark, odd_dir):
    log_df = load_table(spark, odd_dir, "api_pages")
    expected = to_multiset(Walks.of(log_df).records())
    for initial_batch_size, growth in ((1, 2), (3000, 1)):
        source = PagedSource(
            RecordedFetcher.settled(log_df),
            first_wave=initial_batch_size,
            growth=growth,
        )
        assert to_multiset(Walks.of(source.fetch(log_df)).records()) == expected


def test_requests_apply_page_size_cap_max_pages_and_timeout(table, one_feed):
    fetcher = SpyFetcher(
        RecordedFetcher(logged(table, *((page, 1, 200, "[1]") for page in range(1, 9))))
    )
    PagedSource(fetcher, per_page=500, max_pages=3, first_wave=2).fetch(one_feed)
    assert to_multiset(
        (r.page, r.per_page, r.timeout) for r in fetcher.requests
    ) == to_multiset((p, 100, 10) for p in (1, 2, 3))


def test_interrupted_fetch_resumes_and_retries_only_failed_requests(
    table, one_feed, tmp_path
):
    log_df = logged(
        table,
        (1, 1, 200, "[1]"),
        (2, 1, 503, ""),
        (2, 3, 200, "[1, 2]"),
        (3, 1, 200, "[]"),
    )
    fetcher = SpyFetcher(RecordedFetcher(log_df), stop_at=2)
    source = PagedSource(fetcher, retries=2, first_wave=4)
    with pytest.raises(SimulatedCrash):
        source.fetch(one_feed, str(tmp_path))
    responses_df = source.fetch(one_feed, str(tmp_path))
    assert sorted((r.page, r.attempt) for r in fetcher.requests) == [
        (1, 1),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
        (4, 1),
    ]
    assert summarise_crawls(Walks.of(responses_df)).collect() == [
        (7, DAY, 2, 3, 1, True)
    ]


def test_retry_backoff_increases_with_each_attempt(table, one_feed, monkeypatch):
    delays = []
    monkeypatch.setattr(
        "lauter.sources.paged.time", SimpleNamespace(sleep=delays.append)
    )
    PagedSource(
        RecordedFetcher(logged(table, (1, 1, 503, ""))), retries=2, backoff=1.5
    ).fetch(one_feed)
    assert delays == [1.5, 3]


def test_request_batch_size_is_capped(table, one_feed):
    fetcher = SpyFetcher(
        RecordedFetcher(logged(table, *((page, 1, 200, "[1]") for page in range(1, 6))))
    )
    responses_df = PagedSource(fetcher, first_wave=1, largest_wave=3).fetch(one_feed)
    assert (fetcher.calls, len(fetcher.requests), responses_df.count()) == (3, 7, 5)


def test_fetch_and_land_resumes_after_crash_but_restarts_after_incomplete_fetch(
    spark, table, one_feed, tmp_path
):
    bronze = get_feed_snapshot_table(spark, str(tmp_path / "bronze"))
    first_page = (1, 1, 200, "[1]")

    def run_ingest(fetcher) -> int:
        source = PagedSource(fetcher, first_wave=1, growth=1)
        return fetch_and_land(
            source, one_feed, bronze, DAY, store=str(tmp_path / "pages")
        )

    with pytest.raises(IncompleteFetchError):
        run_ingest(RecordedFetcher(logged(table, first_page, (2, 1, 503, ""))))
    recovered_fetcher = SpyFetcher(
        RecordedFetcher(logged(table, first_page, (2, 1, 200, "[]"))), stop_at=2
    )
    with pytest.raises(SimulatedCrash):
        run_ingest(recovered_fetcher)
    assert run_ingest(recovered_fetcher) == 1
    assert [request.page for request in recovered_fetcher.requests] == [1, 2]


def test_crawl_without_responses_is_reported_as_incomplete(table, one_feed):
    responses_df = PagedSource(
        RecordedFetcher(logged(table, (1, 4, 200, "[1]"))), retries=2
    ).fetch(one_feed)
    assert summarise_crawls(Walks.of(responses_df)).collect() == [
        (7, DAY, 0, 0, 0, False)
    ]


def test_records_land_unchanged_when_page_has_deeply_nested_record(
    spark, table, tmp_path
):
    bronze = get_feed_snapshot_table(spark, str(tmp_path))
    records = ['{"id": 1.10}', '{"a": ' + "[" * 60 + "1e3" + "]" * 60 + "}"]
    land_walks(
        Walks.of(
            logged(table, (1, 1, 200, f"[{','.join(records)}]"), (2, 1, 200, "[]"))
        ),
        bronze,
    )
    assert [row.raw_line for row in sorted(bronze.raw_lines().collect())] == records


@pytest.mark.parametrize(
    "end", ["[]", "{}", "null", "<html>gone</html>", '[{"cut', "[NaN]"]
)
def test_live_fetch_makes_at_most_two_requests_past_the_end(one_feed, tmp_path, end):
    responses_df = PagedSource(make_stub_fetcher(tmp_path, 1, 1, *[end] * 62)).fetch(
        one_feed
    )
    assert responses_df.where(col("page") > 2).select(*REQUEST_KEYS).count() <= 2


@pytest.mark.parametrize(
    ("error", "status"),
    [(HTTPError("url", 503, "away", None, None), 503), (TimeoutError(), None)],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, status):
    def failing_urlopen(url, timeout):
        assert timeout == 2.5
        raise error

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert http_get("https://listings.example", 2.5) == (status, None)


@pytest.mark.parametrize(
    "option", [{"per_page": 0}, {"max_pages": -1}, {"timeout": 0}, {"retries": -1}]
)
def test_invalid_options_are_rejected(option):
    with pytest.raises(ValueError, match="must"):
        PagedSource(HttpFetcher("https://listings.example/{page}"), **option)


def test_url_template_requires_page_placeholder():
    with pytest.raises(ValueError, match="placeholder"):
        HttpFetcher("https://listings.example?size={per_page}")


@pytest.mark.parametrize("pages_per_block", [1, 3, 7])
def test_stop_page_is_joined_to_all_preceding_page_blocks(table, pages_per_block):
    pages_df = get_page_outcomes(
        logged(
            table, *((page, 1, 200, "[]" if page == 7 else "[1]") for page in range(10))
        )
    )
    result_df = get_pages_before_end(
        find_crawl_ends(pages_df), pages_df, pages_per_block
    )
    assert to_multiset(result_df.select("page", "stop_page")) == to_multiset(
        (page, 7) for page in range(1, 7)
    )


def test_run_dates_are_collected_during_page_validation(table):
    crawls = Walks.of(logged(table, (1, 1, 500, None)))
    assert crawls.calendar.dates == crawls.dates() == crawls.on(DAY).dates() == (DAY,)
    assert Walks.of(logged(table)).dates() == ()
