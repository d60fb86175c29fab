"""Subcommand for the daily batch reload."""

from argparse import Action, Namespace
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from typing import get_args

from pyspark.sql import SparkSession

from lauter import files
from lauter.cli.command import add_subcommand
from lauter.operators.clean import Cleaning
from lauter.plans.ingest import (
    OnError,
    get_feed_snapshot_table,
    fetch_and_land,
    land_responses,
)
from lauter.plans.layers import STAGES, MedallionPipeline
from lauter.schema import GOLD_KEYS, GOLD_MEASURE, literal_table
from lauter.sources.fetchers import HttpFetcher
from lauter.sources.jsonl import read_numbered_lines
from lauter.sources.paged import MAX_PAGE_SIZE, PagedSource
from lauter.storage.bronze import BronzeTable
from lauter.storage.layout import SINGLE_PARTITION_COLUMN
from lauter.storage.partitioned import Layout, PartitionedTable

_LAYERS_USED = {
    None: STAGES,
    "bronze": ("bronze",),
    "silver": ("bronze", "silver"),
    "gold": ("silver", "gold"),
}


def reload(spark: SparkSession, options: Namespace) -> None:
    """Ingest records into bronze, clean them into silver and publish aggregated counts to gold."""
    today = options.run_date or datetime.now(UTC).date()
    pipeline = MedallionPipeline(
        replace(_get_bronze_table(spark, options), compression=options.compression),
        PartitionedTable(spark, options.silver, options.split_by, options.layout),
        options.gold,
        Cleaning(options.key, options.require, options.trim),
        options.count_by,
        options.count_name,
        options.schema,
        written_on=today,
        full_refresh=options.full_refresh,
        quarantine_path=options.quarantine,
        min_percent=options.min_percent,
    )
    recovery_options = {
        "progress": options.progress,
        "retries": options.retries,
        "retry_delay": options.retry_delay,
    }
    pipeline.run(partial(_ingest, options, today), options.stage, **recovery_options)


def get_missing_options(options: Namespace) -> list[str]:
    """Return the options that the selected stages require but that were not provided."""
    missing = [
        f"--{layer}"
        for layer in _LAYERS_USED[options.stage]
        if not getattr(options, layer)
    ]
    if options.stage in (None, "bronze") and not (
        options.url or options.responses or options.lines
    ):
        missing.append("--url, --responses or --lines")
    return missing


def add_commands(subparsers: Action) -> None:
    """Register the ``reload`` subcommand."""
    parser = add_subcommand(subparsers, reload)
    source_group = parser.add_argument_group(
        "source, for the bronze stage"
    ).add_mutually_exclusive_group()
    source_group.add_argument(
        "--url",
        help="a paged service, such as https://host/list?page={page}&per_page={per_page}",
    )
    source_group.add_argument(
        "--responses", metavar="PATH", help="a Parquet log of page responses"
    )
    source_group.add_argument("--lines", metavar="PATH", help="JSON Lines files")

    fetch_group = parser.add_argument_group("fetching")
    fetch_group.add_argument(
        "--feeds",
        type=int,
        nargs="+",
        default=[0],
        help="the values of {feed_id} in the URL",
    )
    fetch_group.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="default: today, or the newest walks of a log",
    )
    fetch_group.add_argument(
        "--per-page", type=int, default=MAX_PAGE_SIZE, help="at most %(default)s"
    )
    fetch_group.add_argument(
        "--max-pages", type=int, help="pages per feed; default: all"
    )
    fetch_group.add_argument(
        "--timeout",
        type=float,
        default=10,
        help="seconds per request; default: %(default)s",
    )
    fetch_group.add_argument(
        "--connections",
        type=int,
        default=8,
        help="requests at a time; default: %(default)s",
    )
    fetch_group.add_argument(
        "--backoff",
        type=float,
        default=1,
        help="seconds before a first retry; default: %(default)s",
    )
    fetch_group.add_argument(
        "--on-error",
        choices=get_args(OnError),
        default="raise",
        help="for a walk that was cut short",
    )

    rules_group = parser.add_argument_group("rules")
    rules_group.add_argument(
        "--schema",
        metavar="DDL",
        help="the fields to keep; default: all, with inferred types",
    )
    rules_group.add_argument(
        "--key", nargs="+", default=Cleaning.key, help="one row is kept per key"
    )
    rules_group.add_argument(
        "--require",
        nargs="*",
        default=Cleaning.required,
        help="rows without these are dropped",
    )
    rules_group.add_argument(
        "--trim",
        nargs="*",
        default=Cleaning.trimmed,
        help="these lose their outer spaces",
    )
    rules_group.add_argument(
        "--split-by", nargs="+", default=PartitionedTable.keys, help="silver's folders"
    )
    rules_group.add_argument(
        "--count-by", nargs="+", default=GOLD_KEYS, help="gold's groups"
    )
    rules_group.add_argument(
        "--count-name", default=GOLD_MEASURE, help="gold's count column"
    )
    rules_group.add_argument(
        "--full-refresh",
        action="store_true",
        help="retire silver folders that got no rows",
    )

    checks_group = parser.add_argument_group("checks")
    checks_group.add_argument(
        "--quarantine",
        metavar="PATH",
        help="keep the lines that cleaning drops, with the reason",
    )
    checks_group.add_argument(
        "--min-percent",
        type=int,
        help="refuse counts that total less than this share of the last",
    )

    run_group = parser.add_argument_group("storage and restarts")
    for layer in STAGES:
        run_group.add_argument(f"--{layer}", metavar="PATH")
    run_group.add_argument(
        "--layout",
        choices=get_args(Layout),
        default="spread",
        help="files per silver folder",
    )
    run_group.add_argument(
        "--compression", metavar="CODEC", help="for bronze, such as gzip; default: none"
    )
    run_group.add_argument("--stage", choices=STAGES, help="run only this stage")
    run_group.add_argument(
        "--progress",
        metavar="PATH",
        help="a folder for this run, from which a restart resumes",
    )
    run_group.add_argument(
        "--retries",
        type=int,
        default=2,
        help="per request and per stage; default: %(default)s",
    )
    run_group.add_argument(
        "--retry-delay",
        type=float,
        default=0,
        help="seconds before a stage is tried again",
    )


def _get_bronze_table(spark: SparkSession, options: Namespace) -> BronzeTable:
    """Return the bronze table in the layout the source requires, or in its existing layout if no source is given."""
    entries = files.list_directory(spark, options.bronze) if options.bronze else []
    has_pages = (
        options.url
        or options.responses
        or any(name.startswith("feed_id=") for name in entries)
    )
    has_lines = options.lines or any(
        name.startswith(f"{SINGLE_PARTITION_COLUMN}=") for name in entries
    )
    if has_pages and has_lines:
        raise ValueError(
            f"{options.bronze} cannot hold both fetched pages and plain lines"
        )
    return (
        get_feed_snapshot_table(spark, options.bronze)
        if has_pages
        else BronzeTable(spark, options.bronze)
    )


def _ingest(options: Namespace, today: date, bronze: BronzeTable) -> int:
    spark = bronze.spark
    if options.lines:
        return bronze.land(read_numbered_lines(spark, options.lines))
    if options.responses:
        responses_df = spark.read.parquet(options.responses)
        return land_responses(
            responses_df, bronze, options.run_date, options.on_error, options.max_pages
        )
    feeds_df = literal_table(
        spark, "feed_id bigint", [(feed_id,) for feed_id in options.feeds]
    )
    fetcher = HttpFetcher(options.url, options.connections)
    retry_options = {
        "timeout": options.timeout,
        "retries": options.retries,
        "backoff": options.backoff,
    }
    source = PagedSource(fetcher, options.per_page, options.max_pages, **retry_options)
    pages_path = options.progress and f"{options.progress}/pages"
    return fetch_and_land(source, feeds_df, bronze, today, options.on_error, pages_path)
