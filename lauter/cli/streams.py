"""Subcommands that stream files from an input directory. Each resumes from its ``--state`` directory."""

from argparse import Action, Namespace

from pyspark.sql import DataFrame, SparkSession

from lauter.cli.command import add_subcommand
from lauter.plans.ingest import get_feed_snapshot_table
from lauter.plans.latest import LatestStateTable
from lauter.plans.live_counts import StreamingCounts
from lauter.schema import MESSAGE_SCHEMA, RECORD_SCHEMA, SNAPSHOT_SCHEMA, Schema
from lauter.sources.paged import RESPONSE_SCHEMA
from lauter.sources.parquet import read_mixed_parquet
from lauter.storage.state import BatchState
from lauter.streaming import changes, pages, records
from lauter.streaming.runner import StreamRunner


def stream_land(spark: SparkSession, options: Namespace) -> None:
    """Land every change message exactly once as JSON Lines."""
    changes.land_messages(
        _read_inbox_stream(spark, options, MESSAGE_SCHEMA),
        options.output,
        _build_run_config(options),
    ).awaitTermination()


def stream_latest(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest message for each listing into a LatestStateTable."""
    table = LatestStateTable(spark, options.output)
    changes.upsert_latest_state(
        _read_inbox_stream(spark, options, MESSAGE_SCHEMA),
        table,
        _build_run_config(options),
    ).awaitTermination()


def stream_counts(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update gold counts from change messages, bootstrapping from the silver table."""
    counts = StreamingCounts(spark, f"{options.state}/counts", options.output)
    counts.start(read_mixed_parquet(spark, options.silver, RECORD_SCHEMA))
    changes.update_live_counts(
        _read_inbox_stream(spark, options, MESSAGE_SCHEMA),
        counts,
        _build_run_config(options),
    ).awaitTermination()


def stream_drop_repeats(spark: SparkSession, options: Namespace) -> None:
    """Drop messages that duplicate the previous message for the same listing within an hour."""
    messages_df = _read_inbox_stream(spark, options, MESSAGE_SCHEMA)
    changes.drop_consecutive_duplicates(
        messages_df,
        options.output,
        f"{options.state}/heard",
        _build_run_config(options),
    ).awaitTermination()


def stream_hourly(spark: SparkSession, options: Namespace) -> None:
    """Count changes per hour and country, and write late messages to a separate table."""
    messages_df = _read_inbox_stream(spark, options, MESSAGE_SCHEMA)
    hourly_state = BatchState(spark, f"{options.state}/hours")
    query = changes.count_hourly_changes(
        messages_df,
        hourly_state,
        options.late,
        _build_run_config(options),
        publish_path=options.output,
    )
    query.awaitTermination()


def stream_pages(spark: SparkSession, options: Namespace) -> None:
    """Ingest page responses into bronze, writing each feed once its pagination is complete."""
    responses_df = _read_inbox_stream(spark, options, RESPONSE_SCHEMA)
    bronze = get_feed_snapshot_table(spark, options.output)
    pages.ingest_complete_walks(
        responses_df, f"{options.state}/walks", bronze, _build_run_config(options)
    ).awaitTermination()


def stream_quality(spark: SparkSession, options: Namespace) -> None:
    """Flag the hours in which too many raw records lack an id or a country."""
    records.monitor_quality(
        _read_inbox_stream(spark, options, SNAPSHOT_SCHEMA),
        options.output,
        _build_run_config(options),
    ).awaitTermination()


def add_commands(subparsers: Action) -> None:
    """Register the streaming subcommands."""
    common_paths = {
        "inbox": "the folder to follow",
        "output": "the result",
        "state": "a lasting folder for this job alone",
    }
    for handler, extra_paths in (
        (stream_land, {}),
        (stream_latest, {}),
        (stream_counts, {"silver": "the clean table before the first message"}),
        (stream_drop_repeats, {}),
        (stream_hourly, {"late": "the table of late messages"}),
        (stream_pages, {}),
        (stream_quality, {}),
    ):
        parser = add_subcommand(subparsers, handler, **common_paths, **extra_paths)
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; default: stop when caught up",
        )
        parser.add_argument(
            "--max-files",
            type=int,
            help="Parquet files per batch; default: all that are new",
        )


def _read_inbox_stream(
    spark: SparkSession, options: Namespace, schema: Schema
) -> DataFrame:
    reader_options = (
        {"maxFilesPerTrigger": options.max_files} if options.max_files else {}
    )
    return (
        spark.readStream.schema(schema).options(**reader_options).parquet(options.inbox)
    )


def _build_run_config(options: Namespace) -> StreamRunner:
    return StreamRunner(f"{options.state}/checkpoint", options.every)
