"""Subcommands for table maintenance between reloads."""

from argparse import Action, Namespace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from lauter.cli.command import add_subcommand
from lauter.operators.snapshots import SNAPSHOT_DATE_COLUMN, state_as_of
from lauter.plans.history import Scd2Table
from lauter.plans.merge import (
    VERSIONED_COLUMNS,
    apply_changes,
    remove_outdated_copies,
    with_null_version,
)
from lauter.schema import RECORD_SCHEMA
from lauter.sources.parquet import read_mixed_parquet
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.sinks import append_rows

_SILVER = "the clean table"
_SNAPSHOTS = "Parquet files of daily raw snapshots"


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files left by appends in each partition."""
    _get_silver_table(spark, options).compact(max_file_rows=options.max_file_rows)


def repair(spark: SparkSession, options: Namespace) -> None:
    """Remove stale rows left by reloads when listings move between partitions."""
    append_rows(
        remove_outdated_copies(_get_silver_table(spark, options)), options.removed
    )


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of change messages into a silver table that is no longer reloaded."""
    table = _get_silver_table(spark, options)
    columns = table.stored_columns()
    if unexpected_columns := set(columns) - set(VERSIONED_COLUMNS):
        raise ValueError(
            f"merging would drop the columns {sorted(unexpected_columns)}; make a new table with --start-from"
        )
    if options.start_from and not columns:
        table.replace_all(
            with_null_version(
                read_mixed_parquet(spark, options.start_from, RECORD_SCHEMA)
            )
        )
    apply_changes(
        table,
        spark.read.parquet(options.changes),
        f"{options.state}/invalid",
        f"{options.state}/deleted",
    )


def restore(spark: SparkSession, options: Namespace) -> None:
    """Restore the silver table to a point in time from raw snapshots."""
    restored_df = state_as_of(spark.read.parquet(options.snapshots), options.moment)
    if restored_df.isEmpty():
        raise ValueError(f"no usable record had landed by {options.moment}")
    _get_silver_table(spark, options).replace_all(
        restored_df.withColumnRenamed(SNAPSHOT_DATE_COLUMN, "written_on")
    )


def history(spark: SparkSession, options: Namespace) -> None:
    """Update the SCD Type 2 history of names, types and countries with unprocessed snapshots."""
    Scd2Table(spark, options.output).extend(spark.read.parquet(options.snapshots))


def add_commands(subparsers: Action) -> None:
    """Register the table maintenance subcommands."""
    compact_parser = add_subcommand(subparsers, compact, silver=_SILVER)
    compact_parser.add_argument(
        "--max-file-rows",
        type=int,
        help="spread larger folders; default: one file each",
    )
    repair_parser = add_subcommand(
        subparsers, repair, silver=_SILVER, removed="the removed rows are listed here"
    )
    upsert_parser = add_subcommand(
        subparsers,
        upsert,
        silver=_SILVER,
        changes="Parquet files of messages",
        state="keeps invalid ones and deletes",
    )
    upsert_parser.add_argument(
        "--start-from",
        metavar="PATH",
        help="a reloaded table to copy if there is none yet",
    )
    restore_parser = add_subcommand(
        subparsers, restore, silver=_SILVER, snapshots=_SNAPSHOTS
    )
    restore_parser.add_argument(
        "--moment",
        type=_parse_utc_timestamp,
        required=True,
        help="such as 2025-05-06T12:00, by default UTC",
    )
    for parser in (compact_parser, repair_parser, upsert_parser, restore_parser):
        parser.add_argument(
            "--split-by",
            nargs="+",
            default=PartitionedTable.keys,
            help="silver's folders",
        )
    add_subcommand(
        subparsers, history, snapshots=_SNAPSHOTS, output="the history table"
    )


def _get_silver_table(spark: SparkSession, options: Namespace) -> PartitionedTable:
    return PartitionedTable(spark, options.silver, options.split_by)


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
