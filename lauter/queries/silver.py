"""Write, lookup, maintenance and merge jobs for the silver table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from lauter.files import materialize
from lauter.operators.calendar import Calendar
from lauter.operators.changes import publish_date
from lauter.operators.clean import conform, current_listings, require, trim_columns
from lauter.operators.counts import count_by
from lauter.plans.merge import (
    MERGE_COMPARED_FIELDS,
    apply_changes,
    merge_snapshot,
    remove_outdated_copies,
    with_null_version,
)
from lauter.queries.workspace import Workspace
from lauter.schema import RECORD_SCHEMA, RECORD_FIELDS, text_schema
from lauter.storage.partitioned import PartitionedTable

REPORT_FILL = dict.fromkeys(
    ("name", "brewery_type", "city", "state", "country"), "unknown"
)


def _file_stats_by_country(table: PartitionedTable) -> DataFrame:
    return (
        table.file_sizes(text_schema("country"))
        .groupBy("country")
        .agg(
            F.sum("file_rows").alias("n_rows"),
            count("*").alias("n_files"),
            F.max("file_rows").alias("max_file_rows"),
        )
    )


def country_lookup(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("Valdrenia", "Tessim/Orvane", ""),
) -> DataFrame:
    """Return the silver rows for the given countries, reading only their partitions.

    Values are matched exactly. A country with no data returns no rows.
    """
    workspace = Workspace(spark, data_dir)
    silver = workspace.stored_silver(workspace.table("breweries"))
    schema = "country string, ingest_seq bigint, id string, name string, brewery_type string, city string"
    return reduce(
        DataFrame.unionByName,
        (silver.lookup(country, schema=schema) for country in countries),
    )


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by country in one pass, and return row and file counts per partition."""
    workspace = Workspace(spark, data_dir)
    return _file_stats_by_country(
        workspace.stored_silver(workspace.table("breweries"))
    ).drop("max_file_rows")


def silver_balanced_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a skewed table with at most 1% of its rows per file, and return file statistics.

    A large country partition is split across many tasks and files, while a small one still gets a single
    file. The limit is never below 100 rows.
    """
    workspace = Workspace(spark, data_dir)
    snapshots = trim_columns(
        require(workspace.table("brewery_snapshots"), "country"), "country"
    )
    table = workspace.partitioned()
    table.replace_all(
        snapshots, max_file_rows=max(100, (snapshots.count() + 99) // 100)
    )
    return _file_stats_by_country(table)


def silver_compaction(
    spark: SparkSession, data_dir: str, max_file_rows: int | None = None
) -> DataFrame:
    """Append each day's upserts by country, compact the table, and count files before and after.

    Small files slow down subsequent reads. Each partition is compacted to one file, unless
    ``max_file_rows`` splits the larger ones. Partitions that already have a single file are not rewritten.
    """
    workspace = Workspace(spark, data_dir)
    upserts = workspace.table("brewery_changes").where(col("change_kind") == "upsert")
    upserts = trim_columns(require(upserts, "country"), "country")
    table = workspace.partitioned()
    table.create()
    for day in Calendar.of(upserts, publish_date()).dates:
        table.append(upserts.where(publish_date() == day))
    stats_before = materialize(
        count_by(table.file_sizes(text_schema("country")), ["country"], "files_before")
    )
    table.compact(upserts.schema, max_file_rows)
    compacted = table.read("country string, message_id bigint").withColumn(
        "file", col("_metadata.file_path")
    )
    stats_after = compacted.groupBy("country").agg(
        count("*").alias("n_rows"),
        count_distinct("message_id").alias("n_messages"),
        count_distinct("file").alias("files_after"),
    )
    return stats_after.join(stats_before, "country").select(
        "country", "n_rows", "n_messages", "files_before", "files_after"
    )


def silver_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a narrow reporting table with strings trimmed and missing values filled with ``unknown``.

    No rows are dropped or merged. Types are also lowercased, and ``n_filled`` counts the filled values per row.
    """
    workspace = Workspace(spark, data_dir)
    conformed = conform(
        workspace.table("breweries"),
        ["ingest_seq", "id"],
        REPORT_FILL,
        lower_case=["brewery_type"],
    )
    conformed.write.parquet(workspace.path("conformed"))
    return spark.read.schema(conformed.schema).parquet(workspace.path("conformed"))


def silver_repair_moved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stale duplicates from silver, and return each with a reference to the retained row.

    A listing that changes country stays in its old partition until that is reloaded, so it is counted twice.
    The most recently written row is retained; rows with a null id are not deduplicated.
    """
    workspace = Workspace(spark, data_dir)
    breweries = workspace.table("breweries")
    removed = remove_outdated_copies(
        workspace.stored_silver(breweries), breweries.schema
    )
    retained = col("kept")
    return removed.withColumns(
        {"kept_seq": retained["ingest_seq"], "kept_country": retained["country"]}
    ).drop("kept")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all change messages into silver as a single batch, and return the resulting table.

    The latest valid message per id is applied: a delete removes the record and an upsert sets all its fields.
    Invalid messages go to a quarantine table. ``message_id`` is null for rows not affected by any message.
    """
    workspace = Workspace(spark, data_dir)
    silver = workspace.stored_silver(with_null_version(workspace.table("breweries")))
    apply_changes(
        silver,
        workspace.table("brewery_changes"),
        workspace.path("invalid"),
        workspace.path("deleted"),
    )
    return silver.read(
        "id string, name string, brewery_type string, city string, country string, message_id bigint"
    )


def silver_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw snapshot into silver by id, and return the table with each row's merge outcome.

    Unlike a reload, this soft-deletes breweries missing from the source by marking them ``delisted``.
    """
    workspace = Workspace(spark, data_dir)
    silver = workspace.stored_silver(
        current_listings(workspace.table("breweries")).select(
            "ingest_seq", *RECORD_FIELDS
        )
    )
    merge_snapshot(
        silver,
        workspace.layers(workspace.landed_lines(), schema=RECORD_SCHEMA).cleaned(),
    )
    return silver.read(text_schema("id", "outcome", *MERGE_COMPARED_FIELDS))
