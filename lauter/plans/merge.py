"""Row-level merges into silver without a full reload. Only affected partitions are rewritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, lit, struct, when

from lauter import files
from lauter.operators.changes import (
    change_order,
    is_valid,
    deduplicate_messages,
    get_latest_valid_changes,
)
from lauter.operators.clean import get_arrival_order_columns, current_listings, require
from lauter.operators.skew import lookup_join
from lauter.schema import RECORD_FIELDS, Schema
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.sinks import append_new

MERGE_COMPARED_FIELDS = ("name", "brewery_type", "city", "state", "country")
VERSIONED_COLUMNS = (*RECORD_FIELDS, "changed_at", "message_id")
REPLACES_COLUMN = "_replaces"


def merge_by_key(
    table: PartitionedTable,
    source_df: DataFrame,
    key: Column,
    version: Column,
    removal_flag: str | None = None,
) -> None:
    """Upsert ``source_df`` into the table, keeping the row with the greater ``version`` for each key.

    Both sides must have the same columns and one row per key; wrap a nullable key in a struct. A row that
    changes partition is removed from the old one. A newer row with ``removal_flag`` set deletes its key.
    The target keys are scanned once. Merging the same rows again modifies no files.
    """
    table.recover()
    table.create()
    target_df = table.read(
        source_df.drop(removal_flag).schema if removal_flag else source_df.schema
    )
    target_versions = target_df.select(
        key.alias("_key"),
        version.alias("_version"),
        struct(*table.keys).alias(REPLACES_COLUMN),
    )
    source_df = source_df.withColumn("_key", key)
    # Unlike the outer join, the semi-join can broadcast a small batch and avoid shuffling the target table.
    joined_df = source_df.join(
        target_versions.join(source_df.select("_key"), "_key", "semi"), "_key", "left"
    )
    upserts_df = joined_df.where(
        col(REPLACES_COLUMN).isNull() | (version > col("_version"))
    )
    write_upserts(table, upserts_df.drop("_key", "_version"), key, removal_flag)


def write_upserts(
    table: PartitionedTable,
    upserts_df: DataFrame,
    key: Column,
    removal_flag: str | None = None,
) -> None:
    """Write rows already known to be new or newer than the stored version.

    ``REPLACES_COLUMN`` holds the partition values of the replaced row, or null for an insert. Only partitions
    with updates or deletes are read and rewritten; inserts into other partitions are appended as new files.
    """
    is_active = ~col(removal_flag) if removal_flag else lit(True)
    with files.scratch_folder(table.spark) as temp_dir:
        upserts_df = files.materialize(upserts_df, temp_dir)
        matched_df = require(upserts_df, REPLACES_COLUMN)
        active_df = upserts_df.where(is_active).drop(
            REPLACES_COLUMN, removal_flag or REPLACES_COLUMN
        )
        partitions = table.folders_in(
            matched_df.select(f"{REPLACES_COLUMN}.*").union(
                matched_df.where(is_active).select(*table.keys)
            )
        )
        in_rewritten_partition = table.folder().isin(*partitions)
        if partitions:
            target_df = table.snapshot(active_df.schema).rows(partitions)
            unchanged_df = target_df.join(
                matched_df.select(key.alias("_key")), key == col("_key"), "anti"
            )
            table.rewrite(
                unchanged_df.unionByName(active_df.where(in_rewritten_partition)),
                partitions,
            )
        table.append(active_df.where(~in_rewritten_partition))


def with_null_version(silver_df: DataFrame) -> DataFrame:
    """Return the current listings with null version columns, so that any change message supersedes them."""
    return current_listings(silver_df).select(
        *RECORD_FIELDS,
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("bigint").alias("message_id"),
    )


def apply_changes(
    table: PartitionedTable, messages: DataFrame, invalid_path: str, tombstone_path: str
) -> None:
    """Merge a batch of upserts and deletes into a table initialized from ``with_null_version``.

    Invalid messages are quarantined under ``invalid_path``. Deletes are recorded under
    ``tombstone_path``, so that a late-arriving older upsert cannot restore a deleted listing.
    """
    append_new(
        deduplicate_messages(messages.where(~is_valid())), invalid_path, "message_id"
    )
    with files.scratch_folder(table.spark) as temp_dir:
        latest_changes = files.materialize(get_latest_valid_changes(messages), temp_dir)
        deletes = latest_changes.where("is_deleted").select(
            "id", "changed_at", "message_id"
        )
        tombstones = append_new(deletes, tombstone_path, "message_id")
        changes_df = latest_changes.join(
            tombstones.groupBy("id").agg(F.max(change_order()).alias("_deleted")),
            "id",
            "left",
        )
        changes_df = changes_df.where(
            col("_deleted").isNull() | (change_order() >= col("_deleted"))
        ).drop("_deleted")
        merge_by_key(
            table, changes_df, col("id"), change_order(), removal_flag="is_deleted"
        )


def merge_snapshot(
    table: PartitionedTable,
    snapshot_df: DataFrame,
    compared: Sequence[str] = MERGE_COMPARED_FIELDS,
) -> None:
    """Merge a cleaned full snapshot into the table by id, and label every row with an ``outcome``.

    The outcome is inserted, updated, unchanged or delisted. Delisted rows are missing from the source and
    keep their previous values. The table must have the snapshot's columns; the merge adds ``outcome``.
    """
    table.recover()
    target_df = table.read(snapshot_df.schema)
    value_columns = [name for name in snapshot_df.columns if name != "id"]
    old, new = col("old"), col("new")
    is_unchanged = struct(*(old[name] for name in compared)) == struct(
        *(new[name] for name in compared)
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "delisted")
        .when(is_unchanged, "unchanged")
    )
    merged_df = (
        target_df.select("id", struct(*value_columns).alias("old"))
        .join(
            require(snapshot_df, "id").select(
                "id", struct(*value_columns).alias("new")
            ),
            "id",
            "full",
        )
        .select(
            "id",
            outcome.otherwise("updated").alias("outcome"),
            coalesce(new, old).alias("record"),
        )
    )
    table.rewrite(
        merged_df.select("id", "outcome", "record.*"), table.folders_in(target_df)
    )


def remove_outdated_copies(
    table: PartitionedTable, schema: Schema | None = None
) -> DataFrame:
    """Deduplicate the table to the latest row per non-null id, and return the removed rows.

    The result's ``kept`` column identifies the retained row. Per-country reloads leave stale duplicates
    when a listing moves or its country is renamed.
    """
    table.recover()
    snapshot = table.snapshot(schema)
    position_columns = get_arrival_order_columns(snapshot.rows())
    row_key_columns = list(
        dict.fromkeys([*position_columns, "id", *table.keys, "written_on"])
    )
    row_keys_df = require(snapshot.rows(), "id").select(row_key_columns)
    reverse_arrival_order = struct(
        *(bitwise_not(name).alias(name) for name in position_columns)
    )
    priority = struct(
        "written_on",
        reverse_arrival_order.alias("earliness"),
        struct(*position_columns, *table.keys).alias("row"),
    )
    duplicate_ids_df = (
        row_keys_df.groupBy("id")
        .agg(F.max(priority).alias("best"), count("*").alias("copies"))
        .where("copies > 1")
    )
    joined_df = lookup_join(
        row_keys_df, duplicate_ids_df, ["id"], spread_by=reverse_arrival_order
    )
    removed_df = files.materialize(
        joined_df.where(priority < col("best")).select(
            *row_key_columns, col("best.row").alias("kept")
        )
    )
    if partitions := table.folders_in(removed_df):
        outdated_keys_df = removed_df.select(
            struct(*row_key_columns).alias("_outdated")
        )
        table.rewrite(
            snapshot.rows(partitions).join(
                outdated_keys_df, struct(*row_key_columns) == col("_outdated"), "anti"
            ),
            partitions,
        )
    return removed_df
