"""Operators for change data capture (CDC) messages, which may be late, duplicated or out of order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    lead,
    lit,
    sha2,
    struct,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import DoubleType

from lauter.functions import json
from lauter.functions.time import hour_start, to_epoch_seconds
from lauter.operators.clean import all_not_null, first_per_key, require, trim_columns
from lauter.schema import DETAIL_FIELDS, RECORD_SCHEMA

LAST_SEEN_SCHEMA = (
    "id string, published_at timestamp_ntz, message_id bigint, content binary"
)


def publish_date() -> Column:
    """Return the date on which a message was published."""
    return col("published_at").cast("date")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. Duplicates are identical in every field, so the ordering is irrelevant."""
    return first_per_key(messages, ["message_id"], ["published_at"])


def is_valid() -> Column:
    """Return true for a delete, or an upsert with a country, that has non-null ``id`` and ``changed_at``."""
    kind = col("change_kind")
    is_valid_operation = (kind == "delete") | (
        (kind == "upsert") & col("country").isNotNull()
    )
    return all_not_null(["id", "changed_at", "change_kind"]) & is_valid_operation


def change_order(prefix: str = "") -> Column:
    """Return a sort key that orders an id's changes oldest first. Rows never updated by a message sort first."""
    return struct(f"{prefix}changed_at", f"{prefix}message_id")


def get_latest_per_id(changes: DataFrame) -> DataFrame:
    """Return the latest row for each id according to ``change_order``."""
    return first_per_key(
        changes, ["id"], [desc_nulls_last("changed_at"), desc("message_id")]
    )


def get_latest_valid_changes(
    messages: DataFrame, fields: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Return each id's latest valid message as a cleaned record. ``fields`` are null when ``is_deleted`` is true."""
    is_upsert = col("change_kind") == "upsert"
    values = (when(is_upsert, col(name)).alias(name) for name in fields)
    latest_changes = trim_columns(
        get_latest_per_id(messages.where(is_valid())), "country"
    )
    return latest_changes.select(
        "id", *values, "changed_at", "message_id", (~is_upsert).alias("is_deleted")
    )


def with_late_flag(messages: DataFrame, allowed_delay: timedelta) -> DataFrame:
    """Keep timestamped upserts and deletes, setting ``is_late`` if the publish delay exceeds ``allowed_delay``."""
    changes = require(messages, "changed_at").where(
        col("change_kind").isin("upsert", "delete")
    )
    return changes.withColumn(
        "is_late", col("published_at") > col("changed_at") + allowed_delay
    )


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Count on-time upserts, on-time deletes and late messages by event-time hour and country."""
    kind = col("change_kind")
    is_late = col("is_late")
    return messages.groupBy(
        hour_start("changed_at").alias("hour_start"), trim("country").alias("country")
    ).agg(
        count_if(~is_late & (kind == "upsert")).alias("n_upserts"),
        count_if(~is_late & (kind == "delete")).alias("n_deletes"),
        count_if(is_late).alias("n_late"),
    )


def hash_message_content(messages: DataFrame) -> DataFrame:
    """Drop messages with a null id and replace the change kind and record with a SHA-256 digest, ``content``."""
    # Adding 0.0 normalises -0.0 to 0.0; the two compare equal but serialise differently.
    fields = (
        (
            (col(field.name) + 0.0).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in RECORD_SCHEMA
    )
    content_hash = unhex(sha2(json.encode("change_kind", *fields), 256))
    return require(messages, "id").select(
        "id", "published_at", "message_id", content_hash.alias("content")
    )


def _get_latest_published(df: DataFrame, *keys: str) -> DataFrame:
    return first_per_key(df, keys, [desc("published_at"), desc("message_id")])


def deduplicate_by_content(
    messages: DataFrame, last_seen: DataFrame, ttl: timedelta
) -> DataFrame:
    """Drop exact duplicates, null ids, and messages that repeat their id's previous content within ``ttl``.

    ``last_seen`` holds the digest of each id's latest message from earlier batches. Messages are
    partitioned by id and second to spread a hot key across many tasks; the last message of each
    partition is carried over to the next one for comparison.
    """
    incoming = (
        hash_message_content(messages)
        .distinct()
        .withColumn("second", to_epoch_seconds("published_at"))
    )
    id_window = Window.partitionBy("id").orderBy(asc_nulls_first("second"))
    carryover = (
        _get_latest_published(
            incoming.unionByName(last_seen, allowMissingColumns=True), "id", "second"
        )
        .withColumn("second", lead("second").over(id_window))
        .where(col("second").isNotNull())
    )
    window = Window.partitionBy("id", "second").orderBy(
        asc_nulls_first("is_fresh"), "published_at", "message_id"
    )
    is_unchanged = lag("content").over(window) == col("content")
    is_within_ttl = col("published_at") <= lag("published_at").over(window) + ttl
    duplicates = (
        incoming.withColumn("is_fresh", lit(True))
        .unionByName(carryover, allowMissingColumns=True)
        .select(
            "message_id",
            (col("is_fresh") & is_unchanged & is_within_ttl).alias("is_repeat"),
        )
        .where("is_repeat")
    )
    return deduplicate_messages(require(messages, "id")).join(
        duplicates, "message_id", "anti"
    )


def update_last_seen(
    messages: DataFrame, last_seen: DataFrame, ttl: timedelta
) -> DataFrame:
    """Merge ``messages`` into the ``last_seen`` state and evict ids inactive for longer than ``ttl``."""
    combined = hash_message_content(messages).unionByName(last_seen)
    max_published_at = combined.agg(F.max("published_at")).scalar()
    return _get_latest_published(
        combined.where(col("published_at") >= max_published_at - ttl), "id"
    )
