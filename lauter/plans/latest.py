"""Maintain the latest state per id, optimized for batches that are small relative to the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from lauter import files
from lauter.operators.changes import change_order, get_latest_per_id
from lauter.schema import DETAIL_FIELDS, RECORD_SCHEMA, as_struct, literal_table
from lauter.storage.layout import hash_range_filter
from lauter.storage.partitioned import PartitionedTable

MAX_STALE_SHARE = 0.5
MAX_SMALL_FILES = 64
SMALL_FILE_ROWS = 50_000

_TALLY = "_tally_"


@dataclass(frozen=True)
class LatestStateTable:
    """A merge-on-read table of ``get_latest_valid_changes`` output, upserted without a full scan or rewrite.

    Ids are random, so every batch touches every file and an in-place merge would rewrite the whole table. Instead,
    merges only append rows, and readers skip superseded ones. Each merge leaves a row count marker in the bucket's
    directory. A bucket is compacted once half of its rows may be stale, keeping writes proportional to changes.

    If ``remembered`` columns are set, a merge also looks up the rows it replaces. Files are sorted by a hash of the
    id, so a small batch reads only the pages that may contain its ids. ``record`` provides the types of ``fields``.
    """

    spark: SparkSession
    root: str
    fields: Sequence[str] = DETAIL_FIELDS
    remembered: Sequence[str] = ()
    buckets: int = 4
    record: StructType = field(default_factory=lambda: RECORD_SCHEMA)

    def read(self) -> DataFrame:
        """Return the latest row per id, including ``is_deleted`` tombstones, which override late-arriving upserts."""
        return get_latest_per_id(self._entries()).select(self._columns)

    def merged_in(self, batch_id: int) -> DataFrame:
        """Return the rows added by the last batch. ``replaced`` holds the previous row's ``remembered`` columns."""
        return (
            self._entries()
            .where(col("batch") == batch_id)
            .select(*self._columns, "replaced")
        )

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert a batch with one row per id. Replays and retries after an interruption are idempotent for readers."""
        self._table.recover()
        rows = updates.select(self._columns).withColumn("id_hash", xxhash64("id"))
        recorded_batches = {
            batch
            for bucket in range(self.buckets)
            for batch, _, _ in self._tallies(bucket)
        }
        if self._table.exists() and (self.remembered or batch_id in recorded_batches):
            with files.scratch_folder(self.spark) as scratch_dir:
                self._append(
                    batch_id,
                    self._newer_than_stored(files.materialize(rows, scratch_dir)),
                )
        else:
            null_replaced = lit(None).cast(self._schema()["replaced"].dataType)
            self._append(
                batch_id,
                rows.withColumns(
                    {
                        "replaced": null_replaced,
                        "supersedes": lit(bool(recorded_batches)),
                    }
                ),
            )
        self._tidy(batch_id)

    def _newer_than_stored(self, rows: DataFrame) -> DataFrame:
        matched_df = (
            self._entries()
            .where(hash_range_filter(rows, "id_hash"))
            .join(rows.select("id"), "id", "semi")
        )
        current_df = get_latest_per_id(matched_df).select(
            "id", struct(*self._remembered).alias("replaced")
        )
        is_newer = col("replaced").isNull() | (
            change_order() > change_order("replaced.")
        )
        return (
            rows.join(current_df, "id", "left")
            .where(is_newer)
            .withColumn("supersedes", col("replaced").isNotNull())
        )

    def _append(self, batch_id: int, rows: DataFrame) -> None:
        """Append rows bucketed by hash range, so lookups can skip other buckets using file statistics."""
        bucket = shiftright(shiftrightunsigned("id_hash", 32) * self.buckets, 32)
        rows = rows.withColumns(
            {"batch": lit(batch_id).cast("bigint"), "bucket": bucket}
        )
        self._write_and_tally(batch_id, rows, self._table.append)

    def _tidy(self, batch_id: int) -> None:
        """Compact buckets with too many stale rows or small files. A lost marker only affects compaction timing."""
        buckets_to_compact = []
        for bucket in range(self.buckets):
            _, n_rows, n_stale = map(sum, zip((0, 0, 0), *self._tallies(bucket)))
            n_files = sum(
                map(
                    files.is_data,
                    files.list_directory(self.spark, self._table.path(str(bucket))),
                )
            )
            if (
                n_stale > MAX_STALE_SHARE * n_rows
                or n_files > MAX_SMALL_FILES + n_rows / SMALL_FILE_ROWS
            ):
                buckets_to_compact.append(str(bucket))
        if buckets_to_compact:
            latest_df = get_latest_per_id(
                self._table.snapshot(self._schema()).rows(buckets_to_compact)
            )
            latest_df = latest_df.withColumn("supersedes", lit(False))
            self._write_and_tally(
                batch_id,
                latest_df,
                lambda rows: self._table.rewrite(rows, buckets_to_compact),
            )

    def _write_and_tally(
        self, batch_id: int, rows: DataFrame, write: Callable[[DataFrame], None]
    ) -> None:
        observation = Observation()
        bucket_filters = [col("bucket") == bucket for bucket in range(self.buckets)]
        bucket_counts = (
            concat_ws("_", count_if(in_bucket), count_if(in_bucket & col("supersedes")))
            for in_bucket in bucket_filters
        )
        write(
            rows.observe(
                observation,
                *(
                    counts.alias(str(bucket))
                    for bucket, counts in enumerate(bucket_counts)
                ),
            )
        )
        for bucket, counts in observation.get.items():
            if counts != "0_0":
                files.touch(
                    self.spark,
                    f"{self._table.path(bucket)}/{_TALLY}{batch_id}_{counts}",
                )

    def _tallies(self, bucket: int) -> list[tuple[int, ...]]:
        """Return (batch id, rows added, rows possibly superseded) for each merge since the bucket's last compaction."""
        names = files.list_directory(self.spark, self._table.path(str(bucket)))
        return [
            tuple(map(int, name.removeprefix(_TALLY).split("_")))
            for name in names
            if name.startswith(_TALLY)
        ]

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.root, ("bucket",), "per_task", indexed_by="id_hash"
        )

    @property
    def _columns(self) -> list[str]:
        return ["id", "message_id", "changed_at", "is_deleted", *self.fields]

    @property
    def _remembered(self) -> list[str]:
        return ["message_id", "changed_at", "is_deleted", *self.remembered]

    def _schema(self) -> StructType:
        metadata_schema = as_struct(
            "id string, message_id bigint, changed_at timestamp_ntz, is_deleted boolean,"
            " id_hash bigint, supersedes boolean, batch bigint, bucket bigint"
        )
        row_schema = StructType(
            [*metadata_schema, *(self.record[name] for name in self.fields)]
        )
        return row_schema.add(
            "replaced", StructType([row_schema[name] for name in self._remembered])
        )

    def _entries(self) -> DataFrame:
        return (
            self._table.read(self._schema())
            if self._table.exists()
            else literal_table(self.spark, self._schema())
        )
