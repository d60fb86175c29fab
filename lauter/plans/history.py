"""Listing history stored as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lauter.operators.calendar import Calendar
from lauter.operators.clean import first_per_key
from lauter.operators.snapshots import (
    SNAPSHOT_DATE_COLUMN,
    clean_identified_per_snapshot,
    id_history_window,
)
from lauter.schema import RECORD_SCHEMA, as_struct, literal_table
from lauter.storage.partitioned import PartitionedTable


@dataclass(frozen=True)
class Scd2Table:
    """An SCD2 table with one row per *version*: a maximal run of consecutive snapshots with equal ``tracked`` values.

    ``valid_to`` is the date of the first snapshot after the run, or null for an open version. It is also
    the partition column, so closed versions are written once and never rewritten.
    """

    spark: SparkSession
    root: str
    tracked: Sequence[str] = ("name", "brewery_type", "country")

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.root, ("valid_to",), layout="per_task")

    def read(self) -> DataFrame:
        """Return all versions."""
        tracked_fields = (RECORD_SCHEMA[name] for name in self.tracked)
        schema = StructType(
            [
                *as_struct("id string, version_no int"),
                *tracked_fields,
                *as_struct("valid_from date, valid_to date"),
            ]
        )
        return (
            self._table.read(schema)
            if self._table.exists()
            else literal_table(self.spark, schema)
        )

    def extend(self, snapshots: DataFrame) -> None:
        """Apply any number of new snapshots in one pass. Reapplying a processed snapshot has no effect."""
        self._table.recover()
        history_df = self.read()
        # Snapshots already processed after the last change had no effect, so they are safe to reapply.
        if last_change_date := history_df.agg(
            F.max(greatest("valid_from", "valid_to"))
        ).first()[0]:
            snapshots = snapshots.where(col(SNAPSHOT_DATE_COLUMN) > last_change_date)
        calendar = Calendar.of(snapshots)
        if calendar.dates:
            open_partition = self._table.folders_in(
                literal_table(self.spark, "valid_to date", [(None,)])
            )
            self._table.rewrite(
                self._unfinished_versions(history_df, snapshots, calendar),
                open_partition,
            )

    def _unfinished_versions(
        self, history_df: DataFrame, snapshots: DataFrame, calendar: Calendar
    ) -> DataFrame:
        """Return the versions that were open before these snapshots or that start within them."""
        tracked_values = struct(*self.tracked).alias("values")
        # Each row is a validity interval. An open version is valid at least until the first new snapshot.
        latest_versions = first_per_key(
            history_df, ["id"], [desc("version_no")]
        ).select(
            "id",
            tracked_values,
            col("valid_from").alias(SNAPSHOT_DATE_COLUMN),
            coalesce("valid_to", lit(calendar.dates[0])).alias("until"),
            col("version_no").alias("stored_no"),
        )
        new_intervals = clean_identified_per_snapshot(snapshots).select(
            "id",
            tracked_values,
            SNAPSHOT_DATE_COLUMN,
            calendar.following(SNAPSHOT_DATE_COLUMN).alias("until"),
        )
        is_same_version = lag(struct("until", "values")).over(
            id_history_window()
        ) == struct(col(SNAPSHOT_DATE_COLUMN).alias("until"), "values")
        version_increment = coalesce("stored_no", when(is_same_version, 0).otherwise(1))
        return (
            latest_versions.unionByName(new_intervals, allowMissingColumns=True)
            .withColumn(
                "version_no",
                F.sum(version_increment).over(id_history_window()).cast("int"),
            )
            .groupBy("id", "version_no", "values")
            .agg(
                F.min(SNAPSHOT_DATE_COLUMN).alias("valid_from"),
                max_by("until", SNAPSHOT_DATE_COLUMN).alias("valid_to"),
            )
            .where(col("valid_to").isNull() | (col("valid_to") >= calendar.dates[0]))
            .select("id", "version_no", "values.*", "valid_from", "valid_to")
        )
