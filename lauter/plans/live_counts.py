"""Incrementally update gold counts from change messages, without re-aggregating silver."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import StructType

from lauter.operators.changes import get_latest_valid_changes
from lauter.operators.clean import require
from lauter.operators.counts import sum_by
from lauter.plans.latest import LatestStateTable
from lauter.plans.merge import with_null_version
from lauter.schema import GOLD_KEYS, GOLD_MEASURE, RECORD_SCHEMA
from lauter.storage.sinks import write_single_file
from lauter.storage.state import BatchState

INITIAL_BATCH_ID = -1


@dataclass(frozen=True)
class StreamingCounts:
    """Counts of ids by ``keys``, published to ``gold_path`` after every batch of messages.

    ``state_path`` stores the running totals and each id's current group. For every id changed by a
    batch, the count of its previous group is decremented and that of its new group is incremented.
    The state also stores each id's ``tracked`` columns. ``record`` is the schema for all columns.
    """

    spark: SparkSession
    state_path: str
    gold_path: str
    keys: Sequence[str] = GOLD_KEYS
    measure: str = GOLD_MEASURE
    tracked: Sequence[str] = ()
    record: StructType = field(default_factory=lambda: RECORD_SCHEMA)

    def start(self, silver_df: DataFrame) -> None:
        """Initialize and publish the counts from silver, deduplicated by id. Existing counts are unchanged."""
        self.advance(
            INITIAL_BATCH_ID,
            with_null_version(silver_df).withColumn("is_deleted", lit(False)),
        )
        self.publish()

    def apply(self, batch_id: int, messages: DataFrame) -> None:
        """Apply a batch idempotently. Batch ids increase from 0 and may have gaps.

        An interrupted batch must be retried before the next one is applied.
        """
        self.advance(batch_id, get_latest_valid_changes(messages, self.groups.fields))
        self.publish()

    def advance(self, batch_id: int, changes_df: DataFrame) -> None:
        """Update the totals without publishing. Expects one row per id, as from ``get_latest_valid_changes``."""
        if not self._totals.has_applied(batch_id):
            self.groups.merge(batch_id, changes_df)
            counts_and_deltas = self._counts().unionByName(
                self._moves(batch_id), allowMissingColumns=True
            )
            self._totals.advance(batch_id, sum_by(counts_and_deltas, self.keys))

    def publish(self) -> None:
        """Overwrite gold with the current totals."""
        write_single_file(self._counts(), self.gold_path)

    def has_started(self) -> bool:
        """Return whether the initial load or any batch has been applied."""
        return self._totals.has_applied(INITIAL_BATCH_ID)

    def gold(self) -> DataFrame:
        """Read the published counts, which exclude groups whose count has dropped to 0."""
        return self.spark.read.schema(self._gold_schema()).parquet(self.gold_path)

    def last_changes(self) -> DataFrame:
        """Return the groups changed by the last batch, with their new count (possibly 0) and ``delta``."""
        return self._stored_totals().where(col("delta") != 0)

    @property
    def groups(self) -> LatestStateTable:
        """The state table that maps each id to its current group."""
        fields = list(dict.fromkeys([*self.keys, *self.tracked]))
        return LatestStateTable(
            self.spark,
            f"{self.state_path}/groups",
            fields,
            remembered=fields,
            record=self.record,
        )

    @property
    def _totals(self) -> BatchState:
        return BatchState(self.spark, f"{self.state_path}/totals")

    def _gold_schema(self) -> StructType:
        return StructType([self.record[key] for key in self.keys]).add(
            self.measure, "long"
        )

    def _stored_totals(self) -> DataFrame:
        return self._totals.read(self._gold_schema().add("delta", "long"))

    def _counts(self) -> DataFrame:
        return self._stored_totals().where(col(self.measure) > 0).drop("delta")

    def _moves(self, batch_id: int) -> DataFrame:
        """Return the batch's delta rows: +1 for each changed id's new group and -1 for its previous group."""

        def build_delta(prefix: str, delta: int) -> Column:
            group_delta = struct(
                *(prefix + key for key in self.keys), lit(delta).alias("delta")
            )
            return when(~col(prefix + "is_deleted"), group_delta)

        deltas_df = self.groups.merged_in(batch_id).select(
            inline(array(build_delta("", 1), build_delta("replaced.", -1)))
        )
        return require(deltas_df, "delta").withColumn(self.measure, col("delta"))
