"""Small state tables that are updated exactly once per batch ID."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lauter import files
from lauter.operators.counts import sum_by
from lauter.schema import Schema, literal_table

_MARKER = "_batch_"


@dataclass(frozen=True)
class BatchState:
    """A state table that each batch derives from the previous state.

    Storage is double-buffered: a batch reads one directory, overwrites the other, then writes a commit marker
    with its ID. A failure at any point leaves the previous state intact, and replayed batches are skipped.
    """

    spark: SparkSession
    root: str

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        last_commit = self._latest()
        return last_commit and last_commit[0]

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def read(self, schema: Schema) -> DataFrame:
        """Return the last committed state, or an empty DataFrame before the first commit."""
        last_commit = self._latest()
        if last_commit is None:
            return literal_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{last_commit[1]}")

    def advance(self, batch_id: int, state_df: DataFrame) -> None:
        """Commit ``state_df`` as the state after ``batch_id``, unless that batch has already been applied."""
        last_commit = self._latest()
        if last_commit is None or last_commit[0] < batch_id:
            slot = "b" if last_commit and last_commit[1] == "a" else "a"
            state_df.write.mode("overwrite").parquet(f"{self.root}/{slot}")
            files.touch(self.spark, f"{self.root}/{slot}/{_MARKER}{batch_id}")

    def add(
        self, batch_id: int, deltas_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add the non-key columns of ``deltas_df`` to the running totals and return the updated totals."""
        self.advance(
            batch_id, sum_by(self.read(deltas_df.schema).unionByName(deltas_df), keys)
        )
        return self.read(deltas_df.schema)

    def _latest(self) -> tuple[int, str] | None:
        commits = [
            (int(name.removeprefix(_MARKER)), slot)
            for slot in "ab"
            for name in files.list_directory(self.spark, f"{self.root}/{slot}")
            if name.startswith(_MARKER)
        ]
        return max(commits, default=None)
