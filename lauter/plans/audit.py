"""Data quality checks for loads: reconciliation across layers and validation before publishing."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from lauter import files
from lauter.operators.counts import count_by
from lauter.operators.snapshots import SNAPSHOT_DATE_COLUMN, clean_per_snapshot
from lauter.schema import GOLD_KEYS, GOLD_MEASURE
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.sinks import recover_single_file, write_single_file

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Records were lost or duplicated between two layers."""


class CountValidationError(RuntimeError):
    """New counts failed validation, so readers still see the previously published counts."""


def load_daily_layers(
    snapshots: DataFrame, silver: PartitionedTable, gold: PartitionedTable
) -> None:
    """Clean and aggregate each snapshot independently, writing one silver and one gold partition per snapshot."""
    cleaned_df = clean_per_snapshot(snapshots)
    silver.replace_folders(cleaned_df)
    gold.replace_folders(
        count_by(silver.read(cleaned_df.schema), [SNAPSHOT_DATE_COLUMN, *GOLD_KEYS])
    )


def reconcile(
    snapshots: DataFrame, silver: PartitionedTable, gold: PartitionedTable
) -> DataFrame:
    """Reconcile each snapshot's row counts across layers, raising ``ReconciliationError`` on a mismatch.

    The expected number of dropped rows is computed from bronze alone, not from the difference between layers.
    """
    has_country = col("country").isNotNull()
    bronze_counts = snapshots.groupBy(SNAPSHOT_DATE_COLUMN).agg(
        count("*").alias("bronze_rows"),
        count_if(~has_country).alias("no_country_rows"),
        (count_if(has_country) - count_distinct(when(has_country, struct("id")))).alias(
            "repeated_rows"
        ),
    )
    gold_by_date = gold.read(
        f"{SNAPSHOT_DATE_COLUMN} date, {GOLD_MEASURE} bigint"
    ).groupBy(SNAPSHOT_DATE_COLUMN)
    report = files.materialize(
        bronze_counts.join(
            count_by(
                silver.read(f"{SNAPSHOT_DATE_COLUMN} date"),
                [SNAPSHOT_DATE_COLUMN],
                "silver_rows",
            ),
            SNAPSHOT_DATE_COLUMN,
            "left",
        )
        .join(
            gold_by_date.agg(
                count("*").alias("gold_groups"), F.sum(GOLD_MEASURE).alias("gold_total")
            ),
            SNAPSHOT_DATE_COLUMN,
            "left",
        )
        .fillna(0)
    )
    accounted_rows = col("no_country_rows") + col("repeated_rows") + col("silver_rows")
    counts_match = (col("bronze_rows") == accounted_rows) & (
        col("gold_total") == col("silver_rows")
    )
    if mismatch := report.where(~counts_match).first():
        raise ReconciliationError(f"the layers do not balance: {mismatch.asDict()}")
    return report


@dataclass(frozen=True)
class PublishValidator:
    """Publishes new counts only if their total is positive and at least ``min_percent`` of the published total."""

    spark: SparkSession
    gold_path: str
    min_percent: int = 80
    measure: str = GOLD_MEASURE

    def serving_total(self) -> int | None:
        """Return the total of the published counts, or None if nothing has been published yet."""
        recover_single_file(self.spark, self.gold_path)
        if not files.exists(self.spark, self.gold_path):
            return None
        return self._total(
            self.spark.read.schema(f"`{self.measure}` bigint").parquet(self.gold_path)
        )

    def offer(self, candidate_df: DataFrame) -> tuple[int, bool]:
        """Publish the counts if they pass validation. Return their total and whether they passed."""
        total = self._total(candidate_df)
        baseline_total = self.serving_total() or 0
        passed = total > 0 and 100 * total >= self.min_percent * baseline_total
        if passed:
            write_single_file(candidate_df, self.gold_path)
        else:
            log.warning(
                "refused counts totalling %d; still serving %d", total, baseline_total
            )
        return total, passed

    def _total(self, counts: DataFrame) -> int:
        return counts.agg(F.sum(self.measure)).first()[0] or 0
