"""Daily batch pipeline: ingest raw records into bronze, clean them into silver and aggregate them into gold."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lauter import files
from lauter.operators.clean import Cleaning, clean, require
from lauter.operators.counts import count_by
from lauter.operators.quality import get_dropped_records, get_rejected_lines
from lauter.plans.audit import CountValidationError, PublishValidator
from lauter.schema import GOLD_KEYS, GOLD_MEASURE, Schema, as_struct, text_schema
from lauter.sources.parquet import read_parquet
from lauter.storage.bronze import BronzeTable
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.sinks import write_single_file

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")


def publish_counts(
    silver: PartitionedTable,
    key_schema: StructType,
    path: str,
    count_name: str = GOLD_MEASURE,
    min_percent: int | None = None,
) -> None:
    """Count silver rows by the ``key_schema`` columns, reading only those, and overwrite gold with the result.

    Partition directory names are ignored, so silver may also be a glob over files written by another tool.
    If the new total is below ``min_percent`` of the published total, raise ``CountValidationError`` instead.
    """
    counts = count_by(
        read_parquet(silver.spark, silver.root, key_schema),
        key_schema.fieldNames(),
        count_name,
    )
    if min_percent is None:
        write_single_file(counts, path)
        return
    total, is_published = PublishValidator(
        silver.spark, path, min_percent, count_name
    ).offer(files.materialize(counts))
    if not is_published:
        raise CountValidationError(
            f"counts that total {total} are too low to replace {path}"
        )


@dataclass(frozen=True)
class MedallionPipeline:
    """Storage locations and transformations for the bronze, silver and gold layers.

    Without a ``schema``, silver gets every field in bronze. Columns referenced by the pipeline's rules,
    and ``text_fields``, are then always read as strings, so their types cannot drift between runs.
    ``quarantine_path`` stores every rejected line, and ``min_percent`` prevents a truncated snapshot
    from overwriting gold with very low counts. ``written_on`` is added to new silver rows so that
    repairs and merges can distinguish them from stale rows.
    """

    bronze: BronzeTable
    silver: PartitionedTable
    gold_path: str
    cleaning: Cleaning = clean
    count_keys: Sequence[str] = GOLD_KEYS
    count_name: str = GOLD_MEASURE
    schema: Schema | None = None
    text_fields: Sequence[str] = ()
    full_refresh: bool = False
    written_on: date | None = None
    quarantine_path: str | None = None
    min_percent: int | None = None

    def cleaned(self) -> DataFrame:
        """Return the cleaned bronze records without writing them to silver."""
        return self.cleaning(self._records(), self.bronze.position_columns)

    def load_silver(self) -> None:
        """Overwrite the silver partitions that have records in bronze.

        Other partitions are preserved unless ``full_refresh`` is set. In either mode, silver is unchanged
        if bronze has no valid records, and a missing bronze table raises an error.
        """
        bronze_df = self._records()
        cleaned_df = self.cleaning(bronze_df, self.bronze.position_columns)
        if (
            self.full_refresh
            and not require(bronze_df, *self.cleaning.required).isEmpty()
        ):
            self.silver.replace_all(cleaned_df)
        else:
            self.silver.replace_folders(cleaned_df)
        if self.quarantine_path:
            self.quarantine(self.bronze.raw_lines(), self.quarantine_path)

    def quarantine(self, lines: DataFrame, path: str) -> DataFrame:
        """Write the bronze ``lines`` excluded from silver, with their rejection reasons, and return them."""
        position_columns = self.bronze.position_columns
        bronze_df = self.bronze.records(self._schema_of(self.cleaning.columns))
        rejected_df = get_rejected_lines(
            lines,
            get_dropped_records(bronze_df, self.cleaning, position_columns),
            position_columns,
        )
        rejected_df.write.mode("overwrite").parquet(path)
        return self.silver.spark.read.schema(rejected_df.schema).parquet(path)

    def load_gold(self) -> None:
        """Overwrite gold with counts over the entire silver table."""
        publish_counts(
            self.silver,
            self._schema_of(self.count_keys),
            self.gold_path,
            self.count_name,
            self.min_percent,
        )

    def gold(self) -> DataFrame:
        """Read the published counts."""
        return self.silver.spark.read.parquet(self.gold_path)

    def stages(
        self, ingest: Callable[[BronzeTable], object]
    ) -> dict[str, Callable[[], object]]:
        """Return the stages by name, in execution order. ``ingest`` populates the bronze table passed to it."""
        return dict(
            zip(STAGES, [lambda: ingest(self.bronze), self.load_silver, self.load_gold])
        )

    def run(
        self,
        ingest: Callable[[BronzeTable], object],
        stage: str | None = None,
        *,
        progress: str | None = None,
        retries: int = 2,
        retry_delay: float = 0,
    ) -> None:
        """Run all stages, or only ``stage``. Each stage reads the stored output of the previous one."""
        if stage not in (None, *STAGES):
            raise ValueError(f"stage must be one of {STAGES}, not {stage!r}")
        selected_stages = {
            name: stage_fn
            for name, stage_fn in self.stages(ingest).items()
            if stage in (None, name)
        }
        run_stages(
            self.silver.spark,
            selected_stages,
            progress=progress,
            retries=retries,
            retry_delay=retry_delay,
        )

    def _schema_of(self, columns: Sequence[str]) -> StructType:
        declared_schema = (
            text_schema(*columns) if self.schema is None else as_struct(self.schema)
        )
        return StructType([declared_schema[name] for name in columns])

    def _records(self) -> DataFrame:
        text_fields = [
            *self.text_fields,
            *self.cleaning.columns,
            *self.silver.keys,
            *self.count_keys,
        ]
        audit_columns = {"written_on": lit(self.written_on)} if self.written_on else {}
        return self.bronze.records(
            self.schema, text_fields, [*self.silver.reserved_columns, *audit_columns]
        ).withColumns(audit_columns)


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], object]],
    *,
    progress: str | None = None,
    retries: int = 2,
    retry_delay: float = 0,
) -> None:
    """Run stages in order, retrying each up to ``retries`` times before failing the run.

    ``progress`` is a checkpoint directory specific to this run. Completed stages write a marker there
    and are skipped on a restart with the same directory. Every stage must be idempotent.
    """
    for name, stage_fn in stages.items():
        marker_path = f"{progress}/{name}.done"
        if progress and files.exists(spark, marker_path):
            log.info("stage %s has finished before", name)
            continue
        start_time = time.monotonic()
        for retries_left in range(max(retries, 0), -1, -1):
            try:
                stage_fn()
                break
            except Exception:
                if not retries_left:
                    raise
                log.warning(
                    "stage %s failed; %d more tries", name, retries_left, exc_info=True
                )
                time.sleep(retry_delay)
        log.info("stage %s finished in %.1f s", name, time.monotonic() - start_time)
        if progress:
            files.touch(spark, marker_path)
