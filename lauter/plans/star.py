"""Star schema of daily counts, with surrogate keys that stay stable across loads for use in dashboards."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, struct, zeroifnull

from lauter import files
from lauter.operators.counts import count_by
from lauter.operators.skew import Lookup, lookup_join
from lauter.operators.snapshots import SNAPSHOT_DATE_COLUMN, clean_per_snapshot
from lauter.schema import GOLD_MEASURE, text_schema
from lauter.storage.journal import AtomicAppender
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.sinks import append_rows


@dataclass(frozen=True)
class DimensionTable:
    """A dimension with one row and a stable surrogate ``key`` per combination of string ``columns`` ever seen."""

    spark: SparkSession
    path: str
    key: str
    columns: Sequence[str]

    def read(self) -> DataFrame:
        """Read all dimension members."""
        files.ensure_directory(self.spark, self.path)
        return self.spark.read.schema(
            text_schema(*self.columns).add(self.key, "long")
        ).parquet(self.path)

    def with_keys(self, df: DataFrame, temp_dir: str) -> DataFrame:
        """Replace the dimension columns with their surrogate key.

        New members are inserted first, with keys greater than all existing ones.
        """
        AtomicAppender(self.spark, self.path).recover()
        natural_key = struct(*self.columns).alias("member")
        existing_members = self.read()
        new_members = (
            df.select(natural_key)
            .distinct()
            .join(existing_members.select(natural_key), "member", "anti")
        )
        surrogate_key = (
            existing_members.agg(zeroifnull(F.max(self.key))).scalar()
            + 1
            + monotonically_increasing_id()
        )
        append_rows(
            new_members.select("member.*", surrogate_key.alias(self.key)), self.path
        )
        key_lookup = Lookup.of(
            self.read().select(natural_key, self.key), ["member"], temp_dir
        )
        return key_lookup.join(
            df.select("*", natural_key), spread_by=struct(*df.columns)
        ).drop("member", *self.columns)


@dataclass(frozen=True)
class StarSchema:
    """Listing counts by snapshot, location and type, stored under ``root``."""

    spark: SparkSession
    root: str

    @property
    def dimensions(self) -> list[DimensionTable]:
        """The location and type dimensions."""
        return [
            DimensionTable(
                self.spark,
                f"{self.root}/locations",
                "location_key",
                ("country", "state", "city"),
            ),
            DimensionTable(
                self.spark, f"{self.root}/types", "type_key", ("brewery_type",)
            ),
        ]

    @property
    def facts(self) -> PartitionedTable:
        """The fact table of counts by dimension keys, partitioned by snapshot date."""
        return PartitionedTable(
            self.spark, f"{self.root}/facts", (SNAPSHOT_DATE_COLUMN,), "per_task"
        )

    def load(self, snapshots: DataFrame) -> None:
        """Clean and aggregate raw snapshots, and overwrite their fact partitions.

        Dimensions are written first, so an interrupted load leaves no orphaned facts.
        """
        dimension_columns = [
            name for dimension in self.dimensions for name in dimension.columns
        ]
        with files.scratch_folder(self.spark) as temp_dir:
            counts = files.materialize(
                count_by(
                    clean_per_snapshot(snapshots),
                    [SNAPSHOT_DATE_COLUMN, *dimension_columns],
                ),
                temp_dir,
            )
            for dimension in self.dimensions:
                counts = dimension.with_keys(counts, temp_dir)
            self.facts.replace_folders(counts)

    def read(self) -> DataFrame:
        """Read the facts joined to the dimensions, with each key followed by its dimension attributes."""
        self.facts.create()
        facts = self.facts.read(
            f"{SNAPSHOT_DATE_COLUMN} date, location_key long, type_key long, {GOLD_MEASURE} long"
        )
        output_columns = []
        for dimension in self.dimensions:
            facts = lookup_join(
                facts,
                dimension.read(),
                [dimension.key],
                struct(SNAPSHOT_DATE_COLUMN, "location_key", "type_key"),
            )
            output_columns += [dimension.key, *dimension.columns]
        return facts.select(SNAPSHOT_DATE_COLUMN, *output_columns, GOLD_MEASURE)
