"""Input tables and scratch medallion layers for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from lauter.files import create_scratch_directory
from lauter.plans.layers import MedallionPipeline
from lauter.sources.tables import load_table
from lauter.storage.bronze import BronzeTable
from lauter.storage.partitioned import Layout, PartitionedTable


class Workspace:
    """Provides the input tables in ``data_dir`` and a new shared scratch directory for one job's output."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = create_scratch_directory(spark, "lauter")

    def table(self, name: str) -> DataFrame:
        """Load an input table by name."""
        return load_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        """Return an output path under the workspace root."""
        return f"{self.root}/{name}"

    def partitioned(
        self, name: str = "silver", *partition_cols: str, layout: Layout = "spread"
    ) -> PartitionedTable:
        """Return a table partitioned by ``partition_cols``, or by country if none are given."""
        return PartitionedTable(
            self.spark, self.path(name), partition_cols or ("country",), layout
        )

    def stored_silver(self, df: DataFrame) -> PartitionedTable:
        """Write ``df`` to silver, partitioned by country, and return the table."""
        silver = self.partitioned()
        silver.replace_all(df)
        return silver

    def landed_lines(self) -> BronzeTable:
        """Write the ``bronze_lines`` snapshot to bronze as JSON Lines files and return the table."""
        bronze = BronzeTable(self.spark, self.path("bronze"))
        bronze.land(self.table("bronze_lines"))
        return bronze

    def layers(
        self, bronze: BronzeTable, layout: Layout = "spread", **options: object
    ) -> MedallionPipeline:
        """Build a medallion pipeline with silver partitioned by country."""
        return MedallionPipeline(
            bronze, self.partitioned(layout=layout), self.path("gold"), **options
        )
