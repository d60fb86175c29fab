"""Writers for unpartitioned outputs."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from lauter import files
from lauter.functions import json
from lauter.schema import literal_table
from lauter.storage.journal import AtomicAppender, Journal
from lauter.storage.layout import SINGLE_PARTITION_COLUMN, write_folders

log = logging.getLogger(__name__)


def write_single_file(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one Parquet file. Intended for aggregates, since a single task writes all rows.

    The old file is kept until the new one is fully staged in a journal next to ``path``. If publishing is
    interrupted, ``recover_single_file`` or the next write completes it.
    """
    spark = df.sparkSession
    recover_single_file(spark, path)
    journal = _single_file_journal(spark, path, df.schema)
    journal.write(
        lambda entry_dir: df.repartition(1).write.parquet(f"{entry_dir}/rows")
    )


def recover_single_file(spark: SparkSession, path: str) -> None:
    """Complete an interrupted ``write_single_file``. Call this before relying on the contents of ``path``."""
    _single_file_journal(spark, path).recover()


def _single_file_journal(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> Journal:
    def publish(entry_dir: str) -> None:
        reader = spark.read.schema(schema) if schema else spark.read
        reader.parquet(f"{entry_dir}/rows").coalesce(1).write.mode("overwrite").parquet(
            path
        )

    parent, separator, name = path.rstrip("/").rpartition("/")
    return Journal(
        spark, f"{parent}{separator}_{name.replace('=', '-')}_journal", publish
    )


def write_json_lines(df: DataFrame, path: str) -> bool:
    """Overwrite the JSON Lines export at ``path``, preserving nulls, and return whether any rows were written.

    Files go to the ``snapshot=current`` partition, which is replaced only once the write completes. An empty
    batch more likely indicates an outage than an empty source, so it leaves the existing export unchanged.
    """
    observation = Observation()
    lines = df.select(
        lit("current").alias(SINGLE_PARTITION_COLUMN), json.encode("*").alias("value")
    )
    lines = lines.observe(observation, count("*").alias("lines"))
    write_folders(
        lines, path, [SINGLE_PARTITION_COLUMN], replace=True, file_format="text"
    )
    if not observation.get["lines"]:
        log.warning("no rows to write; %s stays as it is", path)
    return observation.get["lines"] > 0


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, with all-or-nothing semantics."""
    AtomicAppender(df.sparkSession, path).append(df.write.parquet)


def append_new(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append rows whose ``key`` is not yet in the Parquet table at ``path``, and return its previous contents.

    ``df`` must have one row per ``key``.
    """
    spark = df.sparkSession
    AtomicAppender(spark, path).recover()
    existing_df = literal_table(spark, df.schema)
    if files.exists(spark, path):
        existing_df = spark.read.schema(df.schema).parquet(path)
    append_rows(df.join(existing_df, key, "anti").select(df.columns), path)
    return existing_df
