"""Loaders for the input tables."""

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON strings, repartitioning across all cores if it has too few input splits.

    The JSON is several times larger than its compressed files, and costs far more to parse than to shuffle.
    """
    df = load_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
