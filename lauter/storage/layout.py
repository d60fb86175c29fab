"""Partition directory and file layout helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    md5,
    regexp_extract,
    typeof,
    when,
)

from lauter.session import SIZE_BASED_SCAN_SETTINGS, settings
from lauter.storage.journal import AtomicAppender

# Spark clears an unpartitioned table before overwriting it, but replaces a partition only once the write completes.
# Unpartitioned tables therefore store their rows in a single partition of this column.
SINGLE_PARTITION_COLUMN = "snapshot"

_WRITE_SETTINGS = {
    **SIZE_BASED_SCAN_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Let joins reuse the partitioning already applied to their inputs for the write.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
# Writing many partitions incurs per-file overhead, so keep parallelism high even when the data is small.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def partition_dir_name(value: Column) -> Column:
    """Build a short ASCII directory name: dates and integers as is, otherwise a readable prefix plus a hash.

    Spark's default partition names turn the empty string into null and ``014`` into 14, can exceed the
    file name length limit, and collide on case-insensitive file systems.
    """
    text = value.cast("string")
    prefix = F.replace(
        regexp_extract(text, "[A-Za-z0-9][A-Za-z0-9 ]{0,31}", 0), lit(" "), lit("-")
    )
    name = when(typeof(value).isin("date", "int", "bigint"), text)
    name = name.otherwise(concat(prefix, lit("_"), md5(text)))
    return coalesce(name, lit("null"))


def file_position() -> Column:
    """Return a number per row of a Parquet scan that distinguishes duplicates and is stable across retries."""
    return F.hash("_metadata.file_path") + col("_metadata.row_index")


def hash_range_filter(keys_df: DataFrame, column: str, max_ranges: int = 256) -> Column:
    """Build a range predicate covering every value of a 64-bit hash column in ``keys_df``.

    False positives are possible, but rare for small key sets. Up to ``max_ranges`` ranges form a binary search
    tree, which lets Parquet skip pages in files sorted by the column. Ranges covering most of the hash space
    would skip nothing, so the predicate is then always true.
    """

    def build_predicate(ranges: list[tuple[int, int]]) -> str:
        in_range = f"{column} BETWEEN {ranges[0][0]}L AND {ranges[-1][1]}L"
        mid = len(ranges) // 2
        return (
            f"{in_range} AND ({build_predicate(ranges[:mid])} OR {build_predicate(ranges[mid:])})"
            if mid
            else in_range
        )

    bounds_df = keys_df.groupBy(floor(col(column) / (2**64 / max_ranges))).agg(
        F.min(column), F.max(column)
    )
    ranges = sorted((low, high) for _, low, high in bounds_df.collect())
    if not ranges or sum(high - low for low, high in ranges) > 2**63:
        return lit(bool(ranges))
    return expr(build_predicate(ranges))


def write_folders(
    rows: DataFrame,
    root: str,
    folders: Sequence[str],
    *,
    replace: bool,
    gathered: bool = False,
    file_format: str = "parquet",
    max_file_rows: int = 0,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``rows`` partitioned by the ``folders`` columns, without adding a shuffle.

    ``replace`` selects dynamic partition overwrite instead of append. Both commit only after all tasks finish.
    Set ``gathered`` if rows are clustered by the partition columns, so more tasks do not produce more files.
    """
    spark = rows.sparkSession
    writer = rows.write.format(file_format).options(
        maxRecordsPerFile=max_file_rows, **options or {}
    )
    with settings(
        spark, _WRITE_SETTINGS | (_SMALL_PARTITION_SETTINGS if gathered else {})
    ):
        if replace:
            writer.save(
                root,
                mode="overwrite",
                partitionBy=list(folders),
                partitionOverwriteMode="dynamic",
            )
        else:
            AtomicAppender(spark, root).append(writer.partitionBy(*folders).save)


def load_partition_dirs(
    spark: SparkSession, reader: DataFrameReader, *paths: str
) -> DataFrame:
    """Load a partitioned dataset, running partition discovery with one task per core instead of per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return reader.load(list(paths))
