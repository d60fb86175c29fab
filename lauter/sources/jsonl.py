"""Readers for plain JSON Lines files written by external systems."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
)

from lauter.files import materialize
from lauter.schema import Schema

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def read_json_lines(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read JSON Lines under ``path``, inferring ``schema`` if omitted. A malformed line becomes a row of nulls."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path, recursiveFileLookup=True)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``raw_line``, with a non-consecutive ``ingest_seq`` ordered by file path and then line."""
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in split_keys),
            pmod(monotonically_increasing_id(), lit(1 << _ROW_BITS)).alias("row_no"),
            col("value").alias("raw_line"),
        )
    )
    # The unpartitioned window has one row per input split, no more than Spark already holds to plan the scan.
    splits = (
        lines.select(*split_keys)
        .distinct()
        .withColumn("split_no", row_number().over(Window.orderBy(*split_keys)))
    )
    ingest_seq = shiftleft(col("split_no").cast("bigint") - 1, _ROW_BITS) + col(
        "row_no"
    )
    return lines.join(splits, split_keys).select(
        ingest_seq.alias("ingest_seq"), "raw_line"
    )
