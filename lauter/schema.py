"""Brewery record schemas, default key columns and schema helpers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("brewery_type", StringType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("postal_code", StringType()),
        StructField("country", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("phone", StringType()),
        StructField("website_url", StringType()),
        StructField("tags", ArrayType(StringType())),
        StructField("notes", StringType()),
    ]
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.fieldNames())
DETAIL_FIELDS = tuple(name for name in RECORD_FIELDS if name != "id")
TEXT_FIELDS = tuple(
    field.name for field in RECORD_SCHEMA if field.dataType == StringType()
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("published_at", TimestampNTZType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("change_kind", StringType()),
        *RECORD_SCHEMA,
    ]
)
SNAPSHOT_SCHEMA = StructType(
    [
        StructField("ingest_seq", LongType()),
        StructField("snapshot_date", DateType()),
        StructField("landed_at", TimestampNTZType()),
        *RECORD_SCHEMA,
    ]
)

BREWERY_TYPES = (
    "micro",
    "brewpub",
    "taproom",
    "nano",
    "regional",
    "large",
    "contract",
    "planning",
    "closed",
)

GOLD_KEYS = ("country", "brewery_type")
GOLD_MEASURE = "brewery_count"

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def text_schema(*names: str) -> StructType:
    """Build a schema of string columns."""
    return StructType(
        [StructField(name, StringType()) for name in dict.fromkeys(names)]
    )


def literal_table(
    spark: SparkSession, schema: Schema, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so its size is known and no Python worker starts."""
    schema = as_struct(schema)
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
