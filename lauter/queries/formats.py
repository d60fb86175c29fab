"""Lossless reads and writes of JSON, JSON Lines and Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    from_json,
    inline,
    when,
)

from lauter.functions import json
from lauter.functions.text import parse_plain_decimal
from lauter.operators.calendar import Calendar
from lauter.operators.fields import (
    infer_types,
    parse_lines,
    parse_lines_permissive,
    parse_fields,
)
from lauter.operators.walks import REQUEST_KEYS, explode_response_bodies
from lauter.queries.workspace import Workspace
from lauter.schema import text_schema
from lauter.sources.jsonl import read_json_lines
from lauter.sources.parquet import read_parquet
from lauter.sources.tables import load_for_parsing, load_table
from lauter.storage.sinks import write_json_lines

PAGE_RECORD = (
    "id string, name string, country string, postal_code string, longitude string, latitude string,"
    " tags array<string>, hours struct<opens:string>"
)
DECLARED_RECORD = "id string, country string, brewery_type string, tap_count bigint, rating double, verified boolean"


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each element of every valid API response into a typed record, tolerating schema drift.

    Coordinates may be numbers or quoted plain decimals. A field in any other format becomes null without
    affecting other fields.
    """

    def parse_coordinate(name: str) -> Column:
        # Reparse only values that are not plain decimals, in case they are numbers in scientific notation.
        json_number = when(
            col(name).isNotNull(), json.decode(col("element"), f"{name} double")[name]
        )
        return coalesce(parse_plain_decimal(col(name)), json_number).alias(name)

    elements = explode_response_bodies(
        load_for_parsing(spark, data_dir, "api_pages"), *REQUEST_KEYS
    )
    elements = elements.withColumn("element", col("raw_line"))
    return parse_fields(
        elements, PAGE_RECORD, any_spelling=("longitude", "latitude")
    ).select(
        *REQUEST_KEYS,
        "pos",
        "id",
        "name",
        "country",
        "postal_code",
        parse_coordinate("longitude"),
        parse_coordinate("latitude"),
        array_size("tags").alias("n_tags"),
        "hours.opens",
    )


def jsonl_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field from all lines of the stored raw snapshot.

    Fields with mixed types or only nulls are inferred as strings. Integers that exceed 64 bits are
    inferred as decimals.
    """
    return infer_types(Workspace(spark, data_dir).landed_lines().raw_lines())


def jsonl_typed_scan(
    spark: SparkSession, data_dir: str, schema: str = DECLARED_RECORD
) -> DataFrame:
    """Parse raw lines with a declared schema, reporting unknown fields and the text of corrupt lines.

    Values of the wrong type become null. A field is unknown if it is not listed in ``field_rules``.
    """
    lines = load_for_parsing(spark, data_dir, "bronze_lines")
    return parse_lines_permissive(
        lines, schema, load_table(spark, data_dir, "field_rules")
    )


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored raw snapshot with an inferred schema. A corrupt line becomes a row of nulls."""
    fields = ["id", "name", "brewery_type", "country"]
    return (
        Workspace(spark, data_dir)
        .landed_lines()
        .records(text_fields=fields)
        .select("ingest_seq", *fields)
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the address from each raw line, and flag whether the line is a valid JSON object."""
    address_schema = text_schema("id", "street", "city", "postal_code")
    return parse_lines(
        load_for_parsing(spark, data_dir, "bronze_lines"), address_schema
    ).drop("raw_line")


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each cleaned row's id, type and country as one JSON line, including null fields."""
    json_line = json.encode("id", "brewery_type", "country")
    return load_table(spark, data_dir, "breweries").select(
        "ingest_seq", json_line.alias("json_line")
    )


def jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned table as JSON Lines, and return each exported line with its parsed values.

    Null fields are included and line breaks escaped, so that another system can rebuild the table exactly.
    """
    workspace = Workspace(spark, data_dir)
    breweries = workspace.table("breweries")
    write_json_lines(breweries, workspace.path("export"))
    lines = spark.read.text(workspace.path("export"), recursiveFileLookup=True).toDF(
        "json_line"
    )
    return lines.select(
        "json_line", inline(array(from_json("json_line", breweries.schema)))
    ).select(
        "ingest_seq",
        "json_line",
        json.field_count(col("json_line")).alias("n_fields"),
        "id",
        "name",
        "country",
        "latitude",
        "notes",
        array_size("tags").alias("n_tags"),
    )


def jsonl_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each daily snapshot, overwriting the previous one, and read back the final export."""
    workspace = Workspace(spark, data_dir)
    snapshots = workspace.table("brewery_snapshots")
    path = workspace.path("export")
    for snapshot_date in Calendar.of(snapshots).dates or [None]:
        write_json_lines(snapshots.where(col("snapshot_date") == snapshot_date), path)
    return read_json_lines(spark, path, snapshots.schema)


def parquet_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all of silver's country partitions as one table using a glob pattern."""
    workspace = Workspace(spark, data_dir)
    breweries = workspace.table("breweries")
    return read_parquet(
        spark, f"{workspace.stored_silver(breweries).root}/*", breweries.schema
    )
