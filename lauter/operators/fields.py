"""Field parsing, profiling, validation and schema drift detection for raw JSON records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    json_object_keys,
    length,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lauter.files import materialize
from lauter.functions import json
from lauter.operators.calendar import Calendar
from lauter.schema import Schema


def with_record_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_record``, true if ``raw_line`` is a single JSON object. Skip parsing if the column already exists."""
    return (
        lines
        if "is_record" in lines.columns
        else lines.withColumn("is_record", json.is_object(col("raw_line")))
    )


def _with_parsed_fields(lines: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a parsed ``record`` as columns.

    Using a generator stops Spark from duplicating the parse expression in every downstream filter on those fields.
    """
    return lines.select("*", inline(array(record)))


def parse_fields(
    records: DataFrame, schema: Schema, any_spelling: Sequence[str] = ()
) -> DataFrame:
    """Replace ``raw_line``, which must be well-formed JSON, with the fields declared in ``schema``."""
    return _with_parsed_fields(
        records, json.decode(col("raw_line"), schema, any_spelling)
    ).drop("raw_line", "is_record")


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Add ``is_record`` and the ``schema`` fields parsed from ``raw_line``, which may be malformed."""
    return _with_parsed_fields(
        with_record_flag(lines),
        when(col("is_record"), json.decode(col("raw_line"), schema)),
    )


def parse_lines_permissive(
    lines: DataFrame, schema: Schema, rules: DataFrame
) -> DataFrame:
    """Parse lines with a declared schema, reporting unknown fields and corrupt lines.

    ``unknown_fields`` lists the fields not in ``rules``, and ``corrupt_line`` holds any line that is not a JSON object.
    """
    unknown_fields = array_except(
        json_object_keys("raw_line"), rules.agg(collect_set("field_name")).scalar()
    )
    return (
        parse_lines(lines, schema)
        .withColumn(
            "unknown_fields",
            when(col("is_record"), array_join(sort_array(unknown_fields), ",")),
        )
        .withColumn("corrupt_line", when(~col("is_record"), col("raw_line")))
        .drop("raw_line", "is_record")
    )


def profile_json_fields(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse every ``raw_line`` once and return line totals and field statistics, grouped by ``group_cols``.

    The totals have ``n_lines`` and ``n_records`` (lines that are JSON objects). The statistics have one row
    per ``field_name`` and JSON type (``kind``), with its count ``n``, ``has_fraction`` and ``exceeds_bigint``.
    """
    fields = when(col("is_record"), json.parse_tagged_fields(col("raw_line")))
    number = when(col("kind") == "number", col("field.value"))
    field_stats = materialize(
        with_record_flag(lines)
        .select(
            *group_cols, "is_record", posexplode_outer(fields).alias("pos", "field")
        )
        .withColumns(
            {
                "kind": json.get_json_type(col("field.value")),
                "starts_line": zeroifnull("pos") == 0,
            }
        )
        .groupBy(
            *group_cols, json.strip_tag(col("field.key")).alias("field_name"), "kind"
        )
        .agg(
            count("*").alias("n"),
            bool_or(~number.rlike(r"\A-?[0-9]+\z")).alias("has_fraction"),
            bool_or(_exceeds_bigint(number)).alias("exceeds_bigint"),
            count_if("starts_line").alias("n_lines"),
            count_if(col("starts_line") & col("is_record")).alias("n_records"),
        )
    )
    totals = field_stats.groupBy(*group_cols).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("n_lines", "n_records"))
    )
    return totals, field_stats.where(col("field_name").isNotNull()).drop(
        "n_lines", "n_records"
    )


def _exceeds_bigint(number: Column) -> Column:
    # Failed casts are slow, and integers of 18 characters or fewer cannot overflow.
    return (length(number) > 18) & number.try_cast("bigint").isNull()


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, zeroifnull("n")).otherwise(0))


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each top-level field, and count its non-null values."""
    _, field_stats = profile_json_fields(lines)
    json_type = when(F.min("kind") == F.max("kind"), F.min("kind"))
    numeric_type = when(bool_or("has_fraction"), "double").when(
        bool_or("exceeds_bigint"), "decimal"
    )
    inferred_type = (
        when(json_type == "number", numeric_type.otherwise("bigint"))
        .when(json_type == "object", "struct")
        .when(json_type.isin("boolean", "array"), json_type)
        .otherwise("string")
    )
    return field_stats.groupBy("field_name").agg(
        inferred_type.alias("inferred_type"),
        _count_where(col("kind").isNotNull()).alias("n_values"),
    )


def validate_fields(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Check each rule, counting the records where its field is absent, null, of the wrong type or valid."""
    totals, field_stats = profile_json_fields(lines)
    actual_type = col("kind")
    counts = (
        rules.join(field_stats, "field_name", "left")
        .groupBy("field_name", "is_required")
        .agg(
            _count_where(lit(True)).alias("n_present"),
            _count_where(actual_type.isNull()).alias("n_null"),
            _count_where(actual_type != col("json_type")).alias("n_wrong_type"),
            _count_where(actual_type == col("json_type")).alias("n_valid"),
        )
        .withColumn("n_absent", totals.select("n_records").scalar() - col("n_present"))
    )
    has_missing_values = col("n_absent") + col("n_null") > 0
    passed = (col("n_wrong_type") == 0) & ~(col("is_required") & has_missing_values)
    return counts.select(
        "field_name",
        "n_absent",
        "n_null",
        "n_wrong_type",
        "n_valid",
        passed.alias("passed"),
    )


def coverage_by_version(records: DataFrame) -> DataFrame:
    """Count total records and non-null values per ``run_date`` for every field seen on any date."""
    totals, field_stats = profile_json_fields(records, ["run_date"])
    versions = totals.agg(
        collect_list(struct("run_date", col("n_lines").alias("n_records")))
    ).scalar()
    non_null_counts = field_stats.groupBy("run_date", "field_name").agg(
        _count_where(col("kind").isNotNull()).alias("n_values")
    )
    return (
        field_stats.select("field_name")
        .distinct()
        .withColumn("versions", versions)
        .select("field_name", inline("versions"))
        .join(non_null_counts, ["run_date", "field_name"], "left")
        .select(
            "run_date",
            "field_name",
            "n_records",
            zeroifnull("n_values").alias("n_values"),
        )
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Return the fields added, removed or changed in type between consecutive run dates that have records."""
    totals, field_stats = profile_json_fields(records, ["run_date"])
    calendar = Calendar.of(totals.where(col("n_records") > 0), "run_date")
    json_types = array_join(sort_array(collect_list("kind")), ",")
    current = field_stats.groupBy("run_date", "field_name").agg(
        json_types.alias("new_types")
    )
    previous = current.select(
        calendar.following("run_date").alias("run_date"),
        "field_name",
        current.new_types.alias("old_types"),
    )
    drift = when(col("old_types").isNull(), "added").when(
        col("new_types").isNull(), "removed"
    )
    return (
        current.join(previous, ["run_date", "field_name"], "full")
        .where(
            calendar.previous("run_date").isNotNull()
            & ~col("old_types").eqNullSafe(col("new_types"))
        )
        .select(
            "run_date",
            "field_name",
            drift.otherwise("retyped").alias("drift"),
            "old_types",
            "new_types",
        )
    )
