"""Strict JSON expressions that run in the JVM.

By default, Spark's JSON functions accept single quotes and trailing content, rewrite ``1.10`` as
``1.1`` and do not distinguish ``7`` from ``"7"``. None of this is acceptable in the bronze layer.
"""

import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    substr,
    to_json,
    transform,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from lauter.schema import Schema, as_struct
from lauter.session import settings

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the parser's output for numbers it may have reformatted, such as 1.10, 1e3, -0 and 1e999.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:-?[0-9]++\.|0\z|"?-?Infinity)'

# The parser stops after the first value, so the input is wrapped as "[text, marker]".
# It is exactly one JSON value only if the marker is parsed as the second element.
_END_MARKER = "end_of_text_6f1c09d2"


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _build_element_pattern(depth: int) -> str:
    """Build a regex that matches successive elements of a JSON array nested up to ``depth`` levels."""
    unquoted_pattern = r'[^"\[\]{}]*'
    nested_pattern = _STRING_PATTERN
    for _ in range(depth):
        nested_pattern = rf"{_STRING_PATTERN}|[\[{{]{unquoted_pattern}(?:(?:{nested_pattern}){unquoted_pattern})*+[\]}}]"
    return rf"\G\s*[\[,]\s*({nested_pattern}|[\w.+-]+)"


_ELEMENT_PATTERN = _build_element_pattern(depth=16)
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[\[\]{{}},]|[^"\[\]{{}},]+'


def is_object(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON object."""
    wrapped = concat(lit("["), text, lit(f',{{"{_END_MARKER}":true}}]'))
    marker = get(
        from_json(
            wrapped, f"array<struct<{_END_MARKER}:boolean>>", STRICT_JSON_OPTIONS
        ),
        1,
    )
    return coalesce(text.rlike(r"\A\s*\{") & marker[_END_MARKER], lit(False))


def array_length(text: Column) -> Column:
    """Return the element count if the text is exactly one well-formed JSON array, otherwise null."""
    marker = f'{{"{_END_MARKER}":true}}'
    wrapped = concat(lit("["), text, lit(f",[{marker}]]"))

    def count_elements(
        element_type: str, is_marker: Callable[[Column], Column]
    ) -> Column:
        return _bind(
            from_json(wrapped, f"array<array<{element_type}>>", STRICT_JSON_OPTIONS),
            lambda pair: when(
                is_marker(get(get(pair, 1), 0)), array_size(get(pair, 0))
            ),
        )

    # Fast path: objects, the common case, can be validated without copying their contents.
    return coalesce(
        count_elements(
            f"struct<{_END_MARKER}:boolean>", lambda element: element[_END_MARKER]
        ),
        count_elements("string", lambda element: element == marker),
    )


def array_elements(text: Column, length: Column) -> Column:
    """Split a well-formed array of known ``length`` into each element's raw JSON text. Supports any nesting depth."""
    return _bind(
        regexp_extract_all(text, lit(_ELEMENT_PATTERN), 1),
        lambda matches: when(size(matches) == length, matches).otherwise(
            _split_by_bracket_depth(text)
        ),
    )


def _split_by_bracket_depth(text: Column) -> Column:
    """Split a JSON array by tracking bracket depth. Slower than ``_ELEMENT_PATTERN``, but has no nesting limit."""

    def scan_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        is_boundary = (acc["depth"] + depth == 1) | ((depth == 1) & (token == ","))
        bounds = when(is_boundary, array_append(acc["cuts"], acc["place"])).otherwise(
            acc["cuts"]
        )
        return F.struct(
            depth.alias("depth"),
            (acc["place"] + 1).alias("place"),
            bounds.alias("cuts"),
        )

    def extract_elements(tokens: Column) -> Column:
        def join_tokens(left: Column, right: Column) -> Column:
            return trim(
                array_join(F.slice(tokens, left + 1, right - left - 1), ""),
                lit(" \t\r\n"),
            )

        initial = F.struct(
            lit(0).alias("depth"),
            lit(1).alias("place"),
            array().cast("array<int>").alias("cuts"),
        )
        return _bind(
            aggregate(tokens, initial, scan_token)["cuts"],
            lambda bounds: zip_with(
                F.slice(bounds, 1, size(bounds) - 1),
                F.slice(bounds, 2, size(bounds)),
                join_tokens,
            ),
        )

    return _bind(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), extract_elements)


def infer_schema(df: DataFrame) -> StructType:
    """Infer the schema of a single column of JSON objects, using strings where Spark's inference would lose data.

    Spark drops fields that are always ``{}`` and rounds integers that exceed decimal precision, so these are
    replaced with null and a string respectively before inference. Field names are case-sensitive.
    """
    spark, sanitized = df.sparkSession, df[0]
    for lossy_pattern, placeholder in (
        (r"\{\s*+\}", "null"),
        (r"(?<![\w.+-])-?[0-9]{39,}+(?![.eE])", '"text"'),
    ):
        unquoted_pattern = (
            rf'\G((?:{_STRING_PATTERN}|(?!{lossy_pattern})[^"])*+){lossy_pattern}'
        )
        sanitized = regexp_replace(sanitized, unquoted_pattern, f"$1{placeholder}")
    text = when(df[0].rlike(r"\{\s*+\}|[0-9]{39}"), sanitized).otherwise(df[0])
    # PySpark's JSON reader accepts lines only as an RDD, which would serialize every row through Python.
    json_dataset = getattr(df.select(text)._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        return DataFrame(
            spark.read.options(**STRICT_JSON_OPTIONS)._jreader.json(json_dataset), spark
        ).schema


def _build_field_name_pattern(name: str) -> str:
    """Build a regex that matches a field name, allowing any character to be Unicode-escaped."""

    def build_escape_pattern(char: str) -> str:
        return "".join(
            rf"\\u(?i:{code_unit})"
            for code_unit in char.encode("utf-16-be").hex(" ", 2).split()
        )

    return "".join(
        rf"(?:{re.escape(char)}|{build_escape_pattern(char)})" for char in name
    )


def _iter_string_fields(
    struct: Column, schema: StructType
) -> Iterator[tuple[str, Column]]:
    """Recursively yield each string field's name and value. Access is positional, as names may differ only in case."""
    positional = struct.cast(
        StructType(
            [
                StructField(f"_{index}", field.dataType)
                for index, field in enumerate(schema)
            ]
        )
    )
    for index, field in enumerate(schema):
        if isinstance(field.dataType, StringType):
            yield field.name, positional[f"_{index}"]
        elif isinstance(field.dataType, StructType):
            yield from _iter_string_fields(positional[f"_{index}"], field.dataType)


def decode(
    record: Column, schema: Schema, reformattable_fields: Sequence[str] = ()
) -> Column:
    """Parse well-formed JSON into a struct.

    A type mismatch nulls only the affected field. Non-object input yields all-null fields. Numbers in
    string fields keep their original formatting, which requires a second parse for the few records with
    a fractional number in such a field. List fields that do not need this in ``reformattable_fields``.
    """
    schema = as_struct(schema)

    def preserve_number_format(parsed: Column) -> Column:
        string_fields = [
            (name, value)
            for name, value in _iter_string_fields(parsed, schema)
            if name not in reformattable_fields
        ]
        if not string_fields:
            return parsed
        names, values = zip(*string_fields)
        field_pattern = rf'("(?:{"|".join(map(_build_field_name_pattern, names))})"\s*+:\s*+)({_NUMBER_PATTERN})'
        with_numbers_quoted = from_json(
            regexp_replace(record, field_pattern, '$1"$2"'), schema, STRICT_JSON_OPTIONS
        )
        needs_reparse = exists(
            array(*values), lambda text: text.rlike(_REFORMATTED_NUMBER_PATTERN)
        )
        return when(needs_reparse, with_numbers_quoted).otherwise(parsed)

    return _bind(from_json(record, schema, STRICT_JSON_OPTIONS), preserve_number_format)


def encode(*columns: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return to_json(F.struct(*columns), LOSSLESS_JSON_OPTIONS)


def field_count(record: Column) -> Column:
    """Return the number of top-level fields in well-formed JSON, or 0 if it is not an object."""
    return coalesce(array_size(json_object_keys(record)), lit(0))


def parse_tagged_fields(record: Column) -> Column:
    """Parse the top-level fields of a well-formed object into an ``array<struct<key, value>>`` of strings.

    Every JSON string, whether key or value, is prefixed with ``=`` so that ``get_json_type`` can distinguish
    it from other types. Numbers contain a decimal point unless written as integers. For duplicate keys,
    the last value is kept, matching Spark's JSON reader.
    """
    tagged = regexp_replace(record, f'"({_STRING_PATTERN[1:]})', '"=$1')
    return _bind(
        from_json(tagged, "map<string,string>", STRICT_JSON_OPTIONS), _deduplicate_keys
    )


def _deduplicate_keys(fields: Column) -> Column:
    keys = map_keys(fields)
    entries = map_entries(fields)

    def is_last(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        F.filter(entries, is_last)
    )


def strip_tag(text: Column) -> Column:
    """Remove the ``=`` prefix added by ``parse_tagged_fields``."""
    return substr(text, lit(2))


def get_json_type(tagged: Column) -> Column:
    """Return the type of a ``parse_tagged_fields`` value: string, number, boolean, array or object; null for null."""
    return (
        when(tagged.startswith("="), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .when(tagged.isNotNull(), "number")
    )
