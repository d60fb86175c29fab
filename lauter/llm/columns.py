"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    parse_json,
    regexp_extract_all,
    size,
    transform,
    translate,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words returned by ``split_words``."""
    return size(split_words(text)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    A named column does not guarantee this: the optimizer may inline its expression into a lambda, where
    it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array as a single literal; ``lit`` would build an expression per element."""
    return parse_json(lit(json.dumps(values))).cast(f"array<{element_type}>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_column = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            name: col(temp_column)[name]
            for name in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
