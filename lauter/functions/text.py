"""Text expressions. Trimming removes U+0020 only; tabs and non-breaking spaces are preserved."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, pandas_udf, trim, when


def is_missing(text: Column | str) -> Column:
    """Return true if the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def folded(text: Column | str) -> Column:
    """Normalize a label for comparison: trim, lowercase and convert empty strings to null."""
    return lower(trim_to_null(text))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize to Unicode NFC. Uses a UDF as Spark has no built-in, so apply it to distinct values, not every row."""

    @pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return normalize(text)


def parse_plain_decimal(text: Column) -> Column:
    """Parse text like ``-12.5`` as a double. Return null for exponents, commas, padding and non-numeric text."""
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
