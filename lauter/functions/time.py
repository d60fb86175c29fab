"""Expressions on ``timestamp_ntz`` columns that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (col(timestamp_col) - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col - start_col`` in microseconds. Avoids ``timestamp_diff``, which uses the session time zone."""
    return ((col(end_col) - col(start_col)).cast("decimal(19,6)") * 1_000_000).cast(
        "bigint"
    )
