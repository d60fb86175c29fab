"""Cleaning and deduplication rules for raw records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, lower, row_number, trim

from lauter.functions.text import is_missing, trim_to_null


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true if none of the columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def require(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.where(all_not_null(columns))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``, or an arbitrary row if it is empty.

    Null keys are treated as equal. Spark also applies the limit before the shuffle, so a hot key
    shuffles only one row per input task.
    """
    if not order_by:
        return rows.dropDuplicates(list(keys))
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def trim_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Trim leading and trailing spaces from the given columns."""
    return rows.withColumns({name: trim(name) for name in columns})


@dataclass(frozen=True)
class Cleaning:
    """Drops rows with a null ``required`` column, deduplicates by ``key``, then trims the ``trimmed`` columns.

    The steps run in this order so that an incomplete duplicate is never kept over a complete row.
    """

    key: Sequence[str] = ("id",)
    required: Sequence[str] = ("country",)
    trimmed: Sequence[str] = ("country",)

    @property
    def columns(self) -> list[str]:
        """All columns referenced by the rules."""
        return list(dict.fromkeys([*self.key, *self.required, *self.trimmed]))

    def per(self, *columns: str) -> "Cleaning":
        """Return a copy of the rules with ``columns`` prepended to the deduplication key."""
        return replace(self, key=(*columns, *self.key))

    def __call__(
        self, rows: DataFrame, order_by: Sequence[Column | str] = ("ingest_seq",)
    ) -> DataFrame:
        return trim_columns(
            first_per_key(require(rows, *self.required), self.key, order_by),
            *self.trimmed
        )


clean = Cleaning()
clean_identified = Cleaning(required=("id", "country"))


def get_arrival_order_columns(silver: DataFrame) -> list[str]:
    """Return the integer columns that order a load's rows: the feed position if present, otherwise ``ingest_seq``."""
    feed_columns = ["feed_id", "page", "pos"]
    return feed_columns if set(feed_columns) <= set(silver.columns) else ["ingest_seq"]


def current_listings(silver: DataFrame) -> DataFrame:
    """Return the latest row per non-null id, dropping stale duplicates left by per-country reloads."""
    return first_per_key(
        require(silver, "id"),
        ["id"],
        [desc("written_on"), *get_arrival_order_columns(silver)],
    )


def conform(
    rows: DataFrame,
    passthrough: Sequence[str],
    defaults: Mapping[str, str],
    lower_case: Sequence[str] = (),
) -> DataFrame:
    """Select the ``passthrough`` and ``defaults`` columns, trimming the latter and filling their missing values.

    ``n_filled`` is the number of values filled in each row.
    """

    def fill_missing(name: str) -> Column:
        value = trim_to_null(name)
        return coalesce(
            lower(value) if name in lower_case else value, lit(defaults[name])
        ).alias(name)

    n_filled = reduce(add, (is_missing(name).cast("int") for name in defaults), lit(0))
    return rows.select(
        *passthrough, *map(fill_missing, defaults), n_filled.alias("n_filled")
    )
