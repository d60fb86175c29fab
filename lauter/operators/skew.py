"""Joins and window aggregations that stay parallel on skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from lauter.files import materialize

SALTS = 1024
BROADCAST_BYTES = 64 << 20


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size, salting each join key with up to ``SALTS`` values.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead. Adaptive query execution (AQE) is not enough: it does not split a skewed join whose other
    side is an aggregate on the same keys. ``rows`` is scanned twice, the second time for the keys
    and ``spread_by`` only. ``how`` is ``"inner"`` or ``"left"``; null keys never match.
    """
    salt_column = "_salt".ljust(
        1 + max(map(len, rows.columns + lookup_df.columns)), "_"
    )
    salted_df = rows.withColumn(salt_column, pmod(xxhash64(spread_by), lit(SALTS)))
    salted_lookup_df = (
        salted_df.select(*keys, salt_column).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, salt_column], how).drop(salt_column)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose measured size determines the join strategy."""

    rows: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], scratch_dir: str | None = None
    ) -> "Lookup":
        """Materialize ``rows`` and measure their size in the same pass."""
        observation = Observation()
        row_bytes = octet_length(to_json(struct("*"))) + 8 * len(rows.columns)
        materialized_df = materialize(
            rows.observe(observation, F.sum(row_bytes).alias("bytes")), scratch_dir
        )
        return cls(materialized_df, keys, observation.get["bytes"] or 0)

    def join(
        self, rows: DataFrame, spread_by: Column | str | None, how: str = "inner"
    ) -> DataFrame:
        """Broadcast the lookup table if it fits within ``BROADCAST_BYTES``; otherwise use ``salted_join``.

        Salting cannot separate identical rows. If they are the only source of skew, pass ``spread_by=None``: ``rows``
        is then scanned once and AQE splits the skewed partition, which works because the lookup is materialized.
        """
        if self.n_bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(self.rows), list(self.keys), how)
        if spread_by is None:
            return rows.join(self.rows.hint("merge"), list(self.keys), how)
        return salted_join(rows, self.rows, self.keys, spread_by, how)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Like ``salted_join``, but eagerly materialize the lookup and broadcast it if small to avoid a shuffle."""
    return Lookup.of(lookup_df, keys).join(rows, spread_by, how)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    position_column: str,
    value_column: str,
    name: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add the sum of ``value_column`` over rows with the same key and a lower integer ``position_column``.

    Rows are summed within blocks of positions, so only a key's block totals are shuffled to a single task.
    """

    def sum_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_column).over(window), lit(0))

    block_keys = [*keys, "_block"]
    rows = rows.withColumn("_block", floor(col(position_column) / block_size))
    totals = rows.groupBy(*block_keys).agg(F.sum(value_column).alias(value_column))
    offsets = totals.select(*block_keys, sum_preceding(keys, "_block").alias("_offset"))
    summed_df = rows.join(offsets, block_keys).withColumn(
        name, col("_offset") + sum_preceding(block_keys, position_column)
    )
    return summed_df.drop("_block", "_offset")
