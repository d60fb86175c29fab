"""Approximate aggregations using bounded-size, mergeable sketches to avoid shuffling every id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from lauter.functions.time import micros_between
from lauter.operators.clean import require, trim_columns
from lauter.operators.snapshots import SNAPSHOT_DATE_COLUMN

# All partial sketches for a group are merged in a single task, so keep them as small as accuracy allows.
# 2^13 registers: 8 KB per sketch, with a standard error of 1.2%.
HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# The frequency error is at most 3.5 / MAX_TRACKED_VALUES of the total row count.
MAX_TRACKED_VALUES = 3000
MERGE_TASKS = 256


def build_id_sketches(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and a HyperLogLog sketch ``ids`` per group, skipping rows without an id or country."""
    valid_df = trim_columns(require(snapshots, "id", "country"), "country")
    # Hash the ids first because the sketch ignores empty strings.
    id_sketch = hll_sketch_agg(xxhash64("id"), HLL_PRECISION)
    return valid_df.groupBy(*keys).agg(
        count("*").alias("n_rows"), id_sketch.alias("ids")
    )


def estimate_cumulative_distinct(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct id counts from per-day, per-country sketches."""
    cumulative_window = (
        Window.partitionBy("country")
        .orderBy(SNAPSHOT_DATE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_sketches.select(
        SNAPSHOT_DATE_COLUMN,
        "country",
        count("*").over(cumulative_window).alias("n_days"),
        hll_sketch_estimate("ids").alias("approx_day"),
        hll_sketch_estimate(hll_union_agg("ids").over(cumulative_window)).alias(
            "approx_to_date"
        ),
    )


def estimate_delay_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate publish delay percentiles in microseconds per change date, after deduplicating messages."""
    delay = micros_between("changed_at", "published_at").alias("delay")
    quantiles = percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        require(messages, "changed_at")
        .select(
            "message_id", col("changed_at").cast("date").alias("change_date"), delay
        )
        .distinct()
        .groupBy("change_date")
        .agg(
            count("*").alias("n_messages"),
            *(
                quantiles[index].alias(f"p{percentile}_us")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("delay").alias("max_us"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values, including null, that occur in at least ``min_share`` of the rows, in a single scan.

    The threshold is lowered by 25% to allow for sketch error, so values slightly below ``min_share`` may appear.
    """
    if min_share / 4 < 3.5 / MAX_TRACKED_VALUES:
        raise ValueError(
            f"a share of {min_share} is below what {MAX_TRACKED_VALUES} tracked values can resolve"
        )
    threshold = 0.75 * min_share

    def build_partial_sketch(name: str) -> Column:
        value = col(name).cast("string")
        sketch = call_function(
            "approx_top_k_accumulate", value, lit(MAX_TRACKED_VALUES)
        )
        return struct(
            sketch.alias("sketch"), count_if(value.isNull()).alias("n_null")
        ).alias(name)

    def estimate_top_values(name: str) -> Column:
        merged = call_function(
            "approx_top_k_combine", col(name)["sketch"], lit(MAX_TRACKED_VALUES)
        )
        top_k = call_function("approx_top_k_estimate", merged, lit(int(2 / threshold)))
        null_entry = struct(
            lit(None).cast("string").alias("item"),
            F.sum(col(name)["n_null"]).alias("count"),
        )
        items = array_append(
            F.filter(top_k, lambda entry: entry["item"].isNotNull()), null_entry
        )
        return struct(lit(name).alias("key_name"), items.alias("items"))

    # Merge in two stages so that no single task receives every partial sketch. The second stage groups
    # by a constant so that empty input, which has no sketch to estimate from, produces no rows.
    return (
        df.groupBy((spark_partition_id() % MERGE_TASKS).alias("merge_task"))
        .agg(count("*").alias("total_rows"), *map(build_partial_sketch, columns))
        .groupBy(lit(True))
        .agg(
            F.sum("total_rows").alias("total_rows"),
            array(*map(estimate_top_values, columns)).alias("found"),
        )
        .select("total_rows", inline("found"))
        .select(
            "key_name", inline("items").alias("key_value", "approx_rows"), "total_rows"
        )
        .where(
            (col("approx_rows") > 0)
            & (col("approx_rows") >= threshold * col("total_rows"))
        )
    )
