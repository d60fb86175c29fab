"""Aggregations for the gold layer and its reports. Each reduces the data before shuffling it."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    grouping,
    lit,
    lower,
    row_number,
    trim,
    try_divide,
    when,
)

from lauter.functions.text import normalize_nfc, folded, is_missing
from lauter.operators.clean import trim_columns
from lauter.operators.skew import lookup_join
from lauter.schema import BREWERY_TYPES, GOLD_KEYS, GOLD_MEASURE


def count_by(
    df: DataFrame, keys: Sequence[str] = GOLD_KEYS, name: str = GOLD_MEASURE
) -> DataFrame:
    """Count rows grouped by ``keys``. Null is treated as a separate key value."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sum_by(amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns, preserving their names."""
    return amounts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in amounts.columns if name not in keys)
    )


def compute_subtotals(listings: DataFrame) -> DataFrame:
    """Count listings by country and type, by country, by type and overall, labelling each level in ``grain``.

    ``share`` is relative to the country total at the finest grain, and to the grand total otherwise.
    """
    count = col(GOLD_MEASURE)
    grain = when(grouping("country") == 1, "type").when(
        grouping("brewery_type") == 1, "country"
    )
    subtotals = (
        count_by(listings)
        .groupingSets([GOLD_KEYS, ["country"], ["brewery_type"]], *GOLD_KEYS)
        .agg(
            grain.otherwise("country_type").alias("grain"),
            F.sum(count).alias(GOLD_MEASURE),
        )
    )
    grand_total = count_by(listings, keys=())
    country_total = F.sum(count).over(Window.partitionBy("grain", "country"))
    denominator = when(col("grain") == "country_type", country_total).otherwise(
        grand_total.scalar()
    )
    return subtotals.unionByName(
        grand_total.withColumn("grain", lit("all")), allowMissingColumns=True
    ).select("grain", *GOLD_KEYS, count, try_divide(count, denominator).alias("share"))


def pivot_counts_by_type(
    listings: DataFrame, types: Sequence[str] = BREWERY_TYPES
) -> DataFrame:
    """Pivot counts to one row per country and one column per type, ignoring the type's case and padding."""
    normalised_type = col("kind")
    conditions = {f"n_{name}": normalised_type == name for name in types}
    conditions |= {
        "n_missing": normalised_type.isNull(),
        "n_other": ~normalised_type.isin(*types),
    }
    counts = count_by(listings).withColumn("kind", folded("brewery_type"))
    agg_exprs = (
        F.sum(when(cond, col(GOLD_MEASURE)).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    return (
        counts.groupBy("country")
        .agg(*agg_exprs)
        .withColumn("n_total", reduce(add, map(col, conditions)))
    )


def get_top_cities(listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` cities in each country by listing count, breaking ties by city and then state."""
    with_city = trim_columns(listings.where(~is_missing("city")), "city", "state")
    rank_window = Window.partitionBy("country").orderBy(
        desc(GOLD_MEASURE), "city", asc_nulls_first("state")
    )
    return (
        count_by(with_city, ["country", "state", "city"])
        .select(
            "country",
            row_number().over(rank_window).alias("city_rank"),
            "state",
            "city",
            GOLD_MEASURE,
        )
        .where(col("city_rank") <= top_n)
    )


def standardise_countries(listings: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Replace ``country`` with its standard name where it has a match in ``country_aliases``.

    Adds ``matched`` and ``world_region``. Matching runs once per distinct value and ignores case,
    Unicode normalisation form, and leading or trailing spaces, tabs and no-break spaces.
    """
    join_key = lower(normalize_nfc(trim("country", lit(" \t\u00a0"))))
    country_lookup = (
        listings.select("country")
        .distinct()
        .withColumn("spelling", join_key)
        # An inner join would imply a null filter that Spark pushes down, running the Python UDF on every row.
        .join(
            country_aliases.withColumnRenamed("country", "standard_name"),
            "spelling",
            "left",
        )
        .drop("spelling")
    )
    return (
        lookup_join(
            listings, country_lookup, ["country"], spread_by="ingest_seq", how="left"
        )
        .withColumn("matched", col("standard_name").isNotNull())
        .withColumn("country", coalesce("standard_name", "country"))
        .drop("standard_name")
    )
