"""Change detection and history analysis over daily snapshots.

Snapshots are deduplicated by date and id before any window partitioned by id is applied, so each
window partition has at most one row per day, however many duplicates the source contains.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from lauter.functions.text import folded, is_missing
from lauter.operators.calendar import Calendar
from lauter.operators.clean import (
    clean,
    clean_identified,
    first_per_key,
    require,
    trim_columns,
)
from lauter.operators.counts import count_by
from lauter.operators.skew import lookup_join
from lauter.schema import DETAIL_FIELDS, GOLD_MEASURE

SNAPSHOT_DATE_COLUMN = "snapshot_date"
COMPARED_FIELDS = tuple(name for name in DETAIL_FIELDS if name not in ("tags", "notes"))

clean_per_snapshot = clean.per(SNAPSHOT_DATE_COLUMN)
clean_identified_per_snapshot = clean_identified.per(SNAPSHOT_DATE_COLUMN)


def id_history_window() -> WindowSpec:
    """Return a window partitioned by id and ordered by snapshot date."""
    return Window.partitionBy("id").orderBy(SNAPSHOT_DATE_COLUMN)


def country_presence(snapshots: DataFrame) -> DataFrame:
    """Return each country's first and last date, snapshot count, and whether it is in the latest snapshot."""
    country_dates = (
        trim_columns(require(snapshots, "country"), "country")
        .select("country", SNAPSHOT_DATE_COLUMN)
        .distinct()
    )
    return (
        country_dates.groupBy("country")
        .agg(
            F.min(SNAPSHOT_DATE_COLUMN).alias("first_seen"),
            F.max(SNAPSHOT_DATE_COLUMN).alias("last_seen"),
            F.count("*").alias("n_snapshots"),
        )
        .withColumn(
            "in_latest",
            col("last_seen") == snapshots.agg(F.max(SNAPSHOT_DATE_COLUMN)).scalar(),
        )
    )


def compare_counts_to_previous(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count cleaned rows per group in each snapshot (``n_now``) and in the previous one (``n_before``).

    A group that has just appeared or disappeared has 0 on one side. ``n_before`` is null in the first snapshot.
    """
    calendar = Calendar.of(snapshots)
    count = col(GOLD_MEASURE)

    def build_entry(
        snapshot_date: Column, current_count: Column, previous_count: Column
    ) -> Column:
        return struct(
            snapshot_date.alias(SNAPSHOT_DATE_COLUMN),
            current_count.alias("n_now"),
            previous_count.alias("n_before"),
        )

    zero = lit(0).cast("bigint")
    entries = array(
        build_entry(col(SNAPSHOT_DATE_COLUMN), count, zero),
        build_entry(calendar.following(SNAPSHOT_DATE_COLUMN), zero, count),
    )
    return (
        count_by(clean_per_snapshot(snapshots), [SNAPSHOT_DATE_COLUMN, *keys])
        .select(*keys, inline(entries))
        .where(col(SNAPSHOT_DATE_COLUMN).isNotNull())
        .groupBy(SNAPSHOT_DATE_COLUMN, *keys)
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_now").alias("n_now"))
        .withColumn(
            "n_before",
            when(calendar.previous(SNAPSHOT_DATE_COLUMN).isNotNull(), col("n_before")),
        )
    )


def detect_volume_anomalies(
    snapshots: DataFrame, min_rows: int = 10, max_change_percent: int = 25
) -> DataFrame:
    """Flag countries with at least ``min_rows`` rows that vanished, appeared, or shrank or grew sharply."""
    previous_count = col("n_before")
    current_count = col("n_now")
    alert = (
        when(current_count == 0, "vanished")
        .when(previous_count == 0, "appeared")
        .when(current_count < previous_count, "shrank")
    )
    return (
        compare_counts_to_previous(snapshots, ["country"])
        .where(
            (greatest(previous_count, current_count) >= min_rows)
            & (
                100 * F.abs(current_count - previous_count)
                > max_change_percent * previous_count
            )
        )
        .withColumn("alert", alert.otherwise("grew"))
    )


def diff_snapshots(
    snapshots: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Return the ids added, removed or changed in each snapshot, with the names of any changed fields."""
    calendar = Calendar.of(snapshots)
    field_diffs = (
        when(~col(name).eqNullSafe(lag(name).over(id_history_window())), name)
        for name in fields
    )
    compared_df = clean_identified_per_snapshot(snapshots).select(
        SNAPSHOT_DATE_COLUMN,
        "id",
        "country",
        calendar.previous(SNAPSHOT_DATE_COLUMN).alias("day_before"),
        calendar.following(SNAPSHOT_DATE_COLUMN).alias("day_after"),
        lag(SNAPSHOT_DATE_COLUMN).over(id_history_window()).alias("seen_before"),
        lead(SNAPSHOT_DATE_COLUMN).over(id_history_window()).alias("seen_after"),
        concat_ws(",", *field_diffs).alias("changes"),
    )

    def build_event(
        condition: Column,
        date_column: str,
        change_type: str,
        changed_fields: Column | None = None,
    ) -> Column:
        changed_fields = lit(changed_fields).cast("string").alias("changed_fields")
        return when(
            condition,
            struct(
                col(date_column).alias(SNAPSHOT_DATE_COLUMN),
                lit(change_type).alias("difference"),
                changed_fields,
            ),
        )

    is_existing = col("seen_before").eqNullSafe(col("day_before"))
    events = array(
        build_event(~is_existing, SNAPSHOT_DATE_COLUMN, "added"),
        build_event(
            is_existing & col("day_before").isNotNull() & (col("changes") != ""),
            SNAPSHOT_DATE_COLUMN,
            "changed",
            col("changes"),
        ),
        build_event(
            ~col("seen_after").eqNullSafe(col("day_after")), "day_after", "removed"
        ),
    )
    return (
        compared_df.select("id", "country", inline(events))
        .where(col("difference").isNotNull())
        .select(SNAPSHOT_DATE_COLUMN, "id", "difference", "changed_fields", "country")
    )


def count_type_transitions(snapshots: DataFrame) -> DataFrame:
    """Count transitions between known brewery types, and the distinct ids involved, by post-change country."""
    known_types_df = require(
        clean_identified_per_snapshot(snapshots).withColumn(
            "to_type", folded("brewery_type")
        ),
        "to_type",
    )
    return (
        known_types_df.withColumn("from_type", lag("to_type").over(id_history_window()))
        .where(col("from_type") != col("to_type"))
        .groupBy("country", "from_type", "to_type")
        .agg(
            F.count("*").alias("n_transitions"),
            count_distinct("id").alias("n_breweries"),
        )
    )


def state_as_of(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the silver table at ``as_of`` (UTC) from the latest daily load of each country by that time."""
    landed_df = snapshots.where(
        col("landed_at") <= lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    cleaned_df = clean_per_snapshot(landed_df)
    latest_loads = cleaned_df.groupBy("country").agg(
        F.max(SNAPSHOT_DATE_COLUMN).alias(SNAPSHOT_DATE_COLUMN)
    )
    return lookup_join(
        cleaned_df,
        latest_loads,
        ["country", SNAPSHOT_DATE_COLUMN],
        spread_by="ingest_seq",
    )


def forward_fill(snapshots: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate by date and id, then fill null ``fields`` with the id's last non-null value."""
    cumulative_window = id_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_columns = {
        name: last(name, ignorenulls=True).over(cumulative_window) for name in fields
    }
    fill_flags = (
        (col(name).isNull() & value.isNotNull()).cast("int")
        for name, value in filled_columns.items()
    )
    return first_per_key(
        require(snapshots, "id"), [SNAPSHOT_DATE_COLUMN, "id"], ["ingest_seq"]
    ).select(
        SNAPSHOT_DATE_COLUMN,
        "id",
        *(value.alias(name) for name, value in filled_columns.items()),
        reduce(add, fill_flags).alias("n_filled")
    )


def impute_country_from_state(snapshots: DataFrame) -> DataFrame:
    """Impute null countries by majority vote among records with the same state and snapshot date.

    ``filled_country`` is null unless more than half of those ``n_donors`` records agree.
    """
    trimmed_df = trim_columns(snapshots, "state", "country")
    donors = trimmed_df.where(~is_missing("state") & ~is_missing("country")).select(
        "ingest_seq", SNAPSHOT_DATE_COLUMN, "state", "country"
    )
    has_majority = 2 * F.max("votes") > F.sum("votes")
    majority_countries = (
        count_by(donors.distinct(), [SNAPSHOT_DATE_COLUMN, "state", "country"], "votes")
        .groupBy(SNAPSHOT_DATE_COLUMN, "state")
        .agg(
            F.sum("votes").alias("n_donors"),
            when(has_majority, max_by("country", "votes")).alias("filled_country"),
        )
    )
    missing_country_df = (
        trimmed_df.where(col("country").isNull())
        .select("ingest_seq", SNAPSHOT_DATE_COLUMN, "id", "state")
        .distinct()
    )
    return lookup_join(
        missing_country_df,
        majority_countries,
        [SNAPSHOT_DATE_COLUMN, "state"],
        spread_by="ingest_seq",
        how="left",
    ).select(
        *missing_country_df.columns,
        zeroifnull("n_donors").alias("n_donors"),
        "filled_country"
    )
