"""Data quality checks for crawls, raw snapshots and the silver table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    length,
    lit,
    struct,
    trim,
    when,
)

from lauter.files import materialize
from lauter.functions.text import is_missing
from lauter.operators.clean import Cleaning, require, trim_columns
from lauter.operators.counts import count_by, sum_by
from lauter.operators.fields import parse_fields, with_record_flag
from lauter.operators.skew import lookup_join
from lauter.operators.snapshots import SNAPSHOT_DATE_COLUMN
from lauter.operators.walks import (
    PAGE_KEYS,
    CRAWL_KEYS,
    Walks,
    status_ok,
    with_record_count,
)
from lauter.schema import TEXT_FIELDS, text_schema


def compute_request_metrics(responses: DataFrame, percentile: int = 95) -> DataFrame:
    """Compute failure, retry and latency metrics across all requests in each crawl."""
    metrics = {
        "n_requests": count("*"),
        "n_timeouts": count_if(col("http_status").isNull()),
        "n_http_errors": count_if(col("http_status") >= 400),
        "n_bad_bodies": count_if(status_ok()) - count("n_records"),
        "n_retries": count_if(col("attempt") > 1),
        "n_lost_pages": (count("n_records") == 0).cast("bigint"),
    }
    page_metrics = (
        with_record_count(responses)
        .groupBy(*PAGE_KEYS)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    return sum_by(page_metrics.drop("page"), CRAWL_KEYS).join(
        _compute_latency_stats(responses, percentile), list(CRAWL_KEYS)
    )


def _compute_latency_stats(responses: DataFrame, percentile: int) -> DataFrame:
    """Compute each crawl's mean and exact percentile latency from a histogram with one row per distinct millisecond."""
    crawl_window = Window.partitionBy(*CRAWL_KEYS)
    elapsed = col("elapsed_ms")
    reaches_percentile = 100 * F.sum("n").over(
        crawl_window.orderBy(elapsed)
    ) >= percentile * F.sum("n").over(crawl_window)
    return (
        count_by(responses, [*CRAWL_KEYS, "elapsed_ms"], "n")
        .withColumn("covers", reaches_percentile)
        .groupBy(*CRAWL_KEYS)
        .agg(
            (F.sum(elapsed * col("n")) / F.sum("n")).alias("mean_ms"),
            F.min(when(col("covers"), elapsed)).alias(f"p{percentile}_ms"),
        )
    )


def compare_expected_to_fetched(responses: DataFrame) -> DataFrame:
    """Reconcile each crawl's record count with the total reported by its feed, and include its stop reason."""
    crawls = Walks.of(responses)
    expected_counts = responses.groupBy(*CRAWL_KEYS).agg(
        F.max("announced_total").alias("expected")
    )
    fetched_counts = (
        parse_fields(crawls.records(), text_schema("id"))
        .groupBy(*CRAWL_KEYS)
        .agg(count("*").alias("n_records"), count_distinct("id").alias("n_ids"))
    )
    expected = col("expected")
    n_records = col("n_records")
    status = when(expected.isNull(), "unknown").when(n_records < expected, "short")
    status = status.when(n_records > expected, "over").otherwise("ok")
    return (
        crawls.ends.join(expected_counts, list(CRAWL_KEYS))
        .join(fetched_counts, list(CRAWL_KEYS), "left")
        .fillna(0, ["n_records", "n_ids"])
        .select(
            *CRAWL_KEYS,
            "stop_reason",
            expected,
            n_records,
            "n_ids",
            status.alias("verdict"),
        )
    )


def get_dropped_records(
    records: DataFrame, cleaning_config: Cleaning, position_cols: Sequence[str]
) -> DataFrame:
    """Return the position, key and ``reason`` for each record dropped during cleaning.

    ``position_cols`` must uniquely identify a record. By default the reason is no_country or repeated_id;
    for the latter, ``kept`` is the position of the record retained by deduplication.
    """
    null_reasons = (
        when(col(name).isNull(), f"no_{name}") for name in cleaning_config.required
    )
    first_null_reason = coalesce(*null_reasons, lit(None).cast("string"))
    # Wrapping the key in a struct makes the join null-safe.
    key = struct(*cleaning_config.key).alias("key")
    position = struct(*position_cols).alias("place")
    flagged = materialize(
        records.select(key, position, first_null_reason.alias("reason"))
    )
    valid_records = flagged.where(col("reason").isNull())
    first_occurrences = valid_records.groupBy("key").agg(
        F.min("place").alias("kept"), count("*").alias("copies")
    )
    duplicates = (
        lookup_join(
            valid_records,
            first_occurrences.where(col("copies") > 1),
            ["key"],
            spread_by="place",
        )
        .where(col("place") > col("kept"))
        .withColumn("reason", lit("_".join(["repeated", *cleaning_config.key])))
    )
    dropped = duplicates.unionByName(
        require(flagged, "reason"), allowMissingColumns=True
    )
    return dropped.select("place.*", "reason", "key.*", "kept")


def get_rejected_lines(
    lines: DataFrame, dropped: DataFrame, position_cols: Sequence[str]
) -> DataFrame:
    """Add ``raw_line`` to the output of ``get_dropped_records``.

    Lines that are not JSON objects get the reason blank or malformed.
    """
    reason = (
        when(is_missing("raw_line"), "blank")
        .when(~col("is_record"), "malformed")
        .otherwise(col("reason"))
    )
    rejected = with_record_flag(dropped.join(lines, list(position_cols)))
    return rejected.withColumn("reason", reason).select(*dropped.columns, "raw_line")


def find_duplicate_ids(snapshots: DataFrame) -> DataFrame:
    """Find ids duplicated within a snapshot, flagging those where the choice of record affects the gold counts."""
    variant_keys = [SNAPSHOT_DATE_COLUMN, "id", "country", "brewery_type"]
    records = (
        trim_columns(require(snapshots, "country"), "country")
        .select(*variant_keys, "ingest_seq")
        .distinct()
    )
    return (
        records.groupBy(*variant_keys)
        .agg(count("*").alias("n"), F.min("ingest_seq").alias("kept_seq"))
        .withColumn(
            "n_copies", F.sum("n").over(Window.partitionBy(SNAPSHOT_DATE_COLUMN, "id"))
        )
        .where(col("n_copies") > 1)
        .groupBy(SNAPSHOT_DATE_COLUMN, "id", "n_copies")
        .agg(
            F.min("kept_seq").alias("kept_seq"),
            count_distinct("country").alias("n_countries"),
            count_distinct(struct("brewery_type")).alias("n_types"),
        )
        .withColumn("changes_gold", (col("n_countries") > 1) | (col("n_types") > 1))
    )


def profile_text(
    df: DataFrame,
    group_cols: Sequence[str] = (SNAPSHOT_DATE_COLUMN,),
    columns: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Compute null, blank and exact distinct counts, maximum length and mode for each text column in one scan."""
    value, n = col("value"), col("n")
    most_frequent = F.min(when(value.isNotNull(), struct((-n).alias("rarity"), value)))
    return (
        count_by(
            df.unpivot(list(group_cols), list(columns), "column_name", "value"),
            [*group_cols, "column_name", "value"],
            "n",
        )
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(value.isNull(), n).otherwise(0)).alias("n_null"),
            F.sum(when(trim(value) == "", n).otherwise(0)).alias("n_blank"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def has_invalid_coordinates() -> Column:
    """Return true if exactly one coordinate is null, or either is out of range or NaN."""
    latitude = col("latitude")
    longitude = col("longitude")
    is_out_of_range = ~(latitude.between(-90, 90) & longitude.between(-180, 180))
    return (latitude.isNull() != longitude.isNull()) | coalesce(
        is_out_of_range, lit(False)
    )


def check_quality_by_country(silver: DataFrame) -> DataFrame:
    """Count missing fields, ids duplicated anywhere in the table, and invalid coordinates per country."""
    checks = {
        "n_missing_id": is_missing("id"),
        "n_missing_name": is_missing("name"),
        "n_missing_type": is_missing("brewery_type"),
        "n_bad_coordinates": has_invalid_coordinates(),
    }
    count_cols = [
        "n_missing_id",
        "n_missing_name",
        "n_missing_type",
        "n_repeated_id",
        "n_bad_coordinates",
    ]
    # Pre-aggregating limits each id's window partition to one row per country.
    is_duplicate = ~is_missing("id") & (
        F.sum("n_rows").over(Window.partitionBy("id")) > 1
    )
    return (
        silver.groupBy("id", "country")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .withColumn("n_repeated_id", when(is_duplicate, col("n_rows")).otherwise(0))
        .select("country", "n_rows", *count_cols)
        .transform(sum_by, ["country"])
        .withColumn("passed", (greatest(*count_cols) == 0) & ~is_missing("country"))
    )
