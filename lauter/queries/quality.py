"""Data quality checks for each layer, and jobs that repair the issues they detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lauter.operators import fields, quality, snapshots
from lauter.operators.calendar import Calendar
from lauter.operators.counts import count_by
from lauter.operators.snapshots import SNAPSHOT_DATE_COLUMN
from lauter.operators.walks import explode_response_bodies
from lauter.plans.audit import PublishValidator, load_daily_layers, reconcile
from lauter.queries.workspace import Workspace
from lauter.schema import GOLD_KEYS, literal_table
from lauter.sources.tables import load_for_parsing, load_table


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure, retry and latency metrics per feed and run date.

    Includes all requests, even those past the end of the crawl. A page counts as lost if no attempt
    returned a JSON array.
    """
    return quality.compute_request_metrics(load_table(spark, data_dir, "api_pages"))


def expected_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawl's record count with the total reported by the source.

    Returns one row per crawl, including its stop reason. ``verdict`` is ok, short, over, or unknown if no
    total was reported. ``n_ids`` below ``n_records`` suggests duplicate records across pages.
    """
    return quality.compare_expected_to_fetched(load_table(spark, data_dir, "api_pages"))


def bronze_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields and type mismatches in the raw snapshot for each field rule.

    ``passed`` is true if no value has the wrong type and, for a required field, no value is missing or
    null.
    """
    lines = load_for_parsing(spark, data_dir, "bronze_lines")
    return fields.validate_fields(lines, load_table(spark, data_dir, "field_rules"))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source fields that were added, removed or changed type between consecutive daily runs.

    A field's types are the JSON types observed across a day's successful responses. Days without
    records are skipped.
    """
    return fields.detect_schema_drift(
        explode_response_bodies(
            load_for_parsing(spark, data_dir, "api_pages"), "run_date"
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each snapshot's text columns for missing, placeholder and overly long values.

    Returns one row per snapshot and column. All counts are exact; a large ``top_count`` suggests a placeholder.
    """
    return quality.profile_text(load_table(spark, data_dir, "brewery_snapshots"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each snapshot and report whether their records conflict.

    Deduplication keeps the first record. ``changes_gold`` is true if keeping a different one would change
    the gold counts.
    """
    return quality.find_duplicate_ids(load_table(spark, data_dir, "brewery_snapshots"))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, write rejected lines to a quarantine table and return the quarantined rows.

    Every line goes to exactly one of the two tables, so nothing is dropped without a recorded ``reason``.
    """
    workspace = Workspace(spark, data_dir)
    layers = workspace.layers(workspace.landed_lines())
    layers.load_silver()
    rejected = layers.quarantine(
        workspace.table("bronze_lines"), workspace.path("quarantine")
    )
    return rejected.select(
        "ingest_seq",
        "reason",
        "id",
        col("kept.ingest_seq").alias("kept_seq"),
        "raw_line",
    )


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, duplicate ids and invalid coordinates in the cleaned table, by country.

    ``passed`` is true if the country has no violations and its name is not blank.
    """
    return quality.check_quality_by_country(load_table(spark, data_dir, "breweries"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and gold for every snapshot and reconcile row counts across layers.

    Raw rows must equal dropped plus cleaned rows, and the gold counts must sum to the cleaned row count;
    otherwise the job fails.
    """
    workspace = Workspace(spark, data_dir)
    raw = workspace.table("brewery_snapshots")
    silver = workspace.partitioned("silver", SNAPSHOT_DATE_COLUMN, layout="per_task")
    gold = workspace.partitioned("gold", SNAPSHOT_DATE_COLUMN)
    load_daily_layers(raw, silver, gold)
    return reconcile(raw, silver, gold)


def gold_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's counts before publishing, and record which snapshot is served afterwards.

    Counts are rejected if their total is zero or below 80% of the last published total, which suggests a
    truncated snapshot.
    """
    workspace = Workspace(spark, data_dir)
    raw = workspace.table("brewery_snapshots")
    counts = count_by(
        snapshots.clean_per_snapshot(raw), [SNAPSHOT_DATE_COLUMN, *GOLD_KEYS]
    )
    candidates = workspace.partitioned("candidates", SNAPSHOT_DATE_COLUMN)
    validator = PublishValidator(spark, workspace.path("gold"))
    candidates.replace_all(counts)
    staged = candidates.read(counts.schema)
    decisions = []
    serving_state = (None, None)
    for snapshot_date in Calendar.of(raw).dates:
        total, is_published = validator.offer(
            staged.where(col(SNAPSHOT_DATE_COLUMN) == snapshot_date).drop(
                SNAPSHOT_DATE_COLUMN
            )
        )
        if is_published:
            serving_state = snapshot_date, validator.serving_total()
        decisions.append((snapshot_date, total, is_published, *serving_state))
    schema = "snapshot_date date, candidate_total bigint, published boolean, serving_date date, serving_total bigint"
    return literal_table(spark, schema, decisions)


def country_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag countries that appeared, disappeared or changed sharply in volume between consecutive snapshots.

    An alert requires a row count change of more than 25% and at least 10 cleaned rows on either day.
    """
    return snapshots.detect_volume_anomalies(
        load_table(spark, data_dir, "brewery_snapshots")
    )


def fill_country_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing countries by majority vote among records with the same state.

    Cleaning would otherwise drop records without a country. State names are not unique across countries,
    so imputation requires a strict majority within the snapshot.
    """
    return snapshots.impute_country_from_state(
        load_table(spark, data_dir, "brewery_snapshots")
    )


def fill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing fields in each day's listings from earlier snapshots of the same listing.

    Only nulls are filled, and never from a later snapshot. ``n_filled`` is the number of fields filled
    in the row.
    """
    raw = load_table(spark, data_dir, "brewery_snapshots")
    return snapshots.forward_fill(raw, ["country", "brewery_type", "state", "phone"])
