"""Historical queries over the versioned daily snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lauter.operators import snapshots
from lauter.operators.snapshots import SNAPSHOT_DATE_COLUMN
from lauter.plans.history import Scd2Table
from lauter.queries.workspace import Workspace
from lauter.schema import GOLD_KEYS, GOLD_MEASURE
from lauter.sources.tables import load_table

AUDIT_MOMENT = datetime(2025, 5, 6, 12)


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country seen in any snapshot, and whether it appears in the latest one."""
    return snapshots.country_presence(load_table(spark, data_dir, "brewery_snapshots"))


def silver_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_MOMENT
) -> DataFrame:
    """Restore silver to a point in time, for an audit or a rollback, and read it back.

    Only rows that had landed by ``moment`` are included. Each country comes from the latest snapshot that
    had rows for it, matching the result of daily partition overwrites.
    """
    workspace = Workspace(spark, data_dir)
    silver = workspace.stored_silver(
        snapshots.state_as_of(workspace.table("brewery_snapshots"), moment)
    )
    return silver.read(
        "country string, snapshot_date date, ingest_seq bigint, id string, name string, brewery_type string"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or changed in each snapshot.

    Each cleaned snapshot is compared with the previous one, regardless of date gaps. Tags and notes are
    not compared.
    """
    return snapshots.diff_snapshots(load_table(spark, data_dir, "brewery_snapshots"))


def brewery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of names, types and countries from older snapshots, then apply the latest.

    Returns one row per version of an id. A version is closed when the record changes or is missing from a
    snapshot; ``valid_to`` is null for the current version.
    """
    workspace = Workspace(spark, data_dir)
    snapshots_df = workspace.table("brewery_snapshots")
    history = Scd2Table(spark, workspace.path("history"))
    latest_date = snapshots_df.agg(F.max(SNAPSHOT_DATE_COLUMN)).first()[0]
    history.extend(snapshots_df.where(col(SNAPSHOT_DATE_COLUMN) < latest_date))
    history.extend(snapshots_df.where(col(SNAPSHOT_DATE_COLUMN) == latest_date))
    return history.read()


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gold counts for all snapshots at once, with each group's delta from the previous snapshot.

    Each snapshot is counted independently. A group present in the previous snapshot but missing from the
    current one is reported with a count of 0.
    """
    workspace = Workspace(spark, data_dir)
    counts = snapshots.compare_counts_to_previous(
        workspace.table("brewery_snapshots"), GOLD_KEYS
    ).select(
        SNAPSHOT_DATE_COLUMN,
        *GOLD_KEYS,
        col("n_now").alias(GOLD_MEASURE),
        (col("n_now") - col("n_before")).alias("delta")
    )
    gold = workspace.partitioned("gold", SNAPSHOT_DATE_COLUMN)
    gold.replace_folders(counts)
    return gold.read(counts.schema)


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as planned breweries opening or open ones closing.

    Types are trimmed and lowercased before comparison, and rows without a type are skipped.
    """
    return snapshots.count_type_transitions(
        load_table(spark, data_dir, "brewery_snapshots")
    )
