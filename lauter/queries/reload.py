"""Batch reload jobs for the bronze, silver and gold layers, individually and end to end."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lauter.files import materialize
from lauter.operators.calendar import Calendar
from lauter.operators.clean import clean
from lauter.operators.counts import count_by, sum_by
from lauter.operators.walks import Walks
from lauter.plans.erase import delete_by_key
from lauter.plans.ingest import get_feed_snapshot_table, land_responses, land_walks
from lauter.plans.layers import publish_counts
from lauter.plans.star import StarSchema
from lauter.queries.workspace import Workspace
from lauter.schema import GOLD_KEYS, GOLD_MEASURE, TEXT_FIELDS, as_struct, text_schema
from lauter.storage.partitioned import Layout


def silver_clean(
    spark: SparkSession, data_dir: str, layout: Layout = "one_file"
) -> DataFrame:
    """Clean the raw snapshot, write all its fields to silver and return each listing with its address.

    Drops lines that are not JSON objects or have no country, keeps the first line per id and trims the
    country. Writes one file per country partition unless ``layout`` is ``"spread"``.
    """
    workspace = Workspace(spark, data_dir)
    layers = workspace.layers(workspace.landed_lines(), layout, text_fields=TEXT_FIELDS)
    layers.load_silver()
    return layers.silver.read(
        "ingest_seq bigint, id string, name string, brewery_type string,"
        " city string, state string, postal_code string, country string"
    )


def gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows by country and type, publish the counts as a single file and read them back.

    No further cleaning is applied: stale rows and duplicate ids are counted, and a null type forms its own group.
    """
    workspace = Workspace(spark, data_dir)
    publish_counts(
        workspace.stored_silver(workspace.table("breweries")),
        text_schema(*GOLD_KEYS),
        workspace.path("gold"),
    )
    return spark.read.parquet(workspace.path("gold"))


def gold_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver partitioned by country and state, and return gold counts by country, state and type.

    States are trimmed in the same way as countries. Null and empty states remain separate groups.
    """
    workspace = Workspace(spark, data_dir)
    layers = workspace.layers(
        workspace.landed_lines(), count_keys=("country", "state", "brewery_type")
    )
    layers = replace(
        layers,
        silver=workspace.partitioned("silver", "country", "state"),
        cleaning=replace(layers.cleaning, trimmed=("country", "state")),
    )
    layers.load_silver()
    layers.load_gold()
    return layers.gold()


def layered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from page responses to gold counts, using each feed's latest non-empty crawl.

    Silver is deduplicated by id, keeping the first record ordered by feed, page and position in the page.
    """
    workspace = Workspace(spark, data_dir)
    layers = workspace.layers(get_feed_snapshot_table(spark, workspace.path("bronze")))
    layers.run(
        partial(land_responses, workspace.table("api_pages"), on_error="truncate")
    )
    return layers.gold()


def layered_daily_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the same tables for each run date and return the gold counts after each run.

    A feed with no records retains its bronze snapshot and a country with no rows retains its silver
    partition, so gold still counts the stale data. Returns one row per run date, country and type.
    """
    workspace = Workspace(spark, data_dir)
    crawls = Walks.of(workspace.table("api_pages")).materialized()
    layers = workspace.layers(get_feed_snapshot_table(spark, workspace.path("bronze")))
    gold_history = workspace.partitioned("published", "run_date", layout="per_task")
    gold_history.create()
    for run_date in crawls.dates():
        layers.run(partial(land_walks, crawls, run_date=run_date, on_error="truncate"))
        gold_history.replace_folders(
            layers.gold().withColumn("run_date", lit(run_date))
        )
    return gold_history.read(
        "run_date date, country string, brewery_type string, brewery_count bigint"
    )


def silver_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver partitions of countries in the raw snapshot, leaving other partitions unchanged.

    Returns one row per stored record. ``is_new`` is true for rows loaded from the snapshot.
    """
    workspace = Workspace(spark, data_dir)
    silver = workspace.stored_silver(workspace.table("breweries"))
    cleaned = workspace.layers(
        workspace.landed_lines(), text_fields=TEXT_FIELDS
    ).cleaned()
    silver.replace_folders(cleaned.withColumn("is_new", lit(True)))
    schema = "country string, ingest_seq bigint, id string, name string, brewery_type string, is_new boolean"
    return silver.read(schema).fillna({"is_new": False})


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh silver from the raw snapshot and compare row counts per country before and after.

    Countries no longer in the source are removed. An empty snapshot removes nothing.
    """
    workspace = Workspace(spark, data_dir)
    silver = workspace.stored_silver(workspace.table("breweries"))
    country_schema = as_struct("country string")
    counts_before = materialize(
        count_by(silver.read(country_schema), ["country"], "rows_before")
    )
    workspace.layers(workspace.landed_lines(), full_refresh=True).load_silver()
    counts_after = count_by(silver.read(country_schema), ["country"], "rows_after")
    outcome = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .otherwise("kept")
    )
    return (
        counts_before.join(counts_after, "country", "full")
        .fillna(0)
        .withColumn("outcome", outcome)
    )


def partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver partitions from the latest daily snapshot and show which countries remain stale."""
    workspace = Workspace(spark, data_dir)
    breweries = workspace.table("breweries")
    raw = workspace.table("brewery_snapshots")
    silver = workspace.stored_silver(breweries)
    latest_snapshot = raw.where(
        col("snapshot_date") == raw.agg(F.max("snapshot_date")).scalar()
    )
    silver.replace_folders(
        clean(latest_snapshot)
        .withColumnRenamed("snapshot_date", "written_on")
        .select(breweries.columns)
    )
    return count_by(silver.read(breweries.schema), ["country", "written_on"], "n_rows")


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each daily snapshot into a star schema and return the facts joined to their dimensions.

    Location and type surrogate keys are stable, even across days on which the member is absent.
    """
    workspace = Workspace(spark, data_dir)
    raw = workspace.table("brewery_snapshots")
    star_schema = StarSchema(spark, workspace.path("star"))
    for snapshot_date in Calendar.of(raw).dates:
        star_schema.load(raw.where(col("snapshot_date") == snapshot_date))
    return star_schema.read()


def layered_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge listings with any delete event from all bronze versions and silver, then recompute gold.

    Returns one row per layer and snapshot date or country, with the row count (for gold, the brewery total)
    before and after the purge.
    """
    workspace = Workspace(spark, data_dir)
    raw = workspace.table("brewery_snapshots")
    breweries = workspace.table("breweries")
    bronze = replace(
        workspace.partitioned("bronze", "snapshot_date", layout="per_task"),
        file_format="json",
    )
    bronze.replace_all(raw)
    silver = workspace.stored_silver(breweries)

    def publish_and_count_layers(count_column: str) -> DataFrame:
        publish_counts(silver, text_schema(*GOLD_KEYS), workspace.path("gold"))
        layer_counts = (
            bronze.read("snapshot_date date")
            .select(lit("bronze"), col("snapshot_date").cast("string"), lit(1))
            .union(
                silver.read("country string").select(lit("silver"), "country", lit(1))
            )
            .union(
                spark.read.parquet(workspace.path("gold")).select(
                    lit("gold"), "country", GOLD_MEASURE
                )
            )
        )
        return materialize(
            sum_by(layer_counts.toDF("layer", "part", count_column), ["layer", "part"])
        )

    counts_before = publish_and_count_layers("n_before")
    delete_events = workspace.table("brewery_changes").where(
        col("change_kind") == "delete"
    )
    delete_by_key(bronze, raw.schema, delete_events)
    delete_by_key(silver, breweries.schema, delete_events)
    return counts_before.join(
        publish_and_count_layers("n_after"), ["layer", "part"], "left"
    ).fillna({"n_after": 0})
