"""Incremental and streaming jobs that replay the stored tables as input.

Each stream receives its source table in several batches, stopping and resuming between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lauter.operators.calendar import Calendar
from lauter.operators.changes import publish_date
from lauter.operators.fields import parse_fields
from lauter.plans.ingest import get_feed_snapshot_table
from lauter.plans.latest import LatestStateTable
from lauter.plans.live_counts import StreamingCounts
from lauter.queries.workspace import Workspace
from lauter.schema import RECORD_SCHEMA, text_schema
from lauter.storage.bronze import BronzeTable
from lauter.storage.state import BatchState
from lauter.streaming import changes, pages, records
from lauter.streaming.runner import StreamRunner, replay, slices


def _init_live_counts(workspace: Workspace) -> StreamingCounts:
    counts = StreamingCounts(
        workspace.spark, workspace.path("state"), workspace.path("gold")
    )
    counts.start(workspace.table("breweries"))
    return counts


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold incrementally from daily change messages and return the groups changed by each batch.

    Messages are batched by publish date. A late-arriving change never overwrites a newer one.
    """
    workspace = Workspace(spark, data_dir)
    counts = _init_live_counts(workspace)
    messages = workspace.table("brewery_changes")
    change_log = workspace.partitioned("changes", "batch_date", layout="per_task")
    change_log.create()
    for batch_date in Calendar.of(messages, publish_date()).dates:
        counts.apply(
            batch_date.toordinal(), messages.where(publish_date() == batch_date)
        )
        change_log.replace_folders(
            counts.last_changes().withColumn("batch_date", lit(batch_date))
        )
    return change_log.read(
        "batch_date date, country string, brewery_type string, brewery_count bigint, delta bigint"
    )


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream's upserts and deletes to gold and return the stored counts.

    Counts are initialized from the cleaned table and can increase or decrease. Groups that reach 0 are removed.
    """
    workspace = Workspace(spark, data_dir)
    counts = _init_live_counts(workspace)
    runner = StreamRunner(workspace.path("checkpoint"))
    for stream in replay(
        workspace.table("brewery_changes"), "published_at", workspace.path("inbox")
    ):
        changes.update_live_counts(stream, counts, runner).awaitTermination()
    return counts.gold()


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change stream to bronze as JSON Lines, deduplicating redeliveries, and read it back.

    Late and invalid messages are included because the raw layer applies no validation.
    """
    workspace = Workspace(spark, data_dir)
    messages = workspace.table("brewery_changes")
    runner = StreamRunner(workspace.path("checkpoint"))
    for stream in replay(messages, "published_at", workspace.path("inbox")):
        changes.land_messages(
            stream, workspace.path("bronze"), runner
        ).awaitTermination()
    return changes.read_landed_messages(
        spark, workspace.path("bronze"), messages.schema
    ).select(
        "message_id",
        "publish_date",
        "changed_at",
        "change_kind",
        "id",
        "name",
        "brewery_type",
        "country",
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change stream into silver and return the latest state of each brewery in the stream.

    The latest change by event time takes precedence, regardless of arrival order. Deleted ids are kept as
    tombstones so that an older upsert cannot restore them.
    """
    workspace = Workspace(spark, data_dir)
    table = LatestStateTable(spark, workspace.path("silver"))
    runner = StreamRunner(workspace.path("checkpoint"))
    for stream in replay(
        workspace.table("brewery_changes"), "published_at", workspace.path("inbox")
    ):
        changes.upsert_latest_state(stream, table, runner).awaitTermination()
    return table.read().select(
        "id",
        "message_id",
        "changed_at",
        "is_deleted",
        "name",
        "brewery_type",
        "country",
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop consecutive duplicate messages per brewery, then store and return the rest.

    A duplicate has the same change kind and record as the previous message and is published within an hour
    of it. Dropping duplicates keeps no-op changes out of downstream stages.
    """
    workspace = Workspace(spark, data_dir)
    runner = StreamRunner(workspace.path("checkpoint"))
    for stream in replay(
        workspace.table("brewery_changes"), "published_at", workspace.path("inbox")
    ):
        changes.drop_consecutive_duplicates(
            stream, workspace.path("kept"), workspace.path("state"), runner
        ).awaitTermination()
    return spark.read.parquet(workspace.path("kept")).select(
        "message_id", "id", "published_at", "change_kind"
    )


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return change counts per hour and country, counting late messages separately.

    Hours are based on event time. A message is late if it was published more than two hours after the change.
    """
    workspace = Workspace(spark, data_dir)
    hourly_state = BatchState(spark, workspace.path("hours"))
    runner = StreamRunner(workspace.path("checkpoint"))
    for stream in replay(
        workspace.table("brewery_changes"), "published_at", workspace.path("inbox")
    ):
        changes.count_hourly_changes(
            stream, hourly_state, workspace.path("late"), runner
        ).awaitTermination()
    return hourly_state.read(changes.HOURLY_SCHEMA)


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page responses into bronze and return the records of each feed's latest complete crawl.

    A crawl's records are buffered until all its pages, including the terminating empty page, have arrived.
    """
    workspace = Workspace(spark, data_dir)
    bronze = get_feed_snapshot_table(spark, workspace.path("bronze"))
    runner = StreamRunner(workspace.path("checkpoint"))
    for stream in replay(
        workspace.table("api_pages"), "requested_at", workspace.path("inbox")
    ):
        pages.ingest_complete_walks(
            stream, workspace.path("held"), bronze, runner
        ).awaitTermination()
    return parse_fields(bronze.raw_lines(), text_schema("id", "country"))


def stream_layered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and aggregate the raw snapshot as its files arrive, and return the gold counts.

    The result matches a batch run regardless of the order in which an id's lines arrive.
    """
    workspace = Workspace(spark, data_dir)
    layers = workspace.layers(
        BronzeTable(spark, workspace.path("bronze")), schema=RECORD_SCHEMA
    )
    for batch in slices(workspace.table("bronze_lines"), "ingest_seq"):
        layers.bronze.append(batch)
        records.stream_bronze_to_gold(
            layers, StreamRunner(workspace.path("checkpoint"))
        ).awaitTermination()
    return layers.gold()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return hourly data quality metrics for raw records.

    ``alert`` is true when the missing rate for either id or country exceeds 5%. A record is late if it
    landed after its snapshot date.
    """
    workspace = Workspace(spark, data_dir)
    raw = workspace.table("brewery_snapshots").select(
        "snapshot_date", "landed_at", "id", "country"
    )
    for stream in replay(raw, "landed_at", workspace.path("inbox")):
        records.monitor_quality(
            stream,
            workspace.path("quality"),
            StreamRunner(workspace.path("checkpoint")),
        ).awaitTermination()
    return spark.read.parquet(workspace.path("quality"))
