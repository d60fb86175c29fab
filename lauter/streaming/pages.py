"""Assemble out-of-order page responses into bronze snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from lauter.files import scratch_folder
from lauter.operators.skew import Lookup
from lauter.operators.walks import (
    CRAWL_KEYS,
    Walks,
    get_page_outcomes,
    has_records,
    is_complete,
    get_pages_before_end,
    find_crawl_ends,
    with_record_count,
)
from lauter.storage.bronze import BronzeTable
from lauter.storage.partitioned import PartitionedTable
from lauter.storage.state import BatchState
from lauter.streaming.runner import StreamRunner

_WALK_STATUS_SCHEMA = (
    "feed_id bigint, run_date date, stop_page int, is_usable boolean, is_due boolean"
)


def ingest_complete_walks(
    responses: DataFrame,
    state_path: str,
    bronze: BronzeTable,
    runner: StreamRunner,
    feed_groups: int = 16,
) -> StreamingQuery:
    """Keep each feed's bronze data in sync with its latest complete, non-empty crawl.

    Responses are buffered in a table under ``state_path``, since a crawl may not fit in one task's state.
    Each batch re-evaluates only the crawls it has responses for. A late attempt can invalidate a published
    crawl; the feed then rolls back to the previous complete crawl, or is cleared if there is none.

    Each day's responses are split into ``feed_groups`` partitions; this number must not change for a ``state_path``.
    Publishing reads only the affected crawls' partitions and drops other crawls' response bodies before any shuffle.
    """
    buffer = PartitionedTable(
        bronze.spark,
        f"{state_path}/held",
        ("run_date", "feed_group", "batch"),
        "per_task",
    )
    crawl_state = BatchState(bronze.spark, f"{state_path}/verdicts")

    def with_feed_group(df: DataFrame) -> DataFrame:
        return df.withColumn("feed_group", pmod("feed_id", lit(feed_groups)))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = with_feed_group(with_record_count(batch)).withColumn(
            "batch", lit(batch_id).cast("bigint")
        )
        buffer.replace_folders(batch)
        with scratch_folder(bronze.spark) as tmp_dir:

            def read_responses(crawls_df: DataFrame) -> DataFrame:
                lookup = Lookup.of(crawls_df.select(*CRAWL_KEYS), CRAWL_KEYS, tmp_dir)
                return lookup.join(
                    buffer.matching(with_feed_group(lookup.rows), batch.schema),
                    spread_by="page",
                )

            crawl_ends = find_crawl_ends(
                get_page_outcomes(read_responses(batch.select(*CRAWL_KEYS).distinct()))
            )
            crawl_state.advance(
                batch_id,
                _update_walk_statuses(
                    crawl_state.read(_WALK_STATUS_SCHEMA), crawl_ends
                ),
            )

            pending_df = crawl_state.read(_WALK_STATUS_SCHEMA).where("is_due")
            usable_df = pending_df.where("is_usable")
            response_log = read_responses(usable_df)
            crawls = Walks(
                response_log,
                usable_df,
                get_pages_before_end(usable_df, get_page_outcomes(response_log)),
            )
            bronze.land(
                crawls.records_by_feed(), emptied=pending_df.where(~col("is_usable"))
            )

    return runner.each_batch(responses, process_batch)


def _update_walk_statuses(statuses: DataFrame, crawl_ends: DataFrame) -> DataFrame:
    """Upsert statuses from ``crawl_ends`` and return the crawls that are usable or pending removal.

    ``is_due`` flags a crawl that must be written to bronze, or removed from it if no longer usable.
    """
    is_fresh = col("is_fresh")
    is_usable = col("is_usable")
    run_date = col("run_date")
    feed_window = Window.partitionBy("feed_id")

    def get_latest_run_date(condition: Column) -> Column:
        return F.max(when(condition, run_date)).over(feed_window)

    updates_df = crawl_ends.select(
        *CRAWL_KEYS, "stop_page", (is_complete() & has_records()).alias("is_usable")
    )
    existing_df = statuses.where(is_usable).select(updates_df.columns)
    is_replaced = (
        lead(run_date)
        .over(feed_window.orderBy(run_date, is_fresh))
        .eqNullSafe(run_date)
    )
    was_published = run_date.eqNullSafe(col("released"))
    is_due = coalesce(
        (run_date == get_latest_run_date(is_usable)) & (is_fresh | ~was_published),
        was_published,
    )
    return (
        updates_df.withColumn("is_fresh", lit(True))
        .unionByName(existing_df.withColumn("is_fresh", lit(False)))
        .withColumns(
            {"released": get_latest_run_date(~is_fresh), "is_replaced": is_replaced}
        )
        .where(~col("is_replaced"))
        .select(*updates_df.columns, is_due.alias("is_due"))
        .where(is_usable | col("is_due"))
    )
