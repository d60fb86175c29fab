"""Tests that jobs return the same result despite repeated loss of executor shuffle output."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from lauter.queries import (
    live,
    live_sql,
    matching,
    matching_sql,
    reload,
    reload_sql,
    silver,
    silver_sql,
)
from tests.helpers import assert_matches_sql


def get_failed_attempts(spark: SparkSession) -> set[tuple[int, int]]:
    """Return ``(stage_id, attempt_id)`` for each stage attempt that has failed so far."""
    sc = spark.sparkContext
    status_filter = [spark._jvm.org.apache.spark.status.api.v1.StageStatus.FAILED]
    no_quantiles = sc._gateway.new_array(spark._jvm.double, 0)
    stages = (
        sc._jsc.sc()
        .statusStore()
        .stageList(status_filter, False, False, no_quantiles, [])
    )
    return {
        (stage.stageId(), stage.attemptId())
        for stage in map(stages.apply, range(stages.size()))
    }


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering shuffle output whenever a new stage starts.

    Backs off exponentially after each resulting failure so that the job can eventually complete.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    seen_stage_ids = set()

    def inject_shuffle_loss(
        known_failures: set[tuple[int, int]], backoff_seconds: float = 1
    ) -> None:
        while not stop_event.wait(0.001):
            if (
                new_stage_ids := set(status_tracker.getActiveStageIds())
                - seen_stage_ids
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                seen_stage_ids.update(new_stage_ids)
                if get_failed_attempts(spark) - known_failures:
                    stop_event.wait(backoff_seconds)
                    known_failures = get_failed_attempts(spark)
                    backoff_seconds = backoff_seconds * 2

    thread = threading.Thread(
        target=inject_shuffle_loss, args=[get_failed_attempts(spark)]
    )
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(reload.layered_run, reload_sql.LAYERED_RUN, id="reload"),
        pytest.param(silver.silver_upsert, silver_sql.SILVER_UPSERT, id="merge"),
        pytest.param(live.stream_gold_counts, live_sql.STREAM_GOLD_COUNTS, id="stream"),
        pytest.param(
            matching.gold_counts_resolved,
            matching_sql.GOLD_COUNTS_RESOLVED,
            id="matching",
        ),
    ],
)
def test_lost_shuffle_output_is_recomputed(spark, odd_dir, query, sql):
    failures_before = get_failed_attempts(spark)
    with losing_shuffle_output(spark):
        assert_matches_sql(query(spark, odd_dir), odd_dir, sql)
    assert get_failed_attempts(spark) - failures_before
