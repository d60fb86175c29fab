"""Tests for the Python worker settings applied by the operators."""

import time

import pytest

from lauter.llm.arrays import WORKER_SETTINGS, configure_workers, apply_arrow_udf


def test_configure_workers_applies_missing_settings(spark):
    session = spark.newSession()
    configure_workers(session)
    assert {key: session.conf.get(key) for key in WORKER_SETTINGS} == WORKER_SETTINGS


def test_stalled_worker_fails_task_after_user_configured_idle_timeout(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.pyspark.udf.idleTimeoutSeconds", "1")
    stalled_col = apply_arrow_udf(
        session, lambda strings: time.sleep(30) or strings, "string", "text"
    )
    with pytest.raises(Exception, match="idle timeout"):
        session.sql("SELECT 'a' AS text").select(stalled_col).collect()
