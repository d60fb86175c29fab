"""Tests that operators with a shuffle return the same result despite repeated loss of shuffle files."""

import pytest

from lauter.llm import queries
from tests.helpers import to_multiset
from tests.test_lost_executors import get_failed_attempts, losing_shuffle_output


@pytest.mark.parametrize(
    "job",
    [
        queries.substring_dedup,
        queries.source_mix,
        queries.simhash_components,
        queries.shuffled_shards,
    ],
)
def test_lost_shuffle_output_is_recomputed(spark, sample_dir, job):
    expected = to_multiset(job(spark, sample_dir))
    failures_before = get_failed_attempts(spark)
    with losing_shuffle_output(spark):
        assert to_multiset(job(spark, sample_dir)) == expected
    assert get_failed_attempts(spark) - failures_before
