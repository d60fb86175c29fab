"""Tests for source mixing: target sizes, min-cost flow against brute force, and document sampling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, expr, lit, when

from lauter.llm import queries
from lauter.llm.mixing import SourceMixer, assign_weights_round_robin
from lauter.llm.quotas import COST_STEPS_PER_PASS, compute_capped_targets, min_cost_flow
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, words_of


def assert_meets_targets(rows) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(sum(row.size for row in rows))
    for source_rows in by_source.values():
        source_size = sum(row.size for row in source_rows)
        assert {(row.source_size, row.target) for row in source_rows} == {
            (source_size, source_rows[0].target)
        }
        assert source_rows[0].target <= 3 * source_size
        max_doc_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max_doc_size / 2 + 1
        )
        copies = {row.copies for row in source_rows if row.size}
        assert max(copies) <= min(3, min(copies) + 1)


def test_source_mix_meets_targets(spark, sample_dir, sample_texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, len(words_of(text))) for doc_id, text in sample_texts.items()
    )
    assert_meets_targets(rows)


def test_handles_edge_case_rows(spark, awkward, tmp_path):
    assert assign_weights_round_robin(awkward, [5, 2, 1]) == {
        "a": 5,
        "b": 2,
        "c": 1,
        "é": 5,
        None: 2,
    }
    awkward.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (row[0], len(words_of(row[1]))) for row in EDGE_CASE_DOCS
    )
    assert all(row.copies == 0 for row in rows if not row.size)
    assert_meets_targets(rows)


def test_excess_over_cap_is_fully_redistributed():
    sizes = {"a": 10, "b": 100, "c": 890, None: 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    subsets = [subset for count in (1, 2, 3) for subset in combinations("abc", count)]
    sizes = {pattern: rng.randint(1, 3) for pattern in rng.sample(subsets, 4)}
    quotas = {source: rng.randint(0, 6) for source in "abc"}

    def is_feasible(allocation: tuple) -> bool:
        choices = (
            choice
            for count in range(1, 5)
            for choice in combinations(zip(sizes, allocation), count)
        )
        return all(
            sum(n for _, n in choice)
            <= sum(quotas[source] for source in {s for p, _ in choice for s in p})
            for choice in choices
        )

    def score_allocation(allocation: tuple) -> tuple[int, int]:
        unit_costs = (
            -(-unit * COST_STEPS_PER_PASS // s)
            for s, n in zip(sizes.values(), allocation)
            for unit in range(n + 1)
        )
        return sum(allocation), -sum(unit_costs)

    flow = min_cost_flow(sizes, quotas, max_repeats=2)
    assert all(amount >= 0 for amounts in flow.values() for amount in amounts.values())
    assert all(
        sum(amounts.get(source, 0) for amounts in flow.values()) <= quotas[source]
        for source in quotas
    )
    best_score = max(
        map(
            score_allocation,
            filter(
                is_feasible, product(*(range(2 * size + 1) for size in sizes.values()))
            ),
        )
    )
    assert (
        score_allocation(tuple(sum(flow[pattern].values()) for pattern in sizes))
        == best_score
    )


def test_multi_source_assignment_minimizes_repeats_regardless_of_partitioning(spark):
    sources = expr(
        "if(id < 100, array('rare'), if(id < 500, array('web', 'rare'), array('web')))"
    )
    docs = spark.range(1000).select(
        col("id").alias("doc_id"), lit("a b").alias("text"), sources.alias("source")
    )
    equal_mix_df = SourceMixer({"rare": 1, "web": 1})(docs).repeated()
    assert to_multiset(equal_mix_df.select("doc_id", "drawn_for")) == to_multiset(
        (n, "rare" if n < 500 else "web") for n in range(1000)
    )

    runs = [(0, docs), (0, docs.repartition(5)), (1, docs)]
    mixes = [
        SourceMixer({"rare": 4, "web": 1}, seed=seed)(df).repeated().collect()
        for seed, df in runs
    ]
    assert Counter(row.drawn_for for row in mixes[0]) == {"rare": 800, "web": 200}
    assert to_multiset(mixes[0]) == to_multiset(mixes[1]) != to_multiset(mixes[2])


def test_meets_quotas_with_heavily_duplicated_document(spark):
    docs = spark.range(0, 30_000, numPartitions=3).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id"),
        lit("a b").alias("text"),
        expr("if(id % 3 > 0, array('web'), array('forms', 'mail'))").alias("source"),
        *(
            col("id").alias(name)
            for name in ("row", "lot", "number", "_number", "_block", "a.b")
        ),
    )
    mix_df = SourceMixer({"forms": 1, "mail": 4, "web": 5})(docs).docs
    rows = mix_df.collect()
    assert mix_df.columns == [*docs.columns, "drawn_for", "copies"]
    assert to_multiset(row[:-2] for row in rows) == to_multiset(docs)
    assert Counter(source for row in rows for source in row.drawn_for) == {
        "forms": 3000,
        "mail": 12_000,
        "web": 15_000,
    }
    assert {row.copies for row in rows if row.doc_id is None} == {1, 2}


def test_supports_custom_size_column_and_missing_sources(table):
    rows = [
        (1, "", ["a"], 10),
        (2, "", ["other"], 10),
        (3, "", None, 10),
        (4, "", [], 10),
        (5, "", ["a"], None),
    ]
    docs = table("doc_id int, text string, source array<string>, n int", rows)
    mix = SourceMixer({"a": 1, "absent": 1}, budget=2)(docs, size=col("n"))
    assert dict(mix.docs.select("doc_id", "copies").collect()) == {
        1: 2,
        2: 0,
        3: 0,
        4: 0,
        5: 0,
    }
