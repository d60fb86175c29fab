"""Tests for substring deduplication against SQL and brute-force references."""

import random

import pytest
from pyspark.sql.functions import col, concat, lit

from lauter.llm import packing, queries, queries_sql
from lauter.llm.substrings import SubstringDedup, doubled_lengths
from lauter.operators import skew
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, generate_text, run_sql, words_of


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    docs = [(row[0], words_of(row[1])) for row in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    result = []
    for doc_id, words in docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        )
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        result.append(
            (
                doc_id,
                len(removed),
                [word for pos, word in enumerate(words) if pos not in removed],
            )
        )
    return result


def outcome(dedup: SubstringDedup, docs_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_removed, words_of(row.text))
        for row in dedup(docs_df).collect()
    ]


def test_substring_dedup_matches_sql(spark, sample_dir):
    actual = queries.substring_dedup(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(
        run_sql(sample_dir, queries_sql.SUBSTRING_DEDUP)
    )
    assert any(0 < row.n_removed < row.n_words for row in actual)


@pytest.mark.parametrize(
    "limit",
    [skew.BROADCAST_BYTES, -1],
    ids=["few spans", "too many spans to broadcast"],
)
def test_edge_cases_match_brute_force(awkward, monkeypatch, limit):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    assert to_multiset(outcome(SubstringDedup(), awkward)) == to_multiset(
        brute_force(EDGE_CASE_DOCS, 50)
    )


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(9, first_length=2),
        SubstringDedup(1),
        SubstringDedup(8, 4, bucket_bytes=100, fan_out=4),
    ],
    ids=["four levels", "single words", "two hops"],
)
def test_highly_repetitive_texts_match_brute_force(table, monkeypatch, dedup):
    monkeypatch.setattr(packing, "CHUNK_RECORDS", 20)
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 30))))
        for doc_id in rng.sample(range(-99, 99), 80)
    ]
    assert to_multiset(
        outcome(dedup, table("doc_id int, text string", rows))
    ) == to_multiset(brute_force(rows, dedup.window))


def test_keeps_first_occurrence_of_shared_passage_and_preserves_whitespace(spark):
    text = concat(
        lit("  a"),
        "id",
        lit(f"\n\n{generate_text(0, 50)} z"),
        "id",
        lit(f"\t{generate_text(1, 49)}\n"),
    )
    deduped_df = SubstringDedup()(
        spark.range(3000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    first, *rest = sorted(deduped_df.collect())
    assert first.n_removed == 0
    assert all(
        row.text == f"  a{row.doc_id}\n\nz{row.doc_id}\t{generate_text(1, 49)}\n"
        for row in rest
    )
    assert all(row.removed_spans == [(1, 51)] for row in rest)


def test_doubling_stops_early_without_duplicates(table):
    rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(5)]
    assert to_multiset(
        SubstringDedup()(table("doc_id int, text string", rows)).select(
            "doc_id", "text"
        )
    ) == to_multiset(rows)


def test_lengths_double_up_to_window_size():
    assert [doubled_lengths(*bounds) for bounds in [(16, 50), (25, 50), (16, 5)]] == [
        [16, 32, 50],
        [25, 50],
        [5],
    ]
