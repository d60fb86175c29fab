"""Tests for quality rules: statistics and scores against a Python reference, and filtering against held-out labels."""

import random
import re
from collections import Counter
from math import log
from statistics import mean

import pytest
from pyspark.sql.functions import col

from lauter.llm import queries
from lauter.llm.quality import LikelihoodRatio, QualityFilter, text_statistics
from lauter.sources.tables import load_table
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import EDGE_CASE_DOCS, words_of


def reference_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols, failed = re.findall("[#*$%&|<>]", text or ""), len(
        words
    ) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_rules_match_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_texts
):
    result_df = queries.quality_rules(spark, sample_dir)
    rows = result_df.collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (doc_id, *reference_statistics(text)) for doc_id, text in sample_texts.items()
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_handles_edge_case_rows_with_and_without_filter(awkward):
    scored_df = QualityFilter(LikelihoodRatio.fit(awkward, awkward.limit(0)))(awkward)
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "score",
    )
    assert to_multiset(scored_df.select(*columns)) == to_multiset(
        (*reference_statistics(row[1]), 0) for row in EDGE_CASE_DOCS
    )
    assert scored_df.where("kept").count() == sum(
        not reference_statistics(row[1])[-1] for row in EDGE_CASE_DOCS
    )


def test_counts_overlapping_repeats_and_duplicate_lines(table):
    rng = random.Random(0)
    texts = [
        "".join(rng.choice(["a", "#é"]) + rng.choice(" \n\r") for _ in range(size))
        for size in range(80)
    ]
    stats_df = table("text string", list(zip(texts))).select(text_statistics("text"))
    assert [row[0] for row in stats_df.collect()] == [
        reference_statistics(text)[:5] for text in texts
    ]


def test_score_is_mean_log_ratio_of_two_multinomials(table):
    def count_ngrams(*texts: str) -> Counter:
        token_lists = [re.findall(r"\w+|[^\w\s]+", text.lower()) for text in texts]
        return Counter(
            ngram
            for tokens in token_lists
            for ngram in [*tokens, *zip([None, *tokens], tokens)]
        )

    texts = ["The cat sat.", "the cat, the dog", "BUY!! now!! buy!!"]
    buckets = 1 << 14
    raw_counts = count_ngrams(*texts)
    trusted_counts = count_ngrams(*texts[:2])
    docs = table("text string", list(zip(texts)))

    def compute_log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return log(
            (trusted_counts[ngram] + buckets * raw_prob)
            / (trusted_counts.total() + buckets)
            / raw_prob
        )

    model = LikelihoodRatio.fit(
        docs, docs.where(~col("text").contains("!")), buckets=buckets
    )
    scores = [row[0] for row in docs.select(model.score("text")).collect()]
    assert scores == pytest.approx(
        [mean(map(compute_log_ratio, count_ngrams(text).elements())) for text in texts]
    )


def test_fit_within_matches_fit_on_trusted_subset(awkward):
    is_trusted = col("source") == "a"
    model = LikelihoodRatio.fit_within(awkward, is_trusted)
    assert model == LikelihoodRatio.fit(awkward, awkward.where(is_trusted))
    assert min(model.log_ratios) < 0 < max(model.log_ratios)


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, sample_dir):
    docs = load_table(spark, sample_dir, "documents")
    labelled_df = docs.join(load_table(spark, sample_dir, "labels"), "doc_id")
    is_held_out = col("doc_id") % 2 == 0
    model = LikelihoodRatio.fit(
        docs, labelled_df.where(~is_held_out & (col("quality") == 1))
    )
    rows = [
        row
        for row in QualityFilter(model)(labelled_df.where(is_held_out)).collect()
        if not row.base_failed
    ]
    assert mean(row.kept for row in rows if row.quality) >= 0.98
    assert mean(row.kept for row in rows if not row.quality) <= 0.1
