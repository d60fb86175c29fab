"""Tests for classifier chains, evaluated on held-out texts. The toxic examples are synthetic."""

import random
from statistics import mean

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from lauter.llm import queries
from lauter.llm.chains import TermOccurrences, predict_chain_probabilities, fit_chain
from lauter.llm.toxicity import ToxicityChain
from lauter.sources.tables import load_table
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, generate_text

LABELLED_SCHEMA = (
    "doc_id long, text string, insult boolean, threat boolean, toxic boolean"
)


def make_labelled_rows(count: int) -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(count):
        insult = rng.random() < 0.2
        threat = rng.random() < 0.2
        text = " ".join(
            [generate_text(doc_id, 40), *["you nitwit"] * insult, *["or else"] * threat]
        )
        rows.append((doc_id, text, insult, threat, insult or threat))
    return rows


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df = load_table(spark, data_dir, "documents")
    labels_df = load_table(spark, data_dir, "labels")
    is_held_out = pmod(F.hash("text"), lit(4)) == 0
    labels_df = labels_df.withColumn("spam", col("quality") == 0)
    chain = ToxicityChain.fit(docs_df.where(~is_held_out), labels_df, ["spam", "toxic"])
    rows = (
        chain(docs_df.where(is_held_out), reject=["toxic"])
        .join(labels_df, "doc_id")
        .select("toxic", "rejected")
        .collect()
    )
    assert mean(row.rejected for row in rows if row.toxic) >= 0.85
    assert mean(row.rejected for row in rows if not row.toxic) <= 0.02


def test_toxicity_scores_cover_every_document(spark, sample_dir, sample_texts):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert (
        0
        <= max(row.p_toxic for row in rows if not row.toxic)
        < min(row.p_toxic for row in rows if row.toxic)
        <= 1
    )


def test_detects_each_category_anywhere_in_text(table, awkward):
    rows = make_labelled_rows(600)
    rows_with_nulls = [
        (None, "x", True, True, True),
        (0, rows[0][1], None, None, None),
        (1000, None, False, None, False),
    ]
    train_df = table(LABELLED_SCHEMA, [*rows[:400], *rows[:5], *rows_with_nulls])
    chain = ToxicityChain.fit(
        train_df, train_df, ["insult", "threat", "toxic"], max_examples=350
    )
    long_toxic_row = (0, generate_text(0, 50_000) + " “YOU NITWIT”", True, False, True)
    for row in chain(
        table(LABELLED_SCHEMA, [*rows[400:], long_toxic_row]), reject=["toxic"]
    ).collect():
        assert (row.p_insult > 0.5, row.p_threat > 0.5, row.rejected) == (
            row.insult,
            row.threat,
            row.toxic,
        )
    assert min(chain.links[2].earlier_weights) > 0
    assert to_multiset(
        chain(awkward).where(~col("rejected")).select(awkward.columns)
    ) == to_multiset(EDGE_CASE_DOCS)


def test_sparsely_labelled_category_learns_from_earlier_category():
    doc_ids = np.arange(2000)
    occurrences = TermOccurrences(doc_ids, (doc_ids % 100).astype(np.int32), 2000)
    y_true = (doc_ids % 100 < 30).astype(float)
    labels = np.column_stack(
        [y_true, np.where((doc_ids >= 20) & (doc_ids < 50), y_true, np.nan)]
    )
    chained, standalone = (
        fit_chain(occurrences, targets, doc_ids % 3)[0]
        for targets in (labels, labels[:, 1:])
    )
    assert np.array_equal(
        predict_chain_probabilities(chained, occurrences)[:, 1] > 0.5, y_true
    )
    assert not np.any(predict_chain_probabilities(standalone, occurrences) > 0.5)


def test_out_of_fold_probabilities_have_no_label_leakage():
    doc_ids = np.arange(300)
    y_true = doc_ids < 50
    occurrences = TermOccurrences(doc_ids, y_true.astype(np.int32), 300)
    links, out_of_fold_probs = fit_chain(
        occurrences, y_true[:, None].astype(float), folds=doc_ids // 100
    )
    assert predict_chain_probabilities(links, occurrences)[y_true].min() > 0.9
    assert out_of_fold_probs[y_true].max() < 0.1
