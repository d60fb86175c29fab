"""Per-stage and end-to-end tests for the corpus pipeline. The toxic examples are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from lauter.files import materialize
from lauter.llm.unigram import UnigramTokenizer
from lauter.sources.tables import load_table
from tests.llm.corpus import EDGE_CASE_DOCS, SCHEMA, documents, generate_text

PASSAGE = generate_text(999, 60)
CLEAN_DOCS = documents(
    *(
        (doc_id, generate_text(doc_id, 80), "abc"[doc_id % 3])
        for doc_id in range(100, 220)
    )
)
TOXIC_DOCS = documents(
    *(
        (doc_id, generate_text(doc_id, 80) + " nitwit", "a")
        for doc_id in range(300, 330)
    )
)
DUPLICATE_DOCS = documents(
    (400, generate_text(100, 80).replace(" ", "\n").replace("an", "AN"), "b"),
    (401, f"{generate_text(401, 200)} {PASSAGE}", "a"),
    (402, f"{PASSAGE}\n{generate_text(402, 200)}", "a"),
    (403, PASSAGE, "a"),
)


@pytest.fixture
def stored(table, tmp_path):
    def write_input_tables(rows: list[tuple], labels: list[tuple]) -> str:
        docs = table(SCHEMA, rows).selectExpr("*", "1 AS rejected", "2 AS copies")
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        table("doc_id long, quality int, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_input_tables


def test_each_stage_processes_previous_stage_output(spark, stored, pieces):
    labels = [
        *((row[0], 1, 0) for row in CLEAN_DOCS[:90]),
        *((row[0], 1, 1) for row in TOXIC_DOCS[:20]),
        (None, None, None),
    ]
    data_dir = stored(
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, *EDGE_CASE_DOCS], labels
    )
    docs = load_table(spark, data_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        outputs.append(docs.collect())
    non_toxic, doc_deduped, substring_deduped, mixed, tokenized = outputs

    assert Counter(non_toxic) == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *EDGE_CASE_DOCS]
    )
    assert set(doc_deduped) - set(EDGE_CASE_DOCS) == {*CLEAN_DOCS, *DUPLICATE_DOCS[1:]}
    assert len(doc_deduped) == len(set(doc_deduped))
    assert {row for row in substring_deduped if 100 <= (row.doc_id or 0) < 500} == {
        *CLEAN_DOCS,
        DUPLICATE_DOCS[1],
        *documents((402, generate_text(402, 200), "a")),
    }
    assert set(mixed) < set(substring_deduped)
    assert max(Counter(mixed).values()) == 3
    assert Counter(row[:5] for row in tokenized) == Counter(mixed)
    decoded = UnigramTokenizer(pieces).decode(
        pa.array([row.token_ids for row in tokenized])
    )
    assert decoded.to_pylist() == [row.text for row in tokenized]


def test_empty_input_returns_empty_output(spark, stored):
    result_df = corpus_pipeline.run(spark, stored([], []))
    assert result_df.collect() == []
    assert result_df.columns == [
        *corpus_pipeline.DOCUMENT_COLUMNS,
        "token_ids",
        "n_tokens",
    ]
