"""Tests that every operator accepts empty input and passes through extra columns regardless of their names."""

import pytest
from pyspark.sql.functions import create_map, lit

from lauter.llm.mixing import SourceMixer
from lauter.llm.piecewise import with_fingerprint
from lauter.llm.quality import LikelihoodRatio, QualityFilter
from lauter.llm.sharding import with_shards
from lauter.llm.simhash import SimHashDedup
from lauter.llm.substrings import SubstringDedup
from lauter.llm.token_counts import TokenCounter
from lauter.llm.toxicity import ToxicityChain
from lauter.llm.unigram import UnigramTokenizer
from lauter.llm.urls import UrlFilter
from lauter.llm.vocabulary import Piece
from tests.helpers import to_multiset
from tests.llm.corpus import SCHEMA, documents, generate_text

BYTE_TOKENIZER = UnigramTokenizer(
    [Piece(f"<0x{byte:02X}>", kind="byte") for byte in range(256)]
)

# Each operator paired with one of its output columns, if it adds any.
OPERATORS = {
    "substrings": (SubstringDedup(), "n_removed"),
    "mixing": (lambda docs: SourceMixer({"a": 1})(docs).docs, "copies"),
    "urls": (lambda docs: UrlFilter()(docs, "text"), "verdict"),
    "piecewise": (with_fingerprint, "fingerprint"),
    "simhash": (SimHashDedup(), None),
    "toxicity": (
        lambda docs: ToxicityChain.fit(docs, docs.withColumn("bad", lit(0)), ["bad"])(
            docs
        ),
        "rejected",
    ),
    "sharding": (lambda docs: with_shards(docs, 2), "slot"),
    "unigram": (BYTE_TOKENIZER.with_ids, "token_ids"),
    "token_counts": (TokenCounter(["a"], []), "n_tokens"),
    "quality": (
        lambda docs: QualityFilter(LikelihoodRatio.fit(docs, docs))(docs),
        "kept",
    ),
}
INTERNAL_COLUMN_NAMES = """
    _owner _spans _result _RESULT_ _row _whole _rank _salt _pattern _stops id doc row variant spans size draw rank
    partition part place count key root first tokens pos col digest label0 a.b
""".split()


@pytest.mark.parametrize(("operator", "result"), OPERATORS.values(), ids=OPERATORS)
def test_empty_input_returns_empty_output(table, operator, result):
    assert operator(table(SCHEMA)).collect() == []


@pytest.mark.parametrize(("operator", "result"), OPERATORS.values(), ids=OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(table, operator, result):
    docs = table(
        SCHEMA,
        documents(
            (1, generate_text(1, 60), "a"),
            (2, generate_text(2, 30) + " " + generate_text(1, 55), "a"),
        ),
    )
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, result or "other"], create_map(lit("mine"), lit(1))
    )
    output_df = operator(docs.withColumns(extra_columns))
    rows = [row.asDict() for row in output_df.collect()]
    assert len(output_df.columns) == len(set(output_df.columns))
    assert to_multiset((row["doc_id"],) for row in rows) == to_multiset([(1,), (2,)])
    assert all(
        row[name] == {"mine": 1} for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    assert all(row.get(result) != {"mine": 1} for row in rows)


@pytest.mark.parametrize(("operator", "result"), OPERATORS.values(), ids=OPERATORS)
def test_invalid_utf8_is_treated_as_replacement_characters(table, operator, result):
    # Deliberately invalid UTF-8: Latin-1, unexpected continuation bytes, and a truncated multibyte character.
    texts = [
        b"caf\xe9 au lait " * 20,
        b"\x80\x80 http://casino.example/\xff",
        b"cut \xf0\x9f",
    ]

    def run_operator(encoded_texts: list[bytes]):
        docs = table("doc_id long, text binary", list(enumerate(encoded_texts)))
        return to_multiset(
            operator(docs.selectExpr("doc_id", "string(text)", "'a' AS source")).select(
                result or "doc_id"
            )
        )

    assert run_operator(texts) == run_operator(
        [text.decode(errors="replace").encode() for text in texts]
    )
