"""Tests for token counts against a reference WordPiece tokenizer."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from lauter.llm import queries
from lauter.llm.token_counts import TokenCounter
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, SYLLABLES, words_of


def reference_token_counts(vocabulary, texts) -> list[tuple[int, int, int]]:
    piece_ids = {
        piece: piece_id for piece_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    model = WordPiece(piece_ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    results = []
    for words in map(words_of, texts):
        tokens = [token.value for word in words for token in model.tokenize(word)]
        results.append((len(words), len(tokens), tokens.count("[UNK]")))
    return results


def test_token_counts_match_reference(spark, sample_dir, sample_texts, pieces):
    spellings = [piece.spelling for piece in pieces if piece.kind == "text"]
    vocabulary = {s[1:] if s[0] == "▁" else "##" + s for s in spellings} | {
        s for s in spellings if len(s) == 1
    }
    expected = reference_token_counts(vocabulary, sample_texts.values())
    actual_df = queries.token_counts(spark, sample_dir)
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *counts) for doc_id, counts in zip(sample_texts, expected)
    )


def test_edge_cases_match_reference(awkward):
    vocabulary = [
        *SYLLABLES[1:],
        *("##" + syllable for syllable in SYLLABLES),
        "x" * 4000,
        "##" + "x" * 250,
        "one",
    ]
    counts_df = TokenCounter.of_word_pieces(vocabulary)(awkward).select(
        "n_words", "n_tokens", "n_unknown"
    )
    assert to_multiset(counts_df) == to_multiset(
        reference_token_counts(vocabulary, (row[1] for row in EDGE_CASE_DOCS))
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.sets(
        st.tuples(
            st.sampled_from(["", "##"]), st.text("aéè", min_size=1, max_size=5)
        ).map("".join),
        max_size=30,
    ),
    st.lists(st.text("aéè ", max_size=25), max_size=5),
    st.sampled_from([1, 60]),
)
def test_counts_match_reference_for_any_vocabulary(vocabulary, texts, repeats):
    vocabulary, texts = sorted(vocabulary | {"a", "##a", "##é"}), [
        text * repeats for text in texts
    ]
    counts = TokenCounter.of_word_pieces(vocabulary).count(pa.array(texts, pa.string()))
    assert [
        tuple(row.values()) for row in counts.to_pylist()
    ] == reference_token_counts(vocabulary, texts)
