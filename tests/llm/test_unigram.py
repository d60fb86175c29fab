"""Tests for unigram tokenization: lossless round trips and optimal segmentation against a naive reference."""

import os
import random
import tracemalloc
from base64 import b64encode

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm import queries
from lauter.llm.unigram import FALLBACK_PENALTY, LONG_SEGMENT_BYTES, UnigramTokenizer
from lauter.llm.vocabulary import DEFAULT_MODEL, Piece
from tests.llm.corpus import EDGE_CASE_TEXTS

BYTE_PIECES = [Piece(f"<0x{code:02X}>", kind="byte") for code in range(256)]


def brute_force_token_ids(pieces: list[Piece], texts: list[str]) -> list[list[int]]:
    """Return the best-scoring token IDs for each text by trying every final piece of every prefix, longest first."""
    vocab = {
        p.spelling.replace("▁", " "): (p.log_score, [i])
        for i, p in enumerate(pieces)
        if p.kind == "text"
    }
    byte_ids = {p.spelling: i for i, p in enumerate(pieces)}
    fallback_score = min(p.log_score for p in pieces) - FALLBACK_PENALTY
    max_piece_len = max(map(len, vocab), default=1)
    results = []
    for text in (text and " " + text for text in texts):
        for character in set(text):
            vocab.setdefault(
                character,
                (
                    fallback_score,
                    [byte_ids[f"<0x{code:02X}>"] for code in character.encode()],
                ),
            )
        best = [(0.0, [])]
        for end in range(1, len(text) + 1):
            starts = (
                start
                for start in range(max(0, end - max_piece_len), end)
                if text[start:end] in vocab
            )
            start = max(
                starts,
                key=lambda start: round(best[start][0] + vocab[text[start:end]][0], 7),
            )
            score, ids = vocab[text[start:end]]
            best.append((best[start][0] + score, best[start][1] + ids))
        results.append(best[-1][1])
    return results


@pytest.fixture(scope="module")
def tokenizer(pieces) -> UnigramTokenizer:
    return UnigramTokenizer(pieces)


def test_query_output_round_trips_and_decodes_with_sentencepiece(
    spark, sample_dir, sample_texts
):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    rows = queries.sentencepiece_round_trip(spark, sample_dir).collect()
    assert {row.doc_id: reference.decode(row.token_ids) for row in rows} == sample_texts
    assert all(row.round_trip for row in rows)
    bpe_token_count = sum(map(len, reference.encode(list(sample_texts.values()))))
    assert sum(row.n_tokens for row in rows) == pytest.approx(bpe_token_count, rel=0.05)


def test_edge_cases_round_trip(tokenizer, awkward):
    rows = tokenizer.with_text(tokenizer.with_ids(awkward), name="decoded").collect()
    assert all(row.decoded == row.text for row in rows)
    assert {row.text: row.token_ids for row in rows if not row.text} == {
        None: None,
        "": [],
    }


def test_segmentation_is_optimal_for_pretrained_vocabulary(
    tokenizer, pieces, sample_texts
):
    texts = [*EDGE_CASE_TEXTS[1:6], *sorted(sample_texts.values(), key=len)[:200]]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == brute_force_token_ids(
        pieces, texts
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.integers(-6, -1), max_size=25
    ),
    st.lists(st.text("abé ▁🍺", max_size=20), max_size=5),
)
def test_segmentation_is_optimal_for_any_vocabulary_and_ties_prefer_longer_piece(
    scores, texts
):
    pieces = [
        *(Piece(spelling, score) for spelling, score in scores.items()),
        *BYTE_PIECES,
    ]
    tokenizer = UnigramTokenizer(pieces)
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == brute_force_token_ids(pieces, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_segmentation_is_optimal_for_long_segments_without_split_points():
    rng = random.Random(0)
    spellings = ["▁", "a", "b", "aa", "ab", "ba", "bb", "aab", "bab", "aaaa"]
    pieces = [
        *(Piece(spelling, rng.randint(-4, -1)) for spelling in spellings),
        *BYTE_PIECES,
    ]
    lengths = [
        *range(LONG_SEGMENT_BYTES - 2, LONG_SEGMENT_BYTES + 3),
        10 * LONG_SEGMENT_BYTES + 1,
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "ab")
        for length in lengths
    ]
    assert UnigramTokenizer(pieces).encode(
        pa.array(texts)
    ).to_pylist() == brute_force_token_ids(pieces, texts)


def test_peak_memory_is_bounded_for_long_text_without_spaces(tokenizer):
    text = b64encode(random.Random(0).randbytes(1_500_000)).decode()
    tracemalloc.start()
    try:
        ids = tokenizer.encode(pa.array([text]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 30 * len(text)
    assert tokenizer.decode(ids).to_pylist() == [text]


def test_decode_skips_control_tokens_and_replaces_invalid_ids(tokenizer, pieces):
    piece_ids = {piece.spelling: piece_id for piece_id, piece in enumerate(pieces)}
    # Synthetic IDs: control pieces, a lone UTF-8 lead byte, and out-of-vocabulary IDs.
    ids = [
        [piece_ids["<s>"], piece_ids["▁the"], piece_ids["</s>"]],
        [piece_ids["<0xC3>"]],
        [-5, None, 10**6, piece_ids["<unk>"]],
    ]
    assert tokenizer.decode(pa.array(ids)).to_pylist() == ["the", "�", "����"]


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="256 bytes"):
        UnigramTokenizer([Piece("a")])
