"""Tests for piecewise fingerprints: parity with a byte-by-byte reference implementation and robustness to edits."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from lauter.llm import __main__ as command
from lauter.llm.piecewise import (
    BASE64_ALPHABET,
    fingerprint,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import generate_text


def reference_signature(data: bytes, block_size: int) -> str:
    pieces, window, last_trigger, last_offset, seen_transitions = (
        [bytearray()],
        0,
        None,
        0,
        set(),
    )
    for offset, byte in enumerate(data, 1):
        pieces[-1].append(byte)
        window = window >> 8 | byte << 48
        if (window + 1) * 0x9E3779B97F4A7C15 % 2**64 < 2**64 // block_size:
            transition = last_trigger, offset - last_offset, window
            if window != last_trigger and transition not in seen_transitions:
                pieces += [bytearray()] * (offset < len(data))
            seen_transitions.add(transition)
            last_trigger, last_offset = window, offset
    return "".join(
        BASE64_ALPHABET[xxhash.xxh32_intdigest(piece) % 64] for piece in pieces if piece
    )


@pytest.fixture
def alike(table):
    def compute_similarities(*pairs: tuple[str | None, str | None]) -> list[float]:
        fingerprints = [
            tuple(text if text is None else fingerprint(text.encode()) for text in pair)
            for pair in pairs
        ]
        scores = table("a string, b string", fingerprints).select(
            fingerprint_similarity("a", "b"), fingerprint_similarity(col("b"), col("a"))
        )
        assert all(score_ab == score_ba for score_ab, score_ba in scores.collect())
        return [row[0] for row in scores.collect()]

    return compute_similarities


def test_edge_case_rows_match_reference(awkward):
    for row in with_fingerprint(awkward).collect():
        data, (block_size, fine, coarse) = (
            row.text or ""
        ).encode(), row.fingerprint.split(":")
        assert (fine, coarse) == (
            reference_signature(data, int(block_size)),
            reference_signature(data, 2 * int(block_size)),
        )
        assert len(coarse) <= len(fine) <= 64


def test_similarity_decreases_with_fraction_changed(alike):
    text = generate_text(0, 3000)
    other_text = generate_text(1, 3000)
    midpoint = len(text) // 2
    shifted = "A new first line.\n" + text
    identical, small_edit, half_changed, unrelated = alike(
        *(
            (text, variant)
            for variant in (
                text,
                shifted,
                text[:midpoint] + other_text[midpoint:],
                other_text,
            )
        )
    )
    assert identical == 1 > small_edit > 0.9
    assert 0.7 > half_changed > 0.3
    assert unrelated == 0


def test_compares_adjacent_but_not_distant_block_sizes(alike):
    texts = {
        int(fingerprint(generate_text(0, size).encode()).split(":")[0]): generate_text(
            0, size
        )
        for size in range(500, 4000, 250)
    }
    adjacent, distant = alike((texts[64], texts[128]), (texts[64], texts[256]))
    assert adjacent > 0.3
    assert distant == 0


def test_long_repetitive_prefix_does_not_mask_differences(alike):
    prefix = "spam and eggs " * 2000
    assert alike(
        (prefix + generate_text(0, 3000), prefix + generate_text(1, 3000))
    ) == [0]


@pytest.mark.parametrize("phrase", ["Retionly ", "Der ", "Thsh ", "spam and eggs "])
def test_long_repetitive_text_stays_similar_after_one_word_edit(alike, phrase):
    # Synthetic low-quality text.
    prefix = phrase * 1000
    suffix = phrase * 1000 + generate_text(0, 20)
    edited, unrelated = alike(
        (prefix + suffix, prefix + "inserted " + suffix),
        (prefix + suffix, "other " * 2000 + generate_text(1, 20)),
    )
    assert 1 > edited > 0.7
    assert unrelated == 0


def test_uses_smallest_block_size_within_piece_limit():
    for seed in range(20):
        data = ("x" * 50_000 + generate_text(seed, 300)).encode()
        block_size = int(fingerprint(data).split(":")[0])
        assert len(reference_signature(data, block_size // 2)) > 64


@pytest.mark.parametrize("max_pieces", [1, 8, 64])
def test_texts_with_two_word_vocabulary_match_reference(max_pieces):
    for seed in range(100):
        data = " ".join(
            random.Random(seed).choices(["yes", "no"], k=20 * seed)
        ).encode()
        block_size, fine, coarse = fingerprint(data, max_pieces).split(":")
        assert (fine, coarse) == (
            reference_signature(data, int(block_size)),
            reference_signature(data, 2 * int(block_size)),
        )
        assert max(len(fine), len(coarse)) <= max_pieces


def test_similarity_of_empty_and_null_fingerprints(alike):
    assert alike(("", ""), ("", "a"), ("a", None), (None, None)) == [1, 0, None, None]


def test_cli_writes_all_fingerprints(
    spark, sample_dir, sample_texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(["document_fingerprints", sample_dir, str(tmp_path / "prints")])
    fingerprints = dict(spark.read.parquet(str(tmp_path / "prints")).collect())
    assert fingerprints == {
        doc_id: fingerprint(text.encode()) for doc_id, text in sample_texts.items()
    }
