"""Tests for SimHash deduplication and its Golay keys against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import arrays_overlap, col, explode, lit, shiftleft

from lauter.llm import golay, queries
from lauter.llm.simhash import SimHashDedup, build_exact_match_masks
from tests.helpers import to_multiset, measured
from tests.llm.corpus import EDGE_CASE_DOCS


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(fingerprints, edges) -> dict[int, set[int]]:
    components = {value: {value} for value in fingerprints}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_groups(
    fingerprints, max_distance: int = 4
) -> dict[int, set[int]]:
    return groups(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def brute_force(rows) -> list[tuple]:
    fingerprints = [(row[0], simhash(row[1])) for row in rows]
    components = find_near_duplicate_groups([value for _, value in fingerprints])
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in fingerprints
                    if other_value in components[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_simhash_components_match_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in brute_force(sample_texts.items())
    ]
    assert to_multiset(queries.simhash_components(spark, sample_dir)) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(awkward):
    rows = SimHashDedup().components(awkward).collect()
    assert to_multiset(
        (doc_id, value % 2**64, min_doc_id) for doc_id, value, min_doc_id in rows
    ) == to_multiset(brute_force(EDGE_CASE_DOCS))


def test_keeps_one_row_per_duplicate_group(awkward):
    deduped_rows = SimHashDedup()(awkward).collect()
    assert set(deduped_rows) <= set(EDGE_CASE_DOCS)
    assert to_multiset(
        (row.doc_id, simhash(row.text)) for row in deduped_rows
    ) == to_multiset(
        {
            (doc_id, value)
            for doc_id, value, min_doc_id in brute_force(EDGE_CASE_DOCS)
            if doc_id == min_doc_id
        }
    )


@pytest.mark.parametrize(
    ("distance", "tile_size", "midpoints_per_tile"),
    [
        (4, 2048, 1),
        (4, 16, 1),
        (4, 1, 1),
        (2, 16, 1),
        (8, 64, 1),
        (4, 1, 2000),
        (3, 1, 1000),
        (1, 1, 2000),
    ],
)
def test_links_all_near_duplicates_in_dense_clusters_and_at_max_distance(
    table, monkeypatch, distance, tile_size, midpoints_per_tile
):
    monkeypatch.setattr("lauter.llm.simhash.MIDPOINTS_PER_TILE", midpoints_per_tile)
    monkeypatch.setattr("lauter.llm.simhash.HELD_EDGES", 100)
    rng = random.Random(distance)

    def flip_random_bits(value: int, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, distance + i % 2)
            for i, centre in enumerate(centres)
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(2, 6))
        for _ in range(min(300, 30 * tile_size))
    }
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges = (
        SimHashDedup(4, distance, tile_size)
        .links(table("fingerprint long", list(zip(signed_fingerprints))))
        .collect()
    )
    assert groups(
        fingerprints, ((src % 2**64, dst % 2**64) for src, dst in edges)
    ) == find_near_duplicate_groups(fingerprints, distance)


def test_shuffle_bytes_scale_linearly_with_dense_cluster_size(spark):
    def measure_shuffle_bytes(count: int) -> int:
        cluster_df = spark.range(count).select(shiftleft("id", 50).alias("fingerprint"))
        with measured(spark) as metrics:
            edges = (
                SimHashDedup(max_distance=2, tile_size=64).links(cluster_df).collect()
            )
        assert len({vertex for edge in edges for vertex in edge}) == count
        assert len(edges) < 10 * count
        return metrics["shuffle_bytes"]

    assert measure_shuffle_bytes(8192) < 5 * measure_shuffle_bytes(2048)


def test_golay_code_yields_one_or_six_keys():
    assert Counter(map(len, golay.corrections())) == {1: 1 + 23 + 253, 6: 1771}


def test_words_within_two_bits_share_a_key_for_every_syndrome(spark):
    errors = [1 << i | 1 << j for i in range(23) for j in range(i + 1)]
    word = col("id").cast("int").bitwiseXOR(0b10110011100000000000000)
    pairs = spark.range(2048).select(
        word.alias("word"), explode(lit(errors)).alias("error")
    )
    keys = golay.nearby_codewords(col("word")), golay.nearby_codewords(
        col("word").bitwiseXOR(col("error"))
    )
    assert pairs.where(~arrays_overlap(*keys)).isEmpty()


@pytest.mark.parametrize("reduction", [1, 5, 50, 10**9])
def test_at_least_one_mask_excludes_all_error_bits(reduction):
    masks = build_exact_match_masks(bits=14, errors=3, reduction=reduction)
    for error_bits in combinations(range(14), 3):
        assert any(not mask & sum(1 << bit for bit in error_bits) for mask in masks)
