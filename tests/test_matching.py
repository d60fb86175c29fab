"""Tests for the similarity join and connected components against brute-force reference implementations."""

import random
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, when

from lauter.operators.components import connected_components
from lauter.operators.matching import find_fuzzy_matches
from lauter.operators.similarity import build_similarity_edges, find_similar_pairs
from tests.helpers import to_multiset


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (left_char != right_char),
                )
            )
    return row[-1]


def reference_components(edges: list[tuple]) -> dict[int, set[int]]:
    """Map each node to the set of nodes in its connected component, ignoring self-loops."""
    components = {}
    for src, dst, *_ in edges:
        if src != dst and dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return components


def generate_misspellings(rng: random.Random, text: str, count: int) -> set[str]:
    variants = [text]
    for _ in range(count):
        text = rng.choice(variants)
        pos = rng.randint(0, len(text))
        variants.append(
            text[:pos]
            + rng.choice(["", "a", "é", "🍺"])
            + text[pos + rng.randint(0, 1) :]
        )
    return set(variants)


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(2, 1000), (2, 12), (1, 6), (3, 200)]
)
def test_similarity_join_finds_all_pairs_within_max_edits(
    table, max_edits, bucket_size
):
    rng = random.Random(max_edits)
    dense_block = {
        "".join(letters)
        for length in range(6)
        for letters in product("ab", repeat=length)
    }
    blocks = [dense_block, generate_misspellings(rng, "oak ale co", 90), {"oak ale co"}]
    texts = list(
        enumerate(
            (block, text)
            for block, members in enumerate(blocks)
            for text in sorted(members)
        )
    )
    expected = [
        (node, link, distance)
        for (link, left), (node, right) in combinations(texts, 2)
        if left[0] == right[0]
        and (distance := edit_distance(left[1], right[1])) <= max_edits
    ]
    texts_df = table(
        "node bigint, block int, text string", [(node, *entry) for node, entry in texts]
    )
    assert to_multiset(
        find_similar_pairs(texts_df, ["block"], max_edits, bucket_size)
    ) == to_multiset(expected)
    assert reference_components(
        build_similarity_edges(texts_df, ["block"], max_edits, bucket_size).collect()
    ) == reference_components(expected)


def test_edge_count_is_linear_when_all_names_are_similar(table):
    letters = [chr(0x4E00 + offset) for offset in range(20)]
    names = [f"ale {first}{second}" for first, second in product(letters, repeat=2)]
    texts_df = table(
        "node bigint, block int, text string",
        [(node, 0, name) for node, name in enumerate(names)],
    )
    edges = build_similarity_edges(texts_df, ["block"], 2, bucket_size=16).collect()
    # Each name is in the star graph over all names, plus at most three over names sharing a trailing character with it.
    assert len(edges) <= 4 * len(names)
    assert reference_components(edges)[0] == set(range(len(names)))
    assert (
        find_similar_pairs(texts_df, ["block"], 2).count()
        == len(names) * (len(names) - 1) // 2
    )


def test_similarity_join_handles_large_block_with_common_suffix(spark):
    size = 20_000
    prefix = F.left(md5((col("id") % size).cast("string")), lit(16))
    name = concat(
        prefix, when(col("id") < size, " brewing co").otherwise(" brewin co.")
    )
    texts_df = spark.range(size + 50).select(
        col("id").alias("node"), lit(0).alias("block"), name.alias("text")
    )
    assert to_multiset(find_similar_pairs(texts_df, ["block"], 2)) == to_multiset(
        (size + node, node, 2) for node in range(50)
    )


def test_fuzzy_matching_excludes_pairs_with_same_id(spark):
    n_duplicates = 100_000
    listings_df = spark.range(n_duplicates + 1).select(
        col("id").alias("ingest_seq"),
        when(col("id") == 0, "other").otherwise("same").alias("id"),
        *(lit("x").alias(name) for name in ("name", "country", "postal_code")),
    )
    assert find_fuzzy_matches(listings_df).groupBy(
        "seq_a", "id_b", "distance"
    ).count().collect() == [(0, "same", 0, n_duplicates)]


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(0)
    path_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(999, node) for node in range(500, 999)]
    random_edges = [
        (rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(110)
    ]
    edges = [*path_edges, *star_edges, *random_edges, (5000, 5000)]

    expected = [
        (node, min(members))
        for node, members in reference_components(edges).items()
        if node != min(members)
    ]
    assert to_multiset(
        connected_components(table("node bigint, link bigint", edges))
    ) == to_multiset(expected)
