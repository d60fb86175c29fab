"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Fingerprints are split into 23-bit segments. If two fingerprints differ in at most 5 bits, one of their first two
segments differs in at most 2 (for 8 bits, one of three), so they share a Golay key for that segment. Candidates
that share a key are verified on the full fingerprint, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from lauter.files import materialize, scratch_folder
from lauter.llm import golay
from lauter.llm.arrays import (
    WHITE_SPACE,
    Texts,
    enumerate_groups,
    apply_arrow_udf,
    prefix_sums,
)
from lauter.llm.columns import constant_array, unique_column_name
from lauter.operators.clean import first_per_key
from lauter.operators.components import with_component
from lauter.operators.skew import Lookup, salted_join
from lauter.session import get_shuffle_partitions

SEED = 42
MAX_EXACT_BLOCKS = 4
# Per fingerprint, enumerating about this many midpoints costs as much as comparing one more tile for all its keys.
MIDPOINTS_PER_TILE = 32
HELD_EDGES = 1 << 21
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class SimHashDedup:
    """Clusters documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. A shingle is
    ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; a shorter text is a single shingle.
    Null texts and texts without words have fingerprint zero and are matched like any other.

    Identical fingerprints are deduplicated before matching. A hot key with more than ``tile_size`` distinct
    fingerprints is split into tiles, and each tile pair is compared independently. Keys with too many tiles fall
    back to grouping by Hamming midpoints, which bounds the cost per fingerprint regardless of skew.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 8:
            raise ValueError(
                "a shingle holds at least one word, and the distance lies between 0 and 8 bits"
            )

    def components(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its component.

        Duplicate rows and ids are preserved. Rows with null ids are matched as usual, but ``component_id`` is null
        only if every id in the component is null. Empty input returns an empty DataFrame.
        """
        members_df, canonical_df = self._group(docs, id_column, text_column)
        return salted_join(
            members_df, canonical_df.drop("row"), ["fingerprint"], spread_by="row"
        ).select(
            col("row.id").alias(id_column),
            "fingerprint",
            col("first.id").alias("component_id"),
        )

    def __call__(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep the row with the smallest id in each component (nulls last), breaking ties by text hash."""
        _, canonical_df = self._group(docs, id_column, text_column)
        key_column = unique_column_name(docs, "row")
        row_column = unique_column_name(docs, "whole")
        retained_df = canonical_df.where(col("row") == col("first")).select(
            col("first").alias(key_column)
        )
        # Match the join key types exactly so that the join reuses the deduplication shuffle.
        join_key = _row_key(id_column, text_column).cast(
            retained_df.schema[key_column].dataType
        )
        keyed_df = docs.select(
            join_key.alias(key_column), struct("*").alias(row_column)
        )
        return (
            first_per_key(keyed_df, [key_column], [key_column])
            .join(retained_df, key_column, "semi")
            .select(f"{row_column}.*")
        )

    def links(
        self, fingerprints_df: DataFrame, scratch_dir: str | None = None
    ) -> DataFrame:
        """Return ``(node, link)`` edges that span the connected components of the distinct ``fingerprint`` values."""
        count = fingerprints_df.count()
        segments = range(self.max_distance // (golay.MAX_BIT_ERRORS + 1) + 1)
        keyed_df = reduce(
            DataFrame.union,
            (
                self._segment_keys(fingerprints_df, segment, count)
                for segment in segments
            ),
        )

        tile_counts_df = keyed_df.groupBy("key").agg(
            ceil(F.count("*") / self.tile_size).alias("tiles")
        )
        hot_keys = Lookup.of(
            tile_counts_df.where(col("tiles") > 1), ["key"], scratch_dir
        )
        joined_df = hot_keys.join(keyed_df, "fingerprint", "left")
        radius = (self.max_distance + 1) // 2
        n_midpoints = sum(comb(64, n_flips) for n_flips in range(radius + 1))
        exceeds_tile_limit = (
            col("tiles") > n_midpoints // MIDPOINTS_PER_TILE
        ).eqNullSafe(True)
        cells_df = _group_by_tile_pairs(joined_df.where(~exceeds_tile_limit))
        if hot_keys.n_bytes and not hot_keys.rows.where(exceeds_tile_limit).isEmpty():
            cells_df = cells_df.union(
                _group_by_midpoints(joined_df.where(exceeds_tile_limit), radius)
            )
        verify = partial(_compute_spanning_edges, self.max_distance)
        return materialize(
            cells_df.where(size("members") > 1).mapInArrow(
                verify, "node long, link long"
            ),
            scratch_dir,
        )

    def _group(
        self, docs: DataFrame, id_column: str, text_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Fingerprint the documents and find each component's canonical row.

        The first DataFrame has ``(row, fingerprint)`` per document. The second maps each fingerprint to its
        smallest row key (``row``) and to the smallest row key in its component (``first``).
        """
        spark = docs.sparkSession
        fingerprint = apply_arrow_udf(
            spark, partial(fingerprints, self.shingle_words), "long", text_column
        )
        members_df = materialize(
            docs.select(_row_key(id_column, text_column), fingerprint).toDF(
                "row", "fingerprint"
            )
        )
        with scratch_folder(spark) as scratch_dir:
            distinct_df = materialize(
                members_df.groupBy("fingerprint").agg(F.min("row").alias("row")),
                scratch_dir,
            )
            roots_df = materialize(
                with_component(
                    distinct_df,
                    "fingerprint",
                    self.links(distinct_df, scratch_dir),
                    "root",
                ),
                scratch_dir,
            )
            canonical_df = roots_df.groupBy("root").agg(F.min("row").alias("first"))
            return members_df, materialize(
                salted_join(roots_df, canonical_df, ["root"], "fingerprint").drop(
                    "root"
                )
            )

    def _segment_keys(
        self, fingerprints_df: DataFrame, segment: int, n_fingerprints: int
    ) -> DataFrame:
        """Generate blocking keys for pairs whose first segment within the Golay error limit is ``segment``."""
        shifted = shiftrightunsigned("fingerprint", segment * golay.WORD_BITS)
        word = shifted.bitwiseAND((1 << golay.WORD_BITS) - 1).cast("int")
        masks = build_exact_match_masks(
            bits=max(0, 64 - (segment + 1) * golay.WORD_BITS),
            errors=self.max_distance - segment * (golay.MAX_BIT_ERRORS + 1),
            reduction=2 * n_fingerprints * golay.key_selectivity() / self.tile_size,
        )
        masked_bits = shiftrightunsigned(shifted, golay.WORD_BITS).bitwiseAND(
            col("mask")
        )
        return (
            fingerprints_df.select(
                "fingerprint", explode(golay.nearby_codewords(word)).alias("codeword")
            )
            .withColumn("mask", explode(constant_array(masks, "long")))
            .select(
                "fingerprint",
                xxhash64(lit(segment), "codeword", "mask", masked_bits).alias("key"),
            )
        )


def build_exact_match_masks(bits: int, errors: int, reduction: float) -> list[int]:
    """Build masks over the bits after a segment such that any ``errors`` bit flips leave at least one mask unaffected.

    The Golay code has only 4,096 keys, so for a large corpus they are extended with enough masked bits to shrink
    buckets by a factor of ``reduction``. Of ``errors + n`` blocks, at least ``n`` match exactly, and each
    combination of ``n`` blocks forms a mask.
    """
    masks = {0}
    for n_exact_blocks in range(1, MAX_EXACT_BLOCKS + 1):
        if 1 << min(mask.bit_count() for mask in masks) >= reduction:
            break
        n_blocks = errors + n_exact_blocks
        block_masks = [
            sum(1 << bit for bit in range(block, bits, n_blocks))
            for block in range(n_blocks)
        ]
        masks = set(map(sum, combinations(block_masks, n_exact_blocks)))
    return sorted(masks)


def fingerprints(shingle_words: int, strings: pa.Array) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    padded_texts = Texts.of(
        pc.binary_join_element_wise(pc.ascii_lower(strings).cast(pa.string()), "", " ")
    )
    words = padded_texts.runs()
    codes = np.frombuffer(padded_texts.data.translate(_WHITESPACE_TO_SPACE), np.uint8)
    keep_mask = codes != ord(" ")
    keep_mask[words.ends] = True
    normalized = codes[keep_mask].tobytes()
    byte_offsets = prefix_sums(words.ends - words.starts + 1)

    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    text_idx, shingle_idx = enumerate_groups(counts)
    word_idx = words.offsets[text_idx] + shingle_idx
    starts = byte_offsets[word_idx]
    ends = (
        byte_offsets[np.minimum(word_idx + shingle_words, words.offsets[text_idx + 1])]
        - 1
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            hash_fn(normalized[a:b], SEED)
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )

    histograms = (
        np.bincount(text_idx * 256 + byte, minlength=256 * len(counts))
        for byte in hashes[:, None].view("u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > counts[:, None], bitorder="little").view("<i8")
    )


def _row_key(id_column: str, text_column: str) -> Column:
    return struct(
        isnull(id_column).alias("lacks_id"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("digest"),
    )


def _group_by_tile_pairs(keyed_df: DataFrame) -> DataFrame:
    """Collect fingerprints into ``members`` per key, or per tile pair for keys that are split into ``tiles``."""
    tile = pmod(xxhash64("fingerprint"), "tiles")
    other_tile = col("other")
    tiled_df = keyed_df.withColumn(
        "other", explode_outer(array_remove(sequence(lit(0), col("tiles") - 1), tile))
    )
    grouped = tiled_df.groupBy(
        "key", least(tile, other_tile), greatest(tile, other_tile)
    )
    return grouped.agg(collect_list("fingerprint").alias("members")).select("members")


def _group_by_midpoints(keyed_df: DataFrame, radius: int) -> DataFrame:
    """Collect the fingerprints within Hamming distance ``radius`` of each midpoint into ``members``.

    Fingerprints up to ``2 * radius`` bits apart share a midpoint. The number of midpoints per fingerprint equals
    the maximum group size: 2,081 for a radius of 2.
    """
    bits = (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()
    masks = constant_array(
        [
            sum(subset)
            for count in range(radius + 1)
            for subset in combinations(bits, count)
        ],
        "long",
    )
    distinct_df = (
        keyed_df.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(keyed_df.sparkSession), "fingerprint")
    )
    grouped = distinct_df.withColumn("flip", explode(masks)).groupBy(
        col("fingerprint").bitwiseXOR(col("flip"))
    )
    return grouped.agg(collect_list("fingerprint").alias("members")).select("members")


def _compute_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting near duplicates, compacted across cells to one per fingerprint in each output batch."""
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, _find_edges_within_cells(batch["members"], max_distance)]
        )
        if edge_buffer.shape[1] > HELD_EDGES:
            edge_buffer = _to_star_edges(edge_buffer)
            if 2 * edge_buffer.shape[1] > HELD_EDGES:
                yield pa.record_batch(list(edge_buffer), ["node", "link"])
                edge_buffer = edge_buffer[:, :0]
    yield pa.record_batch(list(_to_star_edges(edge_buffer)), ["node", "link"])


def _find_edges_within_cells(cells: pa.ListArray, max_distance: int) -> np.ndarray:
    """Compare each cell's members pairwise and return one edge per matched fingerprint rather than per pair."""
    sizes = pc.list_value_length(cells).to_numpy()
    members = cells.take(np.argsort(-sizes)).flatten().to_numpy()
    unique_fingerprints, nodes = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    roots = np.arange(len(unique_fingerprints))
    pairs = np.empty((2, 0), np.int64)
    for offset in range(1, sizes.max(initial=0)):
        end = sizes[sizes > offset].sum()
        match_idx = np.flatnonzero(
            np.bitwise_count(bits[: end - offset] ^ bits[offset:end]) <= max_distance
        )
        pairs = np.hstack([pairs, [nodes[match_idx], nodes[match_idx + offset]]])
        if pairs.size > len(roots):
            roots = _union_sets(roots, pairs)
            pairs = pairs[:, :0]
    return _edges_to_roots(unique_fingerprints, _union_sets(roots, pairs))


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to a minimal edge set with the same connected components."""
    unique_fingerprints, pairs = np.unique(edges, return_inverse=True)
    return _edges_to_roots(
        unique_fingerprints,
        _union_sets(np.arange(len(unique_fingerprints)), pairs.reshape(edges.shape)),
    )


def _edges_to_roots(unique_fingerprints: np.ndarray, roots: np.ndarray) -> np.ndarray:
    non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
    return np.array(
        [unique_fingerprints[non_root_idx], unique_fingerprints[roots[non_root_idx]]]
    )


def _union_sets(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge each pair's sets using union-find. ``roots`` is fully path-compressed on both input and output."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
