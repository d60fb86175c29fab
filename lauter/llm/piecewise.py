"""Document fingerprints by context-triggered piecewise hashing (Kornblum, DFRWS 2006).

A rolling hash of the last seven bytes determines chunk boundaries, so an edit only affects nearby boundaries. Each
chunk adds one character to a signature. A fingerprint, ``block:signature:signature``, holds the signatures for
chunks of about ``block`` and ``2 * block`` bytes, so that texts of somewhat different lengths can be compared.
"""

import string
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    contains,
    exists,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    split,
    when,
)

from lauter.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    sliding_uint64,
    apply_arrow_udf,
    mix64,
)
from lauter.llm.columns import let

CONTEXT_BYTES = 7
MIN_BLOCK = 4
# The Base64 alphabet.
BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def with_fingerprint(
    docs: DataFrame,
    text_column: str = "text",
    name: str = "fingerprint",
    max_pieces: int = 64,
) -> DataFrame:
    """Add a fingerprint of each full text, using a block size that splits it into at most ``max_pieces`` chunks.

    The fingerprint depends only on the text, so duplicates get the same one. Null text is treated as empty and has
    the fingerprint ``4::``. Other columns pass through, empty input yields no rows, and no shuffle is needed.
    """
    if max_pieces < 1:
        raise ValueError("a signature needs at least one piece")
    fingerprints = apply_arrow_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, max_pieces),
        "string",
        text_column,
    )
    return docs.withColumn(name, fingerprints)


def fingerprint_similarity(
    left: Column | str, right: Column | str, min_common_length: int = 4
) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is one minus the edit distance, normalized by the longer length, of the best-matching signatures with
    equal block size. Signatures score 0 unless they share ``min_common_length`` consecutive chunks, since single
    chunks match by chance. Fingerprints whose block sizes differ by more than a factor of two also score 0.
    """

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        match_length = least(
            lit(min_common_length), length(left_sig), length(right_sig)
        )
        starts = sequence(lit(1), length(left_sig) - match_length + 1)
        has_common_substring = (match_length > 0) & exists(
            starts,
            lambda start: contains(right_sig, left_sig.substr(start, match_length)),
        )
        similarity = 1 - levenshtein(left_sig, right_sig) / greatest(
            length(left_sig), length(right_sig)
        )
        return when(has_common_substring, similarity).otherwise(0.0)

    def compare_fingerprints(parts: Column) -> Column:
        left_parts, right_parts = parts[0], parts[1]
        block_ratio = left_parts[0].cast("long") / right_parts[0].cast("long")
        return (
            when(left_parts == right_parts, 1.0)
            .when(
                block_ratio == 1,
                greatest(
                    compare_signatures(left_parts[1], right_parts[1]),
                    compare_signatures(left_parts[2], right_parts[2]),
                ),
            )
            .when(block_ratio == 2, compare_signatures(left_parts[1], right_parts[2]))
            .when(block_ratio == 0.5, compare_signatures(left_parts[2], right_parts[1]))
            .when(block_ratio.isNotNull(), 0.0)
        )

    return let(array(split(left, ":"), split(right, ":")), compare_fingerprints)


def fingerprint(data: bytes, max_pieces: int = 64) -> str:
    """Compute the fingerprint of one UTF-8 encoded text.

    Text length gives only an initial estimate of the block size: repetitive text has far fewer chunk boundaries.
    """
    windows = sliding_uint64(bytes(CONTEXT_BYTES) + data)[: max(len(data) - 1, 0)] >> 8
    get_boundaries = cache(
        partial(_find_chunk_boundaries, (windows + 1) * GOLDEN_RATIO_64)
    )
    block = MIN_BLOCK
    while 2 * block * max_pieces < len(data):
        block *= 2
    while max(len(get_boundaries(block)), len(get_boundaries(2 * block))) >= max_pieces:
        block *= 2
    while block > MIN_BLOCK and len(get_boundaries(block // 2)) < max_pieces:
        block //= 2
    return f"{block}:{_compute_signature(data, get_boundaries(block))}:{_compute_signature(data, get_boundaries(2 * block))}"


def _find_chunk_boundaries(rolling: np.ndarray, block: int) -> list[int]:
    """Return the boundary offsets triggered by about one in ``block`` windows, ignoring repeats of a phrase.

    A trigger is skipped if its hash equals the previous trigger's, or if that pair already occurred at the same
    distance. Otherwise a repeated phrase with two triggers would fill the signature and force a block size too
    large for the rest of the text.
    """
    triggers = np.flatnonzero(rolling < 2**64 // block)
    hashes = rolling[triggers]
    pair_hashes = mix64(hashes[:-1] + np.diff(triggers).astype(np.uint64)) ^ hashes[1:]
    first_indices = np.unique(pair_hashes, return_index=True)[1]
    is_boundary = np.zeros(len(triggers), bool)
    is_boundary[:1] = True
    is_boundary[first_indices + 1] = hashes[first_indices + 1] != hashes[first_indices]
    return (triggers[is_boundary] + 1).tolist()


def _compute_signature(data: bytes, boundaries: list[int]) -> str:
    chunk_bounds = pairwise([0, *boundaries, len(data)]) if data else ()
    return "".join(
        [
            BASE64_ALPHABET[xxhash.xxh32_intdigest(data[start:end]) % 64]
            for start, end in chunk_bounds
        ]
    )


def _compute_fingerprints(max_pieces: int, strings: pa.Array) -> pa.Array:
    texts = Texts.of(strings)
    bounds = pairwise(texts.offsets.tolist())
    return pa.array(
        [fingerprint(texts.data[start:end], max_pieces) for start, end in bounds],
        pa.string(),
    )
