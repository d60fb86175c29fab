"""Remove substrings that already occur in an earlier document, using prefix doubling.

Every short window of words is hashed, and only hashes that occur in at least two documents are kept.
A window of twice the length can be a duplicate only if both its halves are, and their pair of hashes
identifies it (Karp, Miller and Rosenberg, STOC 1972). Each level is therefore built from the previous
level's duplicates, without rescanning the texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    flatten,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lauter.files import materialized_in_turn
from lauter.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    configure_workers,
    enumerate_groups,
    mix64,
    slices_by_size,
)
from lauter.llm.columns import WHITESPACE_PATTERN, WORD_PATTERN, let, unique_column_name
from lauter.llm.packing import BLOCKS, BucketPartitioner
from lauter.operators.skew import Lookup
from lauter.session import get_shuffle_partitions

# ``name`` is the window's hash, and ``variant`` distinguishes texts that share an id. ``half`` is the hash of
# the window's first half, which widens the key to 128 bits at the final level.
WINDOW_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("half", "u8"),
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("repeated", "?"),
    ]
)
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Doubling starts at ``first_length`` words and stops when no candidates remain or the length reaches
    ``window``, since longer duplicates are covered by duplicates of that length. Windows are partitioned into
    one bucket per ``bucket_bytes`` of text, and each task holds one bucket in memory at a time.
    """

    window: int = 50
    first_length: int = 16
    bucket_bytes: int = 6 << 20
    fan_out: int = 8192

    def __post_init__(self) -> None:
        if min(self.window, self.first_length) < 1:
            raise ValueError("a window holds at least one word")

    def __call__(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Remove duplicate spans and add ``removed_spans`` (half-open word index ranges) and ``n_removed``.

        Duplicates are detected on the original input, ignoring repeats within the same id. Words are removed
        with their trailing whitespace. Texts without duplicates, including null, empty and short ones, are
        returned unchanged. Rows with a null id are excluded from matching, and rows that share an id are each
        evaluated on their own text. All rows and other columns are preserved, and empty input returns an
        empty DataFrame.
        """
        doc_id = col(id_column).cast("long")
        text = col(text_column)
        n_bytes, n_rows, n_ids = docs.agg(
            F.sum(octet_length(text)), count("*"), count_distinct(doc_id)
        ).first()
        variant = xxhash64(text) if n_ids < n_rows else lit(0).cast("long")
        texts_df = docs.select(
            doc_id.alias("doc"), variant.alias("variant"), text.alias("text")
        ).dropna()
        if n_ids < n_rows:
            texts_df = texts_df.dropDuplicates(["doc", "variant"])

        key_column = unique_column_name(docs, "owner")
        spans_column = unique_column_name(docs, "spans")
        with materialized_in_turn(docs.sparkSession) as checkpoint:
            spans = self._repeated_spans(texts_df, n_bytes or 0, checkpoint).select(
                struct("doc", "variant"), "spans"
            )
            spans = Lookup.of(spans.toDF(key_column, spans_column), [key_column])
        keyed_df = docs.withColumn(
            key_column, struct(doc_id.alias("doc"), variant.alias("variant"))
        )
        removed = coalesce(spans_column, array().cast(SPANS_SCHEMA))
        output_columns = {
            text_column: when(isnull(spans_column), text).otherwise(
                _remove_spans(text, col(spans_column))
            ),
            "removed_spans": removed,
            "n_removed": aggregate(
                removed,
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        }
        return (
            spans.join(keyed_df, None, "left")
            .withColumns(output_columns)
            .drop(key_column, spans_column)
        )

    def _repeated_spans(
        self,
        texts_df: DataFrame,
        n_bytes: int,
        checkpoint: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return ``(doc, variant, spans)`` for each text that has spans to remove."""
        spark = texts_df.sparkSession
        configure_workers(spark)
        n_partitions = get_shuffle_partitions(spark)
        n_buckets = n_partitions * max(
            1, ceil(n_bytes / self.bucket_bytes / n_partitions)
        )
        partitioner = BucketPartitioner(
            WINDOW_DTYPE, _partition_key, n_buckets, n_partitions, self.fan_out
        )
        first_level, *later_levels = (
            _DoublingLevel(partitioner, n, n == self.window)
            for n in doubled_lengths(self.first_length, self.window)
        )

        # Sort so that a retried task produces the same batches.
        candidates_df = texts_df.sortWithinPartitions("doc", "variant").mapInArrow(
            first_level.from_texts, BLOCKS
        )
        duplicates_df = checkpoint(
            partitioner.apply(candidates_df, first_level.survivors, BLOCKS)
        )
        for previous, level in pairwise([first_level, *later_levels]):
            if duplicates_df.isEmpty():
                break
            candidates_df = checkpoint(
                partitioner.apply(
                    duplicates_df, partial(level.from_halves, previous.length), BLOCKS
                )
            )
            duplicates_df = checkpoint(
                partitioner.apply(candidates_df, level.survivors, BLOCKS)
            )
        schema = f"doc long, variant long, spans {SPANS_SCHEMA}"
        return partitioner.apply(
            duplicates_df, partial(_merge_into_spans, self.window), schema
        )


def doubled_lengths(first_length: int, max_length: int) -> list[int]:
    """Return lengths doubling from ``first_length`` up to ``max_length``. The last step's halves may overlap."""
    lengths = [min(first_length, max_length)]
    while lengths[-1] < max_length:
        lengths.append(min(2 * lengths[-1], max_length))
    return lengths


@dataclass(frozen=True)
class _DoublingLevel:
    """Executor-side operations for the windows of a single length."""

    buckets: BucketPartitioner
    length: int
    is_last: bool

    def from_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash and emit every window in the input texts."""
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in slices_by_size(full_batch["text"])
        ):
            texts = Texts.of(batch["text"])
            words = texts.runs()
            hashes = texts.hashes(words.starts, words.ends)
            for prev_length, next_length in pairwise(doubled_lengths(1, self.length)):
                hashes = _combine_hashes(
                    hashes[: prev_length - next_length],
                    hashes[next_length - prev_length :],
                )
            row_idx, start = enumerate_groups(
                np.maximum(words.counts - self.length + 1, 0)
            )
            windows = np.zeros(len(row_idx), WINDOW_DTYPE)
            windows["name"], windows["start"] = (
                hashes[words.offsets[row_idx] + start],
                start,
            )
            windows["doc"], windows["variant"] = (
                batch["doc"].to_numpy()[row_idx],
                batch["variant"].to_numpy()[row_idx],
            )
            yield self._send(windows)

    def from_halves(
        self, half_length: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Hash and emit the windows whose halves were both duplicates at the previous level."""
        halves, positions = _sort_distinct_windows(chunks)
        right_positions = positions + self.length - half_length
        right_idx = np.minimum(
            np.searchsorted(positions, right_positions), len(positions) - 1
        )
        left_idx = np.flatnonzero(positions[right_idx] == right_positions)
        windows = halves.take(left_idx)
        windows["half"] = windows["name"] if self.is_last else 0
        windows["name"], windows["repeated"] = (
            _combine_hashes(windows["name"], halves["name"][right_idx[left_idx]]),
            False,
        )
        yield self._send(windows)

    def survivors(self, chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Emit a bucket's duplicate windows, keyed by document. Only each hash's first document stays in memory."""
        originals = np.zeros(0, WINDOW_DTYPE)
        for chunk in chunks:
            is_duplicate = chunk["repeated"]
            originals, duplicates = self._settle(
                np.concatenate([originals, chunk.compress(~is_duplicate)])
            )
            yield self.buckets.pack(
                np.concatenate([chunk.compress(is_duplicate), duplicates])
            )

    def _send(self, windows: np.ndarray) -> pa.RecordBatch:
        """Pack windows after a map-side combine, so a very common passage reaches its bucket only once per batch."""
        return self.buckets.pack(np.concatenate(self._settle(windows)))

    def _settle(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows from each hash's lowest-id document, and the windows known to be duplicates.

        Before the final level, the original is also marked as a duplicate so that its copies can match it again.
        """
        if not len(windows):
            return windows, windows
        keys = [windows["half"], windows["name"]] if self.is_last else [windows["name"]]
        order = np.lexsort(keys) if self.is_last else np.argsort(windows["name"])
        group_starts = np.flatnonzero(
            np.append(True, np.any([np.diff(key[order]) != 0 for key in keys], axis=0))
        )
        group_sizes = np.diff(group_starts, append=len(order))
        doc_ids = windows["doc"][order]
        min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
        in_later_doc = np.empty(len(order), bool)
        in_multiple_docs = np.empty(len(order), bool)
        in_later_doc[order] = doc_ids > np.repeat(min_doc_ids, group_sizes)
        in_multiple_docs[order] = np.repeat(
            np.maximum.reduceat(doc_ids, group_starts) > min_doc_ids, group_sizes
        )
        duplicates = windows.compress(
            in_later_doc if self.is_last else in_multiple_docs
        )
        duplicates["repeated"], duplicates["half"] = True, 0
        if self.is_last:
            duplicates["name"] = 0
        return windows.compress(~in_later_doc), duplicates


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * GOLDEN_RATIO_64 + right)


def _owner(windows: np.ndarray) -> np.ndarray:
    return mix64(windows["doc"].astype(np.uint64)) ^ windows["variant"].astype(
        np.uint64
    )


def _partition_key(windows: np.ndarray) -> np.ndarray:
    """Partition candidate windows by hash and confirmed duplicates by document."""
    return np.where(windows["repeated"], _owner(windows), windows["name"])


def _sort_distinct_windows(
    chunks: Iterator[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's distinct windows sorted by text and start, along with their positions.

    Each position holds the text index in its upper 32 bits, which keeps windows from different texts far apart.
    """
    windows = np.concatenate(list(chunks))
    text_idx = (
        pa.array(_owner(windows))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    positions, unique_idx = np.unique(
        text_idx << 32 | windows["start"], return_index=True
    )
    return windows.take(unique_idx), positions


def _merge_into_spans(
    length: int, chunks: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    windows, positions = _sort_distinct_windows(chunks)
    gap_idx = np.flatnonzero(np.diff(positions) > length)
    first_idx = np.append(0, gap_idx + 1)
    last_idx = np.append(gap_idx, len(positions) - 1)
    starts = windows["start"][first_idx]
    ends = windows["start"][last_idx] + length
    bounds = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    list_offsets = np.flatnonzero(np.diff(positions[first_idx] >> 32, prepend=-1))
    spans = pa.ListArray.from_arrays(np.append(list_offsets, len(first_idx)), bounds)
    doc_idx = first_idx[list_offsets]
    yield pa.record_batch(
        {
            "doc": windows["doc"][doc_idx],
            "variant": windows["variant"][doc_idx],
            "spans": spans,
        }
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return array_join(
            flatten(zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a))),
            "",
        )

    return let(
        regexp_extract_all(
            text, lit(f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        ),
        join_remaining_words,
    )
