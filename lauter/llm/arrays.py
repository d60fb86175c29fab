"""Text batches stored as contiguous byte buffers for vectorized processing with NumPy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20
# Python processes a slice in about a second. A worker's socket can deadlock when both its send and receive buffers
# are full, so workers that are idle for a minute are killed and Spark retries the task.
WORKER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "60",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}

WHITE_SPACE = b" \t\n\v\f\r"
WORD_BYTE_TABLE = bytes(byte not in WHITE_SPACE for byte in range(256))

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans per text."""
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build a batch from an Arrow array, treating nulls as empty strings."""
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    @property
    def codes(self) -> np.ndarray:
        """A ``uint8`` view of the byte buffer."""
        return np.frombuffer(self.data, np.uint8)

    def slices(self, target_bytes: int) -> Iterator["Texts"]:
        """Yield sub-batches that exceed ``target_bytes`` by at most one text."""
        for chunk in _slice_by_offsets(self.offsets, target_bytes):
            bounds = self.offsets[chunk.start : chunk.stop + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def runs(self, class_table: bytes = WORD_BYTE_TABLE) -> Spans:
        """Return the maximal runs of bytes in the same class, excluding class 0. By default these are words."""
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        run_indices = np.flatnonzero(byte_classes[bounds[:-1]])
        starts = bounds[run_indices]
        return Spans(
            starts, bounds[run_indices + 1], np.searchsorted(starts, self.offsets)
        )

    def distinct(self, spans: Spans) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the spans, returning the distinct strings and each span's dictionary index."""
        bounds = np.append(np.column_stack([spans.starts, spans.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        encoded = spans_and_gaps.take(
            np.arange(0, len(spans_and_gaps), 2)
        ).dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Hashing of short ranges is vectorized in eight-byte blocks."""
        blocks = sliding_uint64(self.data)
        lengths = ends - starts
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_RATIO_64
            ^ blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining_bytes = lengths[pending] - offset
            next_blocks = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[starts[index] : ends[index]]
            )
        return hashes


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian ``uint64`` starting at each byte offset, zero-padded past the end."""
    return np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of an integer array, with a leading zero."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of contiguous groups, return each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - prefix_sums(counts)[group_ids]


def slices_by_size(strings: pa.Array) -> Iterator[slice]:
    """Split an array into slices that exceed ``SLICE_BYTES`` by at most one text."""
    return _slice_by_offsets(
        prefix_sums(pc.binary_length(strings).fill_null(0).to_numpy()), SLICE_BYTES
    )


def _slice_by_offsets(offsets: np.ndarray, target_bytes: int) -> Iterator[slice]:
    split_points = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(offsets) - 1])
    )


def configure_workers(spark: SparkSession) -> None:
    """Apply ``WORKER_SETTINGS`` to the session without overriding values the caller has already set."""
    for key, value in WORKER_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, slicing each batch to bound memory usage.

    Spark strings may contain arbitrary bytes but Arrow requires valid UTF-8, so invalid bytes become U+FFFD.
    """
    configure_workers(spark)

    @arrow_udf(result_type)
    def process_batch(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(strings[chunk]) for chunk in slices_by_size(strings)]
        )

    return process_batch(make_valid_utf8(text))
