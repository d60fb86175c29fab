"""Group large numbers of small records by packing those with the same target bucket into one Spark row.

With one row per record, shuffle size and time would be several times that of the records themselves.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil, isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

BLOCKS = "bucket int, block binary"
CHUNK_RECORDS = 1 << 20


@dataclass(frozen=True)
class BucketPartitioner:
    """Routes each record of ``dtype`` to bucket ``address(record) % count``.

    With more than ``fan_out`` buckets, a map task would emit many undersized blocks. Records are then shuffled in
    two stages: first to an arbitrary bucket in the target range, then to their final bucket.
    """

    dtype: np.dtype
    address: Callable[[np.ndarray], np.ndarray]
    count: int
    partitions: int
    fan_out: int = 8192

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack the records into rows with the ``BLOCKS`` schema."""
        return self._pack(
            records, isqrt(self.count) if self.count > self.fan_out else 1
        )

    def apply(
        self,
        blocks_df: DataFrame,
        function: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``function`` once per non-empty bucket, passing its records in chunks of bounded size."""
        if self.count > self.fan_out:
            blocks_df = self._gather(
                blocks_df,
                lambda chunks: (self._pack(chunk, 1) for chunk in chunks),
                BLOCKS,
            )
        return self._gather(blocks_df, function, schema)

    def _pack(self, records: np.ndarray, range_size: int) -> pa.RecordBatch:
        partition_keys = self.address(records)
        range_ids = (partition_keys % self.count // range_size).astype(
            np.min_scalar_type(ceil(self.count / range_size))
        )
        order = np.argsort(range_ids, kind="stable")
        unique_range_ids, starts = np.unique(range_ids[order], return_index=True)
        record_bytes = (
            records.take(order).view(np.uint8).reshape(-1, self.dtype.itemsize)
        )
        # Transposing (byte shuffling) groups the records' bytes by offset, which improves compression.
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(record_bytes[start:end].T.tobytes())
            for start, end in pairwise([*starts, len(records)])
        ]
        buckets = (
            unique_range_ids.astype(np.int32) * range_size
            + int(partition_keys.sum()) % range_size
        )
        return pa.record_batch(
            {"bucket": buckets, "block": pa.array(blocks, pa.binary())}
        )

    def _unpack(self, blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.dtype.itemsize
        chunk = bytearray()
        for block in blocks:
            chunk += (
                np.frombuffer(decompress(block), np.uint8)
                .reshape(record_size, -1)
                .T.tobytes()
            )
            if len(chunk) >= CHUNK_RECORDS * record_size:
                yield np.frombuffer(chunk, self.dtype)
                chunk = bytearray()
        if chunk:
            yield np.frombuffer(chunk, self.dtype)

    def _gather(
        self,
        blocks_df: DataFrame,
        function: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        def apply_per_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["bucket"].to_pylist(), batch["block"].to_pylist())
            )
            for _, group in groupby(rows, itemgetter(0)):
                yield from function(self._unpack(block for _, block in group))

        partitioned_df = blocks_df.repartitionById(
            self.partitions, col("bucket") % self.partitions
        )
        # Sort by block as well, so that a retried task produces identical output.
        return partitioned_df.sortWithinPartitions("bucket", "block").mapInArrow(
            apply_per_bucket, schema
        )
