"""Uniform random shuffle into exact-size shards (Gustedt, SPAA 2003), using only DataFrame functions on the rows.

First, the number of rows each partition sends to each shard is sampled from the distribution induced by a uniform
permutation. Each partition is then permuted, split by those counts and exchanged, and each shard is permuted again.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    first,
    get,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from lauter.functions.json import LOSSLESS_JSON_OPTIONS
from lauter.llm.columns import constant_array, unique_column_name, expand_struct
from lauter.session import get_shuffle_partitions

ROWS_PER_BLOCK = 200_000
MIN_BLOCKS = 1024
# The communication matrix is broadcast, so high shard counts use fewer, larger partitions to stay within this limit.
MAX_MATRIX_CELLS = 1 << 22


def with_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the contiguous row index within it. Shard sizes differ by at most one.

    Rows are partitioned by a full-row hash, so the result depends only on the data and the seed, not on input
    partitioning or task retries. Nulls and texts of any length are supported, and duplicate rows are assigned
    independently. With fewer rows than shards, the trailing shards are empty. Empty input returns an empty
    DataFrame. Other columns are preserved.
    """
    if not 0 < n_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_MATRIX_CELLS}")
    n_blocks = max(MIN_BLOCKS, docs.count() // ROWS_PER_BLOCK)
    rows, row_counts = _assign_partitions(
        docs, min(n_blocks, MAX_MATRIX_CELLS // n_shards)
    )
    size, remainder = divmod(sum(row_counts), n_shards)
    matrix = sample_communication_matrix(
        row_counts, [size + (shard < remainder) for shard in range(n_shards)], seed
    )
    ends = posexplode(
        constant_array(matrix.cumsum(axis=1).tolist(), "array<long>")
    ).alias("partition", "ends")
    bounds_df = docs.sparkSession.range(1, numPartitions=1).select(ends)

    def seeded_hash(salt: str) -> Column:
        return xxhash64(lit(seed), lit(salt), "partition", col("rank").cast("long"))

    def assign_parts(ranked_df: DataFrame) -> DataFrame:
        """Assign each row a shard and a random part within it, so that no task has to sort an entire shard."""
        part = pmod(seeded_hash("part"), lit(-(-n_blocks // n_shards)))
        return (
            _assign_shard_by_rank(ranked_df, n_shards)
            .withColumn("part", part)
            .drop("ends")
        )

    for sort_keys in (["digest"], [seeded_hash("partition"), "rank"]):
        rows = rows.withColumn(
            "rank",
            row_number().over(Window.partitionBy("partition").orderBy(*sort_keys)),
        )
    pos = row_number().over(
        Window.partitionBy("shard", "part").orderBy(
            seeded_hash("shard"), "partition", "rank"
        )
    )
    shuffled_df = assign_parts(rows.join(broadcast(bounds_df), "partition")).withColumn(
        "place", pos
    )

    # Derive the part sizes from the matrix to avoid another scan of the data.
    parts_df = (
        assign_parts(_replicate_rows(bounds_df, element_at("ends", -1), "rank"))
        .groupBy("shard", "part")
        .count()
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - col(
        "count"
    )
    result_column = unique_column_name(docs, "result")
    assignment = struct(
        "shard", (col("before") + col("place") - 1).alias("slot")
    ).alias(result_column)
    sharded_df = shuffled_df.join(
        parts_df.withColumn("before", offset), ["shard", "part"]
    ).select("row.*", assignment)
    return expand_struct(sharded_df, col(result_column)).drop(result_column)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with files in name order sorted by slot. ``path`` must not exist."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    partition_sizes: Sequence[int], shard_sizes: Sequence[int], seed: int
) -> np.ndarray:
    """Sample partition-to-shard row counts with one multivariate hypergeometric draw per partition."""
    rng = np.random.default_rng(seed % 2**64)
    remaining_capacity = np.array(shard_sizes, np.int64)
    matrix = np.zeros((len(partition_sizes), len(remaining_capacity)), np.int64)
    for shard_counts, partition_size in zip(matrix, partition_sizes):
        shard_counts += _sample_without_replacement(
            rng, remaining_capacity, partition_size
        )
        remaining_capacity -= shard_counts
    return matrix


def _sample_without_replacement(
    rng: np.random.Generator, population: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's population limit of one billion.

    Bernoulli sampling yields a uniform subset of roughly the requested size. An oversized sample is subsampled,
    and an undersized one is topped up from the remaining population.
    """
    selected = np.zeros_like(population)
    while n_samples:
        sample = rng.binomial(population, n_samples / population.sum())
        if sample.sum() > n_samples:
            population = sample
        else:
            selected = selected + sample
            population = population - sample
            n_samples = n_samples - sample.sum()
    return selected


def _assign_partitions(
    docs: DataFrame, n_partitions: int
) -> tuple[DataFrame, list[int]]:
    """Hash-partition the rows, returning a ``(row, digest, partition)`` DataFrame and per-partition row counts.

    Only duplicate rows can cause skew, so rows in skewed partitions are salted with a copy number and rehashed.
    """

    def hash_partition(rows: DataFrame, *hash_columns: Column | str) -> DataFrame:
        # Make the join key non-nullable; otherwise the join's null check would hash every row a second time.
        partition = coalesce(pmod("digest", lit(n_partitions)).cast("int"), lit(0))
        return rows.select("row", xxhash64(*hash_columns).alias("digest")).withColumn(
            "partition", partition
        )

    def count_by_partition(rows: DataFrame) -> list[int]:
        counts = dict(rows.groupBy("partition").count().collect())
        return [counts.get(partition, 0) for partition in range(n_partitions)]

    row_json = to_json("row", LOSSLESS_JSON_OPTIONS)
    rows = hash_partition(docs.select(struct("*").alias("row")), row_json)
    row_counts = count_by_partition(rows)
    skew_threshold = ROWS_PER_BLOCK + 2 * sum(row_counts) / n_partitions
    if skewed_partitions := [
        partition
        for partition, count in enumerate(row_counts)
        if count > skew_threshold
    ]:
        is_skewed = col("partition").isin(skewed_partitions)
        distinct_df = (
            rows.where(is_skewed)
            .groupBy(row_json)
            .agg(first("row").alias("row"), F.count("*").alias("n"))
        )
        rows = rows.where(~is_skewed).union(
            hash_partition(
                _replicate_rows(distinct_df, col("n"), "copy"), row_json, "copy"
            )
        )
        row_counts = count_by_partition(rows)
    return rows, row_counts


def _replicate_rows(rows: DataFrame, count: Column, name: str) -> DataFrame:
    """Replicate each row, numbering copies from 1 to ``count``. Blocks are repartitioned before being exploded."""
    block_starts = explode(sequence(lit(1), count, lit(ROWS_PER_BLOCK))).alias("first")
    blocks_df = (
        rows.where(count > 0)
        .select("*", block_starts)
        .repartition(get_shuffle_partitions(rows.sparkSession))
    )
    copy_numbers = sequence("first", least(col("first") + (ROWS_PER_BLOCK - 1), count))
    return blocks_df.select(*rows.columns, explode(copy_numbers).alias(name))


def _assign_shard_by_rank(ranked_df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` by binary searching the cumulative ``ends`` for the first value that is at least ``rank``."""
    ranked_df = ranked_df.withColumn("shard", lit(0))
    for bit in reversed(range(n_shards.bit_length())):
        exceeds_bound = get("ends", col("shard") + (2**bit - 1)) < col("rank")
        ranked_df = ranked_df.withColumn(
            "shard", col("shard") + when(exceeds_bound, 2**bit).otherwise(0)
        )
    return ranked_df
