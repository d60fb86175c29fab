"""An exact edit-distance self-join that avoids comparing all pairs within a block.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one unchanged; see Li et al.,
"Pass-Join" (VLDB 2011). Only strings that share a segment therefore need comparing. However, a segment
such as " Brewing Co" can be shared by most of a block, producing an oversized bucket. Two similar
strings remain just as similar once their shared segment is removed, so oversized buckets are split
recursively until every bucket is small or the remaining strings are too short to split. A bucket
that is still oversized is dense with true matches, and is tiled to spread the work across tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from lauter.files import materialize, scratch_folder
from lauter.operators.skew import Lookup, salted_join
from lauter.session import get_shuffle_partitions

BUCKET_SIZE = 64


def find_similar_pairs(
    texts: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(node, link, distance)`` once for each pair of strings within ``max_edits`` in the same block.

    ``texts`` must have a unique ``node``, and a ``text`` that is distinct within its block.
    """
    with scratch_folder(texts.sparkSession) as scratch_dir:
        texts = materialize(_drop_singleton_blocks(texts, blocking_keys), scratch_dir)
        small, oversized = _build_buckets(
            texts, blocking_keys, max_edits, bucket_size, scratch_dir
        )
        candidates = _generate_candidate_pairs(small, max_edits)
        if oversized is not None:
            candidates = candidates.union(
                _generate_candidate_pairs(_split_into_tiles(oversized), max_edits)
            )
        return materialize(
            _verify_candidates(candidates.distinct(), texts, blocking_keys, max_edits)
        )


def build_similarity_edges(
    texts: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Build ``(node, link)`` edges with the same connected components as ``find_similar_pairs``.

    Each oversized bucket contributes a star instead of all its pairs.
    """
    with scratch_folder(texts.sparkSession) as scratch_dir:
        texts = materialize(_drop_singleton_blocks(texts, blocking_keys), scratch_dir)
        small, oversized = _build_buckets(
            texts, blocking_keys, max_edits, bucket_size, scratch_dir
        )
        edges = _verify_candidates(
            _generate_candidate_pairs(small, max_edits).distinct(),
            texts,
            blocking_keys,
            max_edits,
        ).drop("distance")
        return materialize(
            edges
            if oversized is None
            else edges.union(
                _build_star_edges(oversized, texts, blocking_keys, max_edits)
            )
        )


def _build_buckets(
    texts: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    bucket_size: int,
    scratch_dir: str,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the entries in small buckets and those in unsplittable oversized buckets (``None`` if there are none)."""
    # Each string acts as the shorter side of a pair (extra is null) or the side longer by 0..max_edits characters.
    length_diff = explode(lit([None, *range(max_edits + 1)])).alias("extra")
    entries = texts.select(
        "node",
        xxhash64(*blocking_keys).alias("bucket"),
        col("text").alias("rest"),
        length_diff,
    )
    small_dfs, unsplittable_dfs = [], []
    while True:
        segmented = _split_by_segment(entries, max_edits)
        oversized_lookup = Lookup.of(
            _find_oversized_buckets(segmented, bucket_size), ["bucket"], scratch_dir
        )
        if not oversized_lookup.n_bytes:
            break
        flagged = oversized_lookup.join(segmented, spread_by="node", how="left")
        small_dfs.append(
            flagged.where(col("has_pair").isNull()).select(segmented.columns)
        )
        # Deduplicate: repeated characters yield the same entry at several shifts, which would multiply with each split.
        pairable_entries = materialize(
            flagged.where("has_pair").distinct(), scratch_dir
        )
        unsplittable_dfs.append(pairable_entries.where(~col("can_cut")))
        entries = pairable_entries.where("can_cut")
    unsplittable = (
        reduce(DataFrame.unionByName, unsplittable_dfs) if unsplittable_dfs else None
    )
    return reduce(DataFrame.unionByName, small_dfs, segmented), (
        None if unsplittable is None or unsplittable.isEmpty() else unsplittable
    )


def _split_into_tiles(entries: DataFrame) -> DataFrame:
    """Split each bucket into ``tiles`` sub-buckets, hashing the shorter strings and replicating the longer ones."""
    hashed_tile = array(pmod(xxhash64("node"), "tiles"))
    all_tiles = sequence(lit(0), col("tiles") - 1)
    tiled = entries.withColumn(
        "tile", explode(when(isnull("extra"), hashed_tile).otherwise(all_tiles))
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly instead of leaving it to AQE.
    n_partitions = get_shuffle_partitions(entries.sparkSession)
    return tiled.withColumn("bucket", xxhash64("bucket", "tile")).repartition(
        n_partitions, "bucket"
    )


def _build_star_edges(
    oversized: DataFrame, texts: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Link each bucket's shorter strings, and longer ones matching any of them, to the minimum shorter-side node.

    The shorter strings differ in at most ``max_edits`` positions, so they match without needing comparison.
    """
    members = oversized.join(
        texts.select("node", struct(*blocking_keys).alias("block"), "text"), "node"
    )
    members = members.withColumn("star", struct("bucket", "block"))
    shorter = members.where(isnull("extra"))
    longer = members.where(isnotnull("extra")).join(
        shorter.select("star", "node"), ["star", "node"], "anti"
    )
    tiled_shorter = _split_into_tiles(shorter).select(
        col("bucket").alias("core_bucket"), col("text").alias("core_text")
    )
    is_match = (col("bucket") == col("core_bucket")) & (
        levenshtein("text", "core_text", max_edits) >= 0
    )
    star_nodes = shorter.select("star", "node").union(
        _split_into_tiles(longer)
        .join(tiled_shorter.hint("merge"), is_match, "semi")
        .select("star", "node")
    )
    hubs = shorter.groupBy("star").agg(F.min("node").alias("link"))
    return (
        salted_join(star_nodes, hubs, ["star"], spread_by="node")
        .select("node", "link")
        .distinct()
    )


def _drop_singleton_blocks(texts: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Drop single-row blocks, which account for most rows, before segmentation multiplies the row count."""
    block_sizes = texts.groupBy(*blocking_keys).agg(
        F.min("node").alias("node"), count("*").alias("n_texts")
    )
    return texts.select("node", *blocking_keys, "text").join(
        block_sizes.where(col("n_texts") == 1), "node", "anti"
    )


def _split_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one bucket per segment, removing that segment from its ``rest``.

    Segment boundaries are based on the shorter string. In the longer one, segment i is probed at every
    shift possible with at most i edits before it and at most k - i edits after it.
    """
    length_diff = zeroifnull("extra")
    segment = col("segment")
    shift = col("shift")
    remainder = col("rest")
    min_shift = greatest(-segment, length_diff - (max_edits - segment))
    max_shift = least(segment, length_diff + (max_edits - segment))
    shifts = when(col("extra").isNull(), lit([0])).otherwise(
        sequence(min_shift, max_shift)
    )
    start, end = (
        floor(col("length") * index / (max_edits + 1)) + shift
        for index in (segment, segment + 1)
    )
    return (
        entries.withColumn("length", length(remainder) - length_diff)
        .where(col("length") >= 0)
        .withColumn("segment", explode(lit(list(range(max_edits + 1)))))
        .withColumn("shift", explode(shifts))
        .where((start >= 0) & (end <= col("length") + length_diff))
        .select(
            "node",
            "extra",
            xxhash64(
                "bucket", "length", segment, substr(remainder, start + 1, end - start)
            ).alias("bucket"),
            concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
            ((col("length") - (end - start)) > max_edits).alias("can_cut"),
        )
    )


def _find_oversized_buckets(entries: DataFrame, bucket_size: int) -> DataFrame:
    """Return buckets larger than ``bucket_size``, their number of ``tiles``, and whether they can yield a new pair.

    A pair requires both a shorter and a longer string. Different splits often produce buckets with identical
    entries, so ``has_pair`` can be true only for the first of them.
    """
    checksum = F.sum(
        xxhash64("node", isnull("extra"), "extra", "rest").cast("decimal(20,0)")
    ).alias("content")
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("n_entries"), count("extra").alias("n_longer"), checksum
    )
    is_first = (
        row_number().over(Window.partitionBy("n_entries", "content").orderBy("bucket"))
        == 1
    )
    has_pair = is_first & col("n_longer").between(1, col("n_entries") - 1)
    n_tiles = ceil((col("n_entries") - col("n_longer")) / bucket_size).alias("tiles")
    return bucket_stats.where(col("n_entries") > bucket_size).select(
        "bucket", has_pair.alias("has_pair"), n_tiles
    )


def _generate_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the pairs whose ``rest`` values are within ``max_edits``, once per shared bucket."""
    projected = entries.select("bucket", "node", "rest")
    shorter = projected.where(col("extra").isNull())
    longer = projected.where(col("extra").isNotNull()).toDF(
        "bucket", "link", "link_rest"
    )
    return (
        # Force a sort-merge join: Spark estimates both sides at their pre-explode size and might broadcast one.
        shorter.join(longer.hint("merge"), "bucket")
        .where(
            (col("node") != col("link"))
            & (levenshtein("rest", "link_rest", max_edits) >= 0)
        )
        .select(
            greatest("node", "link").alias("node"), least("node", "link").alias("link")
        )
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Filter candidates by full edit distance, rechecking the blocking keys because bucket hashes can collide."""
    node_texts = texts.select("node", struct(*blocking_keys), "text")
    return (
        candidates.join(node_texts.toDF("node", "block", "text"), "node")
        .join(node_texts.toDF("link", "link_block", "link_text"), "link")
        .where(col("block") == col("link_block"))
        .select(
            "node",
            "link",
            levenshtein("text", "link_text", max_edits).alias("distance"),
        )
        .where(col("distance") >= 0)
    )
