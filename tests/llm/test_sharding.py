"""Tests for sharding: exact shard sizes, contiguous slots and a uniform random permutation."""

import re
from collections import Counter
from math import comb
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, floor, lit, when

from lauter.llm import queries, sharding
from lauter.llm.sharding import sample_communication_matrix, with_shards, write_shards
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import EDGE_CASE_DOCS


def assert_balanced_shards(rows, num_shards: int) -> None:
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (n % num_shards, n // num_shards) for n in range(len(rows))
    )


def test_shuffled_shards_assigns_every_document_without_python_udfs(
    spark, sample_dir, sample_texts
):
    result_df = queries.shuffled_shards(spark, sample_dir)
    rows = result_df.collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(data) + 8, crc32(data), "rows")
        for doc_id, data in encoded_texts.items()
    )
    assert_balanced_shards(rows, 24)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
        get_physical_plan(result_df),
    )


def test_shuffled_shards_matches_sharding_full_documents(spark, awkward, tmp_path):
    awkward.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.shuffled_shards(spark, str(tmp_path)).drop("law", "grown_shard")
    sharded_rows = [
        (row, (row.text or "").encode())
        for row in with_shards(awkward, queries.NUM_SHARDS).collect()
    ]
    assert to_multiset(result_df) == to_multiset(
        (row.doc_id, len(data) + 8, crc32(data), row.shard, row.slot)
        for row, data in sharded_rows
    )


@pytest.mark.parametrize("shards", [1, 4, 100])
def test_handles_edge_case_rows(awkward, shards):
    rows = with_shards(awkward, shards).collect()
    assert to_multiset(row[:-2] for row in rows) == to_multiset(EDGE_CASE_DOCS)
    assert_balanced_shards(rows, shards)


def test_order_is_random_and_depends_only_on_seed(spark):
    docs = spark.range(20_000).withColumn("text", lit("the same text"))
    runs = [(docs, 0), (docs.repartition(3), 0), (docs, 1)]
    baseline, repartitioned, reseeded = (
        sorted(with_shards(df, 10, seed).collect()) for df, seed in runs
    )
    assert baseline == repartitioned != reseeded
    assert_balanced_shards(baseline, 10)
    for cell_key in (
        lambda row: (row.id // 2000, row.shard),
        lambda row: (row.id // 2000, row.slot // 200),
    ):
        chi_square = sum(
            (count - 200) ** 2 / 200
            for count in Counter(map(cell_key, baseline)).values()
        )
        assert 45 < chi_square < 130


def test_duplicates_are_assigned_independently_under_heavy_skew(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 500)
    monkeypatch.setattr(sharding, "MIN_BLOCKS", 30)
    docs = spark.range(15_000).select(
        when(col("id") < 10_000, floor(col("id") / 2)).alias("twin")
    )
    rows = with_shards(docs, 10).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(docs)
    assert_balanced_shards(rows, 10)
    key_shard_counts = Counter(row[:2] for row in rows)
    assert 420 < sum(count == 2 for count in key_shard_counts.values()) < 580
    assert all(420 < key_shard_counts[None, shard] < 580 for shard in range(10))


def test_communication_matrix_follows_hypergeometric_distribution():
    draws = Counter(
        sample_communication_matrix([2, 5, 3], [4, 6], seed)[1, 0]
        for seed in range(4000)
    )
    for count in range(5):
        assert draws[count] / 4000 == pytest.approx(
            comb(4, count) * comb(6, 5 - count) / comb(10, 5), abs=0.025
        )


def test_communication_matrix_preserves_marginals_at_a_trillion_rows():
    row_sums = [10**12 // 2, 0, 10**12 // 2 - 1, 1]
    column_sums = [10**11] * 10
    matrix = sample_communication_matrix(row_sums, column_sums, seed=-1)
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        row_sums,
        column_sums,
    )
    assert np.all(matrix >= 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(with_shards(spark.range(300), 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        assert pyarrow.parquet.read_table(files)["slot"].to_pylist() == list(range(100))
