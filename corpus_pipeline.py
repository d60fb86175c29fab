"""Pipeline that converts raw documents into a tokenized training mix.

Toxicity filtering runs first so that deduplication never retains a toxic copy. Near-duplicate removal runs before
substring deduplication, leaving far fewer windows to compare. Source mixing then uses the actual remaining size.

Every stage accepts nulls in any column and texts of any length, drops columns other than ``DOCUMENT_COLUMNS``, and
returns empty output for empty input. The near-duplicate stage collapses duplicate rows to one; the other stages
treat all copies identically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when

from lauter.files import materialize
from lauter.llm.queries import (
    SIMHASH_DEDUPLICATOR,
    SUBSTRING_DEDUPLICATOR,
    score_toxicity,
    mix_sources,
)
from lauter.llm.unigram import UnigramTokenizer
from lauter.llm.vocabulary import read_pieces
from lauter.sources.tables import load_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier chain trained on ``sf_dir`` labels. Null and empty texts are kept."""
    return (
        score_toxicity(docs, sf_dir).where(~col("rejected")).select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash connected component. Texts without words form one component."""
    return SIMHASH_DEDUPLICATOR(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings duplicated from an earlier document, and drop documents that become empty as a result."""
    deduped_df = SUBSTRING_DEDUPLICATOR(docs)
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.withColumn("n_chars", n_chars)
        .where(is_unchanged | (col("n_chars") > 0))
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting up to three rows per document and none for texts without words."""
    return mix_sources(docs).repeated().select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``token_ids`` and ``n_tokens`` columns; both are null for a null text."""
    encoded_df = UnigramTokenizer(read_pieces()).with_ids(
        docs.select(*DOCUMENT_COLUMNS)
    )
    return encoded_df.withColumn("n_tokens", array_size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
