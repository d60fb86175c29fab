"""Predefined jobs that run the corpus operators on ``documents``, ``labels`` and ``pages`` with production settings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from lauter.llm.columns import null_to_empty, word_count, split_words
from lauter.llm.mixing import MixResult, SourceMixer, assign_weights_round_robin
from lauter.llm.piecewise import with_fingerprint
from lauter.llm.quality import LikelihoodRatio, QualityFilter
from lauter.llm.sharding import with_shards
from lauter.llm.simhash import SimHashDedup
from lauter.llm.substrings import SubstringDedup
from lauter.llm.token_counts import TokenCounter
from lauter.llm.toxicity import ToxicityChain
from lauter.llm.unigram import UnigramTokenizer
from lauter.llm.urls import SiteRule, UrlFilter
from lauter.llm.vocabulary import read_pieces
from lauter.operators.skew import Lookup, lookup_join
from lauter.schema import literal_table
from lauter.sources.tables import load_table

SUBSTRING_DEDUPLICATOR = SubstringDedup(window=50)
SIMHASH_DEDUPLICATOR = SimHashDedup(shingle_words=4, max_distance=4)
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 24
SITE_RULES = (
    SiteRule("com", "/", allow=True),
    SiteRule("example.com", "/en/", allow=False),
    SiteRule("www.example.com", "/en/", allow=True),
    SiteRule("net", "/es/", allow=False),
    SiteRule("net", "/fr/", allow=False),
)


def mix_sources(docs: DataFrame) -> MixResult:
    """Sample a mix as large as ``docs``, with round-robin ``SOURCE_WEIGHTS`` and at most three passes per source."""
    return SourceMixer(
        assign_weights_round_robin(docs, SOURCE_WEIGHTS), budget=1.0, max_repeats=3
    )(docs)


def score_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` for spam, then toxicity, with a chain trained on the labelled documents. Reject on toxicity."""
    spark = docs.sparkSession
    labels_df = load_table(spark, data_dir, "labels").withColumn(
        "spam", col("quality") == 0
    )
    chain = ToxicityChain.fit(
        load_table(spark, data_dir, "documents"), labels_df, ["spam", "toxic"]
    )
    return chain(docs, reject=["toxic"])


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated_df = SUBSTRING_DEDUPLICATOR(load_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_removed", split_words("text").alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted mix, with its source's size and target."""
    mix = mix_sources(load_table(spark, data_dir, "documents"))
    rows = [
        ([source], size, mix.targets[source])
        for source, size in mix.source_sizes.items()
    ]
    sources_df = literal_table(
        spark, "sources array<string>, source_size long, target double", rows
    )
    doc_sizes_df = mix.docs.select(
        "doc_id", "source", "copies", word_count("text").alias("size")
    )
    return lookup_join(
        doc_sizes_df.withColumn("sources", array("source")),
        sources_df,
        ["sources"],
        "doc_id",
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the terms in its URL."""
    verdicts_df = UrlFilter(SITE_RULES)(load_table(spark, data_dir, "pages"))
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (edges: Hamming distance <= 4)."""
    components_df = SIMHASH_DEDUPLICATOR.components(
        load_table(spark, data_dir, "documents")
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is rejected as toxic."""
    scored_df = score_toxicity(load_table(spark, data_dir, "documents"), data_dir)
    return scored_df.select(
        "doc_id", col("rejected").alias("toxic"), "p_toxic", "p_spam"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a uniformly random position across 24 shards whose row counts differ by at most one."""
    text_bytes = null_to_empty("text").cast("binary")
    return with_shards(load_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, and whether they decode to the original text."""
    tokenizer = UnigramTokenizer(read_pieces())
    decoded_df = tokenizer.with_text(
        tokenizer.with_ids(load_table(spark, data_dir, "documents")), name="decoded"
    )
    round_trip = col("decoded").eqNullSafe(col("text")).alias("round_trip")
    return decoded_df.select(
        "doc_id", "token_ids", array_size("token_ids").alias("n_tokens"), round_trip
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and its subword tokens under greedy tokenization."""
    counts_df = TokenCounter.of_sentence_pieces(read_pieces())(
        load_table(spark, data_dir, "documents")
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base rules to each document and score its similarity to the documents labelled as high quality."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids_df = (
        load_table(spark, data_dir, "labels")
        .where(col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    trusted_lookup = Lookup.of(trusted_ids_df, ["doc_id"])
    flagged_df = replace(
        trusted_lookup, rows=trusted_lookup.rows.withColumn("is_good", lit(True))
    ).join(docs, "text", "left")
    model = LikelihoodRatio.fit_within(flagged_df, col("is_good"))
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return QualityFilter(model)(docs).select(
        "doc_id", *stat_columns, "base_failed", "kept", "score"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's piecewise fingerprint, to be stored and compared against later versions."""
    return with_fingerprint(load_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


JOBS = (
    substring_dedup,
    source_mix,
    url_filter,
    document_fingerprints,
    simhash_components,
    toxicity_scores,
    shuffled_shards,
    sentencepiece_round_trip,
    token_counts,
    quality_rules,
)
