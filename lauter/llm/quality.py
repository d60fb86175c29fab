"""Quality filters implemented with built-in DataFrame functions only.

Documents that are too short or too repetitive are rejected outright. The rest are scored by the likelihood ratio of
their hashed unigrams and bigrams in trusted text versus the raw corpus (Xie et al., NeurIPS 2023).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lauter.llm.columns import (
    WORD_PATTERN,
    constant_array,
    let,
    null_to_empty,
    expand_struct,
    split_words,
)

# A run of letters and digits, or a run of other non-whitespace characters.
TOKEN_PATTERN = r"\p{LD}+|[^\p{LD}\s]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NUM_BUCKETS = 1 << 14


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratio of each hash bucket in trusted text versus the raw corpus."""

    log_ratios: Sequence[float]

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        trusted_df: DataFrame,
        text_column: str = "text",
        buckets: int = NUM_BUCKETS,
    ) -> "LikelihoodRatio":
        """Fit on every n-gram of both corpora, collecting only two counts per bucket to the driver.

        The trusted counts are smoothed towards the raw ones, so without trusted text all log ratios are 0.
        """
        combined_df = raw_df.select(text_column, lit(False)).union(
            trusted_df.select(text_column, lit(True))
        )
        return cls._of_counts(
            *_count_ngrams_by_bucket(combined_df.toDF("text", "marked"), buckets)
        )

    @classmethod
    def fit_within(
        cls,
        raw_df: DataFrame,
        is_trusted: Column,
        text_column: str = "text",
        buckets: int = NUM_BUCKETS,
    ) -> "LikelihoodRatio":
        """Fit the same model as ``fit(raw_df, raw_df.where(is_trusted))``, tokenizing each text only once."""
        flagged_df = raw_df.select(text_column, is_trusted.eqNullSafe(True))
        untrusted_counts, trusted_counts = _count_ngrams_by_bucket(
            flagged_df.toDF("text", "marked"), buckets
        )
        return cls._of_counts(
            list(map(add, untrusted_counts, trusted_counts)), trusted_counts
        )

    @classmethod
    def _of_counts(
        cls, raw_counts: Sequence[int], trusted_counts: Sequence[int]
    ) -> "LikelihoodRatio":
        buckets = len(raw_counts)
        raw_total = sum(raw_counts) + buckets
        trusted_total = sum(trusted_counts) + buckets
        raw_probs = ((count + 1) / raw_total for count in raw_counts)
        return cls(
            [
                log((count / raw_prob + buckets) / trusted_total)
                for count, raw_prob in zip(trusted_counts, raw_probs)
            ]
        )

    def score(self, text: Column | str) -> Column:
        """Return the mean log ratio over all n-grams in the text, or 0 if it has none."""

        def mean_log_ratio(log_ratios: Column, tokens: Column) -> Column:
            def score_token(token: Column, position: Column) -> Column:
                unigram, bigram = _hash_ngrams(
                    tokens, token, position, len(self.log_ratios)
                )
                return log_ratios[unigram] + log_ratios[bigram]

            total = aggregate(
                transform(tokens, score_token), lit(0.0), lambda acc, x: acc + x
            )
            return total / greatest(2 * size(tokens), lit(1))

        return let(
            constant_array(self.log_ratios, "double"),
            lambda log_ratios: let(
                _tokenize(text), partial(mean_log_ratio, log_ratios)
            ),
        )


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents that pass the base rules and score at least ``min_score`` nats per n-gram.

    Text similar to the trusted corpus scores slightly above 0, so the default leaves a margin for rare words. The
    base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in windows of
    ``repeat_window`` words that occur more than once in the text.
    """

    model: LikelihoodRatio
    min_score: float = -0.25
    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8

    def __call__(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the fields of ``text_statistics``, plus ``base_failed``, ``score`` and ``kept``.

        Null text is treated as empty and fails the length rule. Each result depends only on the row's full text, so
        duplicate rows get the same result and no shuffle is needed. Empty input yields no rows. A value equal to a
        threshold passes. Other columns pass through.
        """
        stats_df = expand_struct(docs, text_statistics(text_column, self.repeat_window))
        scored_df = stats_df.withColumn("score", self.model.score(text_column))
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        base_failed = (col("n_words") < self.min_words) | is_repetitive
        return scored_df.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (col("score") >= self.min_score),
            }
        )


def text_statistics(text: Column | str, repeat_window: int = 8) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A duplicate line is non-blank and equals an earlier line. Repeated words include the first occurrence.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), compute_stats)


def _count_repeated_words(words: Column, window_size: Column) -> Column:
    """Count the words covered by repeated windows, comparing windows by 64-bit hash.

    Most texts have no repeated windows and skip the scan that locates them.
    """

    def extend_windows(offset: int, windows: Column) -> Column:
        return transform(
            windows,
            lambda window, start: xxhash64(window, get(windows, start + offset)),
        )

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows, lambda window, i: window == get(sorted_windows, i - 1)
        )

    def count_covered_words(windows: Column, unique_windows: Column) -> Column:
        """``unique_windows`` is in document order, so a window is repeated unless it matches the next entry."""

        def update_state(state: Column, window: Column) -> Column:
            n_unique = state[0]
            n_uncovered = state[1]
            n_covered = state[2]
            after_unique = array(
                n_unique + 1, least(n_uncovered + 1, lit(window_size)), n_covered
            )
            after_repeat = array(n_unique, lit(1), n_covered + n_uncovered)
            return when(
                window == get(unique_windows, n_unique), after_unique
            ).otherwise(after_repeat)

        return aggregate(
            windows, lit([0, window_size, 0]).cast("array<int>"), update_state
        )[2]

    def count_from_windows(windows: Column) -> Column:
        unique_windows = array_except(
            windows, let(sort_array(windows), find_duplicates)
        )
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            let(unique_windows, partial(count_covered_words, windows))
        )

    windows, width = transform(words, lambda word: xxhash64(word)), 1
    while offset := min(width, window_size - width):
        windows, width = let(windows, partial(extend_windows, offset)), width + offset
    n_windows = size(words) - window_size + 1
    return when(
        n_windows > 1, let(F.slice(windows, 1, n_windows), count_from_windows)
    ).otherwise(0)


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(null_to_empty(text)), lit(TOKEN_PATTERN), 0)


def _hash_ngrams(
    tokens: Column, token: Column, position: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the hash buckets of the unigram and bigram ending at a token. The first bigram is padded with null."""
    return pmod(F.hash(token), buckets), pmod(
        F.hash(get(tokens, position - 1), lit(0), token), buckets
    )


def _count_ngrams_by_bucket(df: DataFrame, buckets: int) -> tuple[list[int], list[int]]:
    """Return n-gram counts per bucket, first for rows where ``marked`` is false, then for rows where it is true."""
    tokenized_df = df.select(
        _tokenize("text").alias("tokens"),
        (col("marked").cast("int") * buckets).alias("offset"),
    )
    # posexplode_outer stops the optimizer from tokenizing a second time just to filter out empty texts.
    tokens_df = tokenized_df.select("*", posexplode_outer("tokens"))
    ngram_buckets = array(*_hash_ngrams(col("tokens"), col("col"), col("pos"), buckets))
    ngrams_df = tokens_df.dropna(subset="pos").select(
        "offset", explode(ngram_buckets).alias("bucket")
    )
    counts_by_index = dict(
        ngrams_df.groupBy(col("offset") + col("bucket")).count().collect()
    )
    counts = [counts_by_index.get(i, 0) for i in range(2 * buckets)]
    return counts[:buckets], counts[buckets:]
