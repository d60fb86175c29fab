"""Toxicity scoring with a chain of linear classifiers, each using its predecessors' probabilities as extra features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct, xxhash64

from lauter.files import materialize
from lauter.llm.arrays import WHITE_SPACE, Texts, apply_arrow_udf, prefix_sums
from lauter.llm.chains import (
    CategoryClassifier,
    TermOccurrences,
    best_threshold,
    predict_chain_probabilities,
    fit_chain,
)
from lauter.llm.columns import expand_struct
from lauter.operators.skew import lookup_join

STEM_BYTES = 5
# Tokens are runs of letters and digits (class 1), and runs of ASCII symbols (class 2).
TOKEN_BYTE_CLASSES = bytes(
    0 if code in WHITE_SPACE else 1 if code > 127 or chr(code).isalnum() else 2
    for code in range(256)
)
NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one model and decision threshold per category, in prediction order."""

    categories: Sequence[str]
    links: Sequence[CategoryClassifier]
    thresholds: Sequence[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = 10_000,
        n_folds: int = 3,
    ) -> "ToxicityChain":
        """Train on at most ``max_examples`` labelled texts, sampled by a hash of their id.

        ``labels`` has the id column and a 0/1 or boolean column per category. A null label excludes a text from that
        category only, and null ids are skipped. Identical texts are deduplicated to prevent leakage across folds,
        with conflicting labels resolved to 1. Thresholds are tuned on out-of-fold probabilities. A category without
        positive examples never flags a text.
        """
        label_columns = [f"label{i}" for i in range(len(categories))]
        raw_labels_df = labels.select(
            id_column, *(col(name).cast("int") for name in categories)
        ).toDF("id", *label_columns)
        label_aggs = [F.max(name).alias(name) for name in label_columns]
        labelled_df = (
            raw_labels_df.dropna(subset="id")
            .dropna("all", subset=label_columns)
            .groupBy("id")
            .agg(*label_aggs)
        )
        sample_df = labelled_df.orderBy(xxhash64("id"), "id").limit(max_examples)
        texts_df = lookup_join(
            docs.select(id_column, text_column).toDF("id", "text"),
            sample_df,
            ["id"],
            "text",
        )
        distinct_df = texts_df.groupBy(xxhash64("text").alias("digest")).agg(
            first("text").alias("text"), *label_aggs
        )
        terms = apply_arrow_udf(
            docs.sparkSession, _extract_term_lists, "array<int>", "text"
        ).alias("terms")
        examples_df = materialize(distinct_df.select("digest", terms, *label_columns))
        if examples_df.count() > max_examples:
            examples_df = examples_df.orderBy("digest").limit(max_examples)
        table = examples_df.toArrow().sort_by("digest")

        term_lists = table["terms"].combine_chunks()
        features = TermOccurrences(
            pc.list_parent_indices(term_lists).to_numpy(),
            term_lists.flatten().to_numpy(),
            len(term_lists),
        )
        y_true = np.column_stack(
            [table[name].cast(pa.float64()).to_numpy() for name in label_columns]
        )
        classifiers, out_of_fold_probs = fit_chain(
            features, y_true, table["digest"].to_numpy() % n_folds
        )
        return cls(
            tuple(categories),
            classifiers,
            list(map(best_threshold, out_of_fold_probs.T, y_true.T)),
        )

    def __call__(
        self,
        docs: DataFrame,
        text_column: str = "text",
        reject: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``p_<category>`` columns and ``rejected``, true if any category in ``reject`` exceeds its threshold.

        ``reject`` defaults to all categories. Features are the words and stems present anywhere in the text, without
        truncation; a null or empty text has no features and scores the base rate. Duplicate rows get identical
        scores, and empty input returns an empty DataFrame. Other columns are preserved, and no shuffle is needed.
        """
        probabilities = apply_arrow_udf(
            docs.sparkSession,
            partial(_predict_probabilities, self.links),
            "array<double>",
            text_column,
        )
        fields = [
            probabilities[i].alias(f"p_{name}")
            for i, name in enumerate(self.categories)
        ]
        reject_idx = map(
            self.categories.index, self.categories if reject is None else reject
        )
        is_rejected = reduce(
            or_, (probabilities[i] > self.thresholds[i] for i in reject_idx), lit(False)
        )
        return expand_struct(docs, struct(*fields, is_rejected.alias("rejected")))


def _predict_probabilities(
    links: Sequence[CategoryClassifier], strings: pa.Array
) -> pa.Array:
    vocabulary = pa.array(
        np.concatenate([classifier.terms for classifier in links]), pa.int32()
    )
    probabilities = predict_chain_probabilities(
        links, _extract_term_occurrences(strings, vocabulary)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(strings) + 1) * len(links), probabilities.ravel()
    )


def _extract_term_occurrences(
    strings: pa.Array, vocabulary: pa.Array | None = None
) -> TermOccurrences:
    """Extract distinct 32-bit hashes of each text's lowercased tokens and stems, limited to ``vocabulary`` if given."""
    texts = Texts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(strings), NON_ASCII_SYMBOL_PATTERN, " "
        )
    )
    tokens = texts.runs(TOKEN_BYTE_CLASSES)
    text_idx = np.repeat(np.arange(len(strings)), tokens.counts)
    long_token_idx = np.flatnonzero(tokens.ends - tokens.starts > STEM_BYTES)
    stem_hashes = texts.hashes(
        tokens.starts[long_token_idx], tokens.starts[long_token_idx] + STEM_BYTES
    )
    terms = np.concatenate(
        [texts.hashes(tokens.starts, tokens.ends), stem_hashes]
    ).astype(np.uint32)
    packed_pairs = np.concatenate([text_idx, text_idx[long_token_idx]]) << 32 | terms
    if vocabulary is not None:
        packed_pairs = packed_pairs[
            pc.is_in(terms.view(np.int32), vocabulary).to_numpy(zero_copy_only=False)
        ]
    packed_pairs.sort()
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return TermOccurrences(
        packed_pairs >> 32, packed_pairs.astype(np.int32), len(strings)
    )


def _extract_term_lists(strings: pa.Array) -> pa.Array:
    features = _extract_term_occurrences(strings)
    return pa.ListArray.from_arrays(
        prefix_sums(np.bincount(features.texts, minlength=len(strings))), features.terms
    )
