"""A naive Bayes classifier that predicts a brewery's type from its name and other fields.

The type is free text, so label cardinality is unbounded. The model is therefore a table of counts, not a matrix.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    pmod,
    reverse,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lauter.files import materialize
from lauter.functions.text import folded, is_missing
from lauter.operators.clean import require
from lauter.operators.counts import count_by
from lauter.operators.skew import Lookup, lookup_join

SMOOTHING = 0.1
SPLIT_BUCKETS = 500

# Every listing has this term, so its counts equal the label frequencies.
_WILDCARD_TERM = " any"


def with_train_test_split(listings: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Add ``label`` and ``data_split``: train, test or unlabelled.

    Ids are hashed into buckets, so the split is deterministic and duplicates land in the same split. Buckets
    are added to the test set until it reaches ``test_fraction``, so the ratio holds even if ids are heavily skewed.
    """
    bucket = pmod(xxhash64("id"), lit(SPLIT_BUCKETS))
    listings = listings.withColumn("label", folded("brewery_type"))
    sizes = dict(require(listings, "label").groupBy(bucket).count().collect())
    target_size = remaining = test_fraction * sum(sizes.values())
    test_buckets = []
    for bucket_id in sorted(
        sizes, key=lambda bucket_id: (sizes[bucket_id] > target_size / 10, bucket_id)
    ):
        if sizes[bucket_id] < 2 * remaining:
            test_buckets.append(bucket_id)
            remaining -= sizes[bucket_id]
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(bucket.isin(test_buckets), "test")
        .otherwise("train")
    )
    return listings.withColumn("data_split", split)


def _terms() -> Column:
    """Return hashed features: the name's words, its last two words, the country and missing-contact flags."""
    words = F.split(coalesce(folded("name"), lit("")), r"\s+")
    extra_terms = array(
        lit(_WILDCARD_TERM),
        concat_ws(" ", lit("ends:"), F.slice(reverse(words), 1, 2)),
        concat_ws(" ", lit("country:"), "country"),
        concat_ws(
            " ",
            lit("missing:"),
            *(is_missing(name).cast("string") for name in ("phone", "website_url"))
        ),
    )
    return transform(
        array_distinct(concat(words, extra_terms)), lambda term: xxhash64(term)
    )


def _explode_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("term", explode("terms"))


def _argmax_label(score: Column | str) -> Column:
    """Return the label with the highest score, breaking ties deterministically."""
    return F.max(struct(score, "label"))["label"]


def _term_log_weight() -> Column:
    """Return the log weight of a term seen ``n`` times with a label. Decimals keep sums order-independent."""
    return log1p(col("n") / SMOOTHING).cast("decimal(12,6)")


def _score() -> Column:
    return col("prior") + col("evidence") - size("terms") * col("cost_per_term")


def _score_candidates(
    candidates: DataFrame, counts: Lookup, labels: Lookup
) -> DataFrame:
    """Compute ``score`` for each distinct pair of ``terms`` and ``label``."""
    pairs = materialize(candidates.select("terms", "label").distinct())
    term_counts = counts.join(_explode_terms(pairs), spread_by="terms")
    evidence = term_counts.groupBy("terms", "label").agg(
        F.sum(_term_log_weight()).alias("evidence")
    )
    return labels.join(evidence, spread_by="terms").withColumn("score", _score())


def _find_candidate_labels(
    thresholds: DataFrame, counts: Lookup, labels: Lookup
) -> DataFrame:
    """For each set of ``terms``, return every ``label`` whose score could reach the threshold in ``floor``.

    Within a label tier, terms are sorted by descending number of labels. A label's score is bounded above using the
    tier's highest prior, lowest cost and maximum term weights, summed up to the last term that co-occurs with the
    label. Labels therefore only need to be looked up for terms where this upper bound reaches the threshold.
    """
    tiered = labels.join(counts.rows, spread_by="term")
    tiers = labels.rows.groupBy("tier").agg(
        F.max("prior").alias("prior"), F.min("cost_per_term").alias("cost_per_term")
    )
    stats = tiered.groupBy("term", "tier").agg(
        F.max(_term_log_weight()).alias("peak"), count("*").alias("n_labels")
    )
    bounds = lookup_join(
        _explode_terms(thresholds),
        stats.join(broadcast(tiers), "tier"),
        ["term"],
        spread_by="terms",
    )
    window = Window.partitionBy("terms", "tier").orderBy(desc("n_labels"), "term")
    candidates = bounds.withColumn("evidence", F.sum("peak").over(window)).where(
        _score() >= col("floor")
    )
    return lookup_join(
        candidates,
        tiered.select("term", "tier", "label"),
        ["term", "tier"],
        spread_by="terms",
    )


@dataclass(frozen=True)
class TypeModel:
    """A naive Bayes model. ``counts`` holds the number of listings, ``n``, per observed ``term`` and ``label``."""

    counts: DataFrame

    @classmethod
    def train(cls, labelled: DataFrame) -> "TypeModel":
        """Train on all given listings, which must have a non-null ``label``."""
        return cls(
            count_by(
                _explode_terms(labelled.withColumn("terms", _terms())),
                ["term", "label"],
                "n",
            )
        )

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing one at ``path``."""
        self.counts.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TypeModel":
        """Load a saved model."""
        return cls(
            spark.read.schema("term bigint, label string, n bigint").parquet(path)
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_type``, the most probable label; null only if the model has no labels.

        Scoring the most frequent label of each term gives a lower bound on a listing's best score. Labels whose
        upper bound falls below this threshold are pruned, which gives the same prediction as scoring them all.
        """
        features = listings.withColumn("terms", _terms())
        counts = Lookup.of(self.counts, ["term", "label"])
        labels = Lookup.of(self._labels(), ["label"])
        top_labels = counts.rows.groupBy("term").agg(_argmax_label("n").alias("label"))
        candidates = lookup_join(
            _explode_terms(features.select("terms")),
            top_labels,
            ["term"],
            spread_by="terms",
        )
        thresholds = (
            _score_candidates(candidates, counts, labels)
            .groupBy("terms")
            .agg(F.max("score").alias("floor"))
        )
        scored = _score_candidates(
            _find_candidate_labels(thresholds, counts, labels), counts, labels
        )
        predictions = scored.groupBy("terms").agg(
            _argmax_label("score").alias("predicted_type")
        )
        joined = lookup_join(
            features,
            predictions,
            ["terms"],
            spread_by=struct(*listings.columns),
            how="left",
        )
        return joined.select(*listings.columns, "predicted_type")

    def accuracy(self, predictions: DataFrame) -> tuple[float | None, float | None]:
        """Return the accuracy of the model and of the majority-class baseline on labelled rows."""
        majority = (
            self.counts.where(col("term") == xxhash64(lit(_WILDCARD_TERM)))
            .agg(_argmax_label("n"))
            .first()[0]
        )
        pred_cols = col("predicted_type"), lit(majority)
        return tuple(
            predictions.agg(
                *(avg((pred == col("label")).cast("int")) for pred in pred_cols)
            ).first()
        )

    def _labels(self) -> DataFrame:
        """Compute per-label score components. Label frequencies within a ``tier`` differ by less than a factor of 2."""
        n_terms = self.counts.select("term").distinct().count()
        return self.counts.groupBy("label").agg(
            log(F.max("n")).alias("prior"),
            log(F.sum("n") / SMOOTHING + n_terms).alias("cost_per_term"),
            floor(log2(F.max("n"))).alias("tier"),
        )
