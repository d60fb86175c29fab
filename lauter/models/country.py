"""A model that predicts a record's country from its coordinates and address.

There are hundreds of countries and, at scale, millions of places, which is too many for a weight
matrix. The model is instead a lookup table from each feature, such as a grid cell or a state, to its
most frequent country. Prediction is a vote among a record's features, weighted by their reliability.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    floor,
    isnotnull,
    left,
    lit,
    log1p,
    struct,
    when,
    xxhash64,
)

from lauter.functions.text import folded, trim_to_null
from lauter.operators.clean import require
from lauter.operators.counts import count_by
from lauter.operators.quality import has_invalid_coordinates
from lauter.operators.skew import lookup_join

_ADDRESS_COLUMNS = ("city", "state", "postal_code")
FEATURE_COLUMNS = ("longitude", "latitude", *_ADDRESS_COLUMNS)
# No cell size divides the next, so nearby points split by one grid are likely to share a cell in another.
CELL_DEGREES = (0.3, 1.1, 3, 5, 8, 13, 21)
POSTAL_DISTRICT_LENGTH = 4


def with_label(records: DataFrame) -> DataFrame:
    """Add ``label``: the trimmed country, or null if it is missing."""
    return records.withColumn("label", trim_to_null("country"))


def _explode_hashed_features(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per record and feature, with a hash of the feature's kind and value in ``clue``.

    Every record has the constant feature "any".
    """

    def hash_feature(kind: str, *parts: str | Column) -> Column:
        return when(
            reduce(and_, map(isnotnull, parts), lit(True)), xxhash64(lit(kind), *parts)
        )

    def hash_grid_cell(degrees: float) -> Column:
        cell_indices = (
            floor(col(name) / degrees) for name in ("longitude", "latitude")
        )
        return when(
            ~has_invalid_coordinates(), hash_feature(f"cell {degrees}", *cell_indices)
        )

    address = [hash_feature(name, name) for name in _ADDRESS_COLUMNS]
    address += [
        hash_feature("place", "state", "city"),
        hash_feature("district", left("postal_code", lit(POSTAL_DISTRICT_LENGTH))),
    ]
    features = explode(
        array(hash_feature("any"), *address, *map(hash_grid_cell, CELL_DEGREES))
    ).alias("clue")
    records = records.withColumns({name: folded(name) for name in _ADDRESS_COLUMNS})
    return require(records.select(*columns, features), "clue")


def _argmax_label(weight_column: str) -> Column:
    """Return the label with the highest weight, breaking ties deterministically."""
    return F.max(struct(weight_column, "label"))["label"]


def train(labelled: DataFrame) -> DataFrame:
    """Build the model table, ``(clue, label, weight)``, from records with a non-null ``label``."""
    # The weight is the negative log error rate, smoothed with one extra error to discount rare features.
    weight = -log1p(-F.max("n") / (F.sum("n") + 1))
    # Deduplicate so that a listing repeated across snapshots counts as one example.
    examples = labelled.select("label", *FEATURE_COLUMNS).distinct()
    counts = count_by(
        _explode_hashed_features(examples, "label"), ["clue", "label"], "n"
    )
    return counts.groupBy("clue").agg(
        _argmax_label("n").alias("label"), weight.cast("decimal(12,6)").alias("weight")
    )


def predict(model: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``predicted_country`` to records with a unique ``ingest_seq``."""
    predictions = (
        lookup_join(
            _explode_hashed_features(records, "ingest_seq"),
            model,
            ["clue"],
            spread_by="ingest_seq",
        )
        .groupBy("ingest_seq", "label")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("ingest_seq")
        .agg(_argmax_label("votes").alias("predicted_country"))
    )
    return records.join(predictions, "ingest_seq", "left")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows whose predicted country exactly matches the label."""
    return predictions.agg(
        avg((col("predicted_country") == col("label")).cast("int"))
    ).first()[0]
