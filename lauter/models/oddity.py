"""Unsupervised anomaly detection that scores each listing and reports the contributing features.

A listing's features include the format of its id, phone and postal code, its type, its country
given its state, and the distance between its coordinates and its address. The model learns area
centres and feature value frequencies. Each value is scored by its surprisal relative to the mode,
in bits: a value that is 64 times rarer than the most common one scores 6.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asin,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    cos,
    count,
    desc,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    min_by,
    percentile_approx,
    posexplode,
    radians,
    regexp_replace,
    sin,
    sort_array,
    sqrt,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from lauter.functions.text import folded
from lauter.operators.clean import require
from lauter.operators.counts import count_by
from lauter.operators.quality import has_invalid_coordinates
from lauter.operators.skew import lookup_join

EARTH_RADIUS_KM = 6371
# Distances are bucketed on a log scale with base DISTANCE_STEP, starting above the size of a large city.
NEARBY_KM, DISTANCE_STEP = 50, 5
MIN_LISTINGS_PER_AREA = 3
MIN_SURPRISAL_BITS = 4.0

_AREA_KEYS = {
    "city": ("country", "state", "city"),
    "state": ("country", "state"),
    "country": ("country",),
}
_CONTEXT_KEYS = ("trait", "context")
_FEATURE_KEYS = (*_CONTEXT_KEYS, "value")


@dataclass(frozen=True)
class OddityModel:
    """An anomaly model in three tables: area ``centres``, feature ``counts`` and mode count per context (``usual``)."""

    centres: DataFrame
    counts: DataFrame
    usual: DataFrame

    @classmethod
    def train(cls, listings: DataFrame, path: str) -> "OddityModel":
        """Train on listings with a unique ``ingest_seq`` and save the model under ``path``."""

        def save_and_reload(name: str, df: DataFrame) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{path}/{name}")
            return listings.sparkSession.read.schema(df.schema).parquet(
                f"{path}/{name}"
            )

        centres = save_and_reload("centres", _compute_area_centres(listings))
        # Values seen only once need not be stored, since they score the same as unseen values.
        counts = save_and_reload(
            "counts",
            count_by(_extract_features(listings, centres), _FEATURE_KEYS, "n").where(
                col("n") > 1
            ),
        )
        return cls(
            centres,
            counts,
            save_and_reload(
                "usual", counts.groupBy(*_CONTEXT_KEYS).agg(F.max("n").alias("usual"))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OddityModel":
        """Load a saved model."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}")
                for name in ("centres", "counts", "usual")
            )
        )

    def score(self, listings: DataFrame) -> DataFrame:
        """Add ``score``, the total bits of anomalous features, and ``reasons``, their names, most anomalous first."""
        features = lookup_join(
            _extract_features(listings, self.centres),
            self.usual,
            _CONTEXT_KEYS,
            spread_by="ingest_seq",
        )
        surprisal = log2(col("usual") / coalesce("n", lit(1))).cast("decimal(4,1)")
        ranked = sort_array(
            collect_list(struct((-col("bits")).alias("order"), "trait"))
        )
        anomalies = (
            lookup_join(
                features, self.counts, _FEATURE_KEYS, spread_by="ingest_seq", how="left"
            )
            .withColumn("bits", surprisal)
            .where(col("bits") >= MIN_SURPRISAL_BITS)
            .groupBy("ingest_seq")
            .agg(
                F.sum("bits").cast("double").alias("score"),
                array_join(ranked["trait"], ",").alias("reasons"),
            )
        )
        return listings.join(anomalies, "ingest_seq", "left").fillna(
            {"score": 0.0, "reasons": ""}
        )


def with_anomaly_rank(scored: DataFrame) -> DataFrame:
    """Add ``suspect_rank``: one more than the number of rows with a higher score.

    Scores have one decimal place, so their histogram has a few thousand rows at most and no global sort is needed.
    """
    window = Window.orderBy(desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = count_by(scored, ["score"], "n").select(
        "score", (zeroifnull(F.sum("n").over(window)) + 1).alias("suspect_rank")
    )
    return scored.join(broadcast(ranks), "score").select(
        *scored.columns, "suspect_rank"
    )


def _has_valid_coordinates() -> Column:
    is_origin = (col("latitude") == 0) & (col("longitude") == 0)
    return col("latitude").isNotNull() & ~has_invalid_coordinates() & ~is_origin


def _explode_areas(listings: DataFrame) -> DataFrame:
    """Return one row per geocoded listing and containing area; ``level`` is 0 for the smallest area."""
    areas = posexplode(
        array(
            *(
                xxhash64(lit(name), *map(folded, keys))
                for name, keys in _AREA_KEYS.items()
            )
        )
    )
    geocoded = listings.where(_has_valid_coordinates())
    has_area_name = array(
        *(folded(keys[-1]).isNotNull() for keys in _AREA_KEYS.values())
    )[col("level")]
    exploded = geocoded.select("*", areas.alias("level", "area")).where(has_area_name)
    return exploded.select("ingest_seq", "latitude", "longitude", "level", "area")


def _compute_area_centres(listings: DataFrame) -> DataFrame:
    """Compute each area's centre from its median coordinates, which are robust to outliers."""
    medians = (
        percentile_approx(name, 0.5, 100).alias(f"centre_{name}")
        for name in ("latitude", "longitude")
    )
    areas = (
        _explode_areas(listings).groupBy("area").agg(count("*").alias("n"), *medians)
    )
    return areas.where(col("n") >= MIN_LISTINGS_PER_AREA).drop("n")


def _km_from_centre() -> Column:
    """Return the great-circle distance to the area centre, using the haversine formula."""
    sin_lat, sin_lon = (
        sin(radians(col(name) - col(f"centre_{name}")) / 2)
        for name in ("latitude", "longitude")
    )
    haversine = (
        sin_lat**2
        + cos(radians("latitude")) * cos(radians("centre_latitude")) * sin_lon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def _to_format_mask(column: str, char_class: str) -> Column:
    """Replace each run of characters in ``char_class`` with ``#``: ``(999) 123-45`` becomes ``(#) #-#``."""
    return regexp_replace(column, f"[{char_class}]+", "#")


def _extract_features(listings: DataFrame, centres: DataFrame) -> DataFrame:
    """Return one row per listing and non-null feature. Each ``value`` is compared within its ``context``."""
    distance_bucket = ceil(
        log(float(DISTANCE_STEP), greatest(_km_from_centre() / NEARBY_KM, lit(1.0)))
    )
    distances = (
        lookup_join(_explode_areas(listings), centres, ["area"], spread_by="ingest_seq")
        .groupBy("ingest_seq")
        .agg(
            F.min("level").alias("level"),
            min_by(distance_bucket, "level").alias("grade"),
        )
    )
    coordinate_status = when(has_invalid_coordinates(), "impossible").when(
        _has_valid_coordinates(), "plausible"
    )
    features = {
        "far_from_address": (col("level"), col("grade")),
        "coordinates": (
            None,
            coordinate_status.when(col("latitude").isNotNull(), "0,0"),
        ),
        "country_for_state": (
            folded("state"),
            when(folded("state").isNotNull(), col("country")),
        ),
        "brewery_type": (None, col("brewery_type")),
        "name_length": (None, floor(log(8.0, length(trim("name")) + 1))),
        "id_format": (None, _to_format_mask("id", "0-9a-f")),
        "postal_code_format": (None, _to_format_mask("postal_code", r"\p{L}0-9-")),
        "phone_format": (None, _to_format_mask("phone", "0-9")),
    }
    structs = (
        struct(
            lit(name).alias("trait"),
            concat_ws("", lit(context)).alias("context"),
            value.cast("string").alias("value"),
        )
        for name, (context, value) in features.items()
    )
    exploded = listings.join(distances, "ingest_seq", "left").select(
        "ingest_seq", inline(array(*structs))
    )
    return require(exploded, "value")
