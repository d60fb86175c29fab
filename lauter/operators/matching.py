"""Entity resolution for listings that describe the same place or belong to the same business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from lauter.files import materialize
from lauter.functions.text import folded
from lauter.operators.components import build_edges_by_key, with_component
from lauter.operators.counts import count_by
from lauter.operators.similarity import build_similarity_edges, find_similar_pairs
from lauter.operators.skew import lookup_join, salted_join
from lauter.schema import GOLD_KEYS

MAX_EDITS = 2
_BLOCKING_KEYS = ("country", "postal_code")
_NAME_VARIANT_KEYS = (*_BLOCKING_KEYS, "text")


def _get_matchable_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that have a name and all blocking keys, with the normalised name as ``text``."""
    normalised = listings.select(
        "ingest_seq", "id", *_BLOCKING_KEYS, folded("name").alias("text")
    )
    return normalised.where(col("postal_code") != "").dropna(
        subset=list(_NAME_VARIANT_KEYS)
    )


def _get_distinct_names(matchable: DataFrame) -> DataFrame:
    """Return one row per distinct name in each block, using the minimum ``ingest_seq`` as its ``node`` id."""
    return materialize(
        matchable.groupBy(*_NAME_VARIANT_KEYS).agg(
            F.min("ingest_seq").alias("node"), count("*").alias("n_rows")
        )
    )


def find_fuzzy_matches(listings: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Find pairs of rows with different ids, the same country and postal code, and names within ``max_edits``.

    A null id differs from every id. Distinct names are matched first, then expanded to distinct ids
    and finally to rows, so duplicates of the same listing are never joined to each other.
    """
    matchable = _get_matchable_listings(listings)
    distinct_names = _get_distinct_names(matchable)
    exact_matches = distinct_names.where(col("n_rows") > 1).select(
        "node", col("node").alias("link"), lit(0)
    )
    matches = find_similar_pairs(distinct_names, _BLOCKING_KEYS, max_edits).union(
        exact_matches
    )
    matched_names = distinct_names.join(
        matches.select(explode(array("node", "link")).alias("node")), "node", "semi"
    )
    listing_key = struct("id", when(col("id").isNull(), col("ingest_seq")).alias("row"))
    matched_rows = salted_join(
        matchable,
        matched_names.drop("n_rows"),
        _NAME_VARIANT_KEYS,
        spread_by="ingest_seq",
    )
    matched_rows = materialize(
        matched_rows.select("node", listing_key.alias("owner"), "ingest_seq")
    )
    distinct_keys = matched_rows.select("node", "owner").distinct()

    is_unique_pair = when(col("distance") == 0, col("a") < col("b")).otherwise(
        col("a") != col("b")
    )
    pairs = _expand_pairs(matches, distinct_keys.toDF("node", "a"), ["node"], "a")
    pairs = _expand_pairs(pairs, distinct_keys.toDF("link", "b"), ["link"], "b").where(
        is_unique_pair
    )
    pairs = _expand_pairs(
        pairs, matched_rows.toDF("node", "a", "one"), ["node", "a"], "one"
    )
    pairs = _expand_pairs(
        pairs, matched_rows.toDF("link", "b", "other"), ["link", "b"], "other"
    )

    is_ordered = col("one") < col("other")
    return pairs.select(
        least("one", "other").alias("seq_a"),
        greatest("one", "other").alias("seq_b"),
        when(is_ordered, col("a.id")).otherwise(col("b.id")).alias("id_a"),
        when(is_ordered, col("b.id")).otherwise(col("a.id")).alias("id_b"),
        "distance",
    )


def _expand_pairs(
    pairs: DataFrame, members: DataFrame, join_keys: list[str], member_col: str
) -> DataFrame:
    """Expand one side of each pair to one row per member, salting the join to spread skewed keys across tasks."""
    return salted_join(members, pairs, join_keys, spread_by=member_col)


def phone_key() -> Column:
    """Return the digits of ``phone``, or null if there are fewer than seven or all are zero."""
    digits = regexp_replace("phone", "[^0-9]+", "")
    return when((length(digits) >= 7) & digits.rlike("[1-9]"), digits)


def cluster_businesses(listings: DataFrame) -> DataFrame:
    """Cluster listings connected by shared phone numbers or websites, returning each row's cluster id and size."""
    contacts = posexplode(array(phone_key(), folded("website_url"))).alias(
        "channel", "contact"
    )
    edges = build_edges_by_key(
        listings.select("ingest_seq", contacts), "ingest_seq", ["channel", "contact"]
    )
    clustered = with_component(
        listings.select("ingest_seq", "id"), "ingest_seq", edges, "group_seq"
    )
    cluster_sizes = count_by(clustered, ["group_seq"], "group_size").where(
        col("group_size") > 1
    )
    return lookup_join(
        clustered, cluster_sizes, ["group_seq"], spread_by="ingest_seq", how="left"
    ).select(
        "ingest_seq",
        "id",
        "group_seq",
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def resolve_places(listings: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Add ``place_seq``, a cluster id shared by all rows connected by equal ids or fuzzy name matches."""
    matchable = _get_matchable_listings(listings)
    edges = (
        build_similarity_edges(
            _get_distinct_names(matchable), _BLOCKING_KEYS, max_edits
        )
        .unionByName(build_edges_by_key(matchable, "ingest_seq", _NAME_VARIANT_KEYS))
        .unionByName(build_edges_by_key(listings, "ingest_seq", ["id"]))
    )
    return with_component(listings, "ingest_seq", edges, "place_seq")


def count_places(resolved_listings: DataFrame) -> DataFrame:
    """Count places and their listings by the country and type of each place's latest row.

    Ties on ``written_on`` are broken by the lowest ``ingest_seq``.
    """
    priority = struct("written_on", bitwise_not("ingest_seq"))
    return (
        resolved_listings.groupBy("place_seq")
        .agg(
            max_by(struct(*GOLD_KEYS), priority).alias("best"),
            count("*").alias("listings"),
        )
        .groupBy(*(f"best.{key}" for key in GOLD_KEYS))
        .agg(count("*").alias("place_count"), F.sum("listings").alias("listing_count"))
    )
