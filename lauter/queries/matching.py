"""Matching jobs that find duplicate and related listings missed by id-based deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lauter.operators import matching
from lauter.operators.clean import current_listings
from lauter.operators.neighbours import nearest_neighbours
from lauter.queries.workspace import Workspace
from lauter.schema import GOLD_KEYS
from lauter.sources.tables import load_table


def similar_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of listings with different ids, similar names and the same country and postal code.

    Names match if their edit distance is at most 2, ignoring case and leading or trailing spaces. The
    search is exhaustive.
    """
    return matching.find_fuzzy_matches(load_table(spark, data_dir, "breweries"))


def related_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into businesses by shared phone number or website.

    Links are transitive: each group is a connected component, identified by its lowest ``ingest_seq``.
    """
    return matching.cluster_businesses(load_table(spark, data_dir, "breweries"))


def gold_counts_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve listings to places, store the mapping and count distinct places.

    Rows resolve to the same place if they share an id, or have similar names and the same postal code.
    Each place takes its country and type from its latest row.
    """
    workspace = Workspace(spark, data_dir)
    resolved = matching.resolve_places(workspace.table("breweries")).select(
        "ingest_seq", "place_seq", "written_on", *GOLD_KEYS
    )
    resolved.write.parquet(workspace.path("places"))
    return matching.count_places(
        spark.read.schema(resolved.schema).parquet(workspace.path("places"))
    )


def nearest_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest neighbours, in any country, of each brewery with valid coordinates.

    Uses the latest row per id and great-circle distance. Ties are broken by lowest ``ingest_seq``.
    """
    listings = current_listings(load_table(spark, data_dir, "breweries"))
    nearest = nearest_neighbours(
        listings.select("ingest_seq", "id", "country", "latitude", "longitude"),
        "ingest_seq",
    )
    neighbour_columns = (
        col(f"neighbour.{name}").alias(f"neighbour_{name}")
        for name in ("id", "country")
    )
    return nearest.select(
        "id", "country", "neighbour_rank", *neighbour_columns, "distance_km"
    )
