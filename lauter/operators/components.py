"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a path of n edges converges in about log n iterations. Leaves, which are nearly all
nodes here, are excluded from the iterations and assigned to their neighbour's component at the end.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from lauter.files import materialize, scratch_folder
from lauter.operators.skew import Lookup, lookup_join, salted_join


def build_edges_by_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build ``(node, link)`` edges connecting rows with equal keys, using one star per key instead of all pairs."""
    members = df.select(col(node_col).alias("node"), *keys).dropna()
    hubs = members.groupBy(*keys).agg(
        F.min("node").alias("link"), count("*").alias("members")
    )
    shared_hubs = hubs.where(col("members") > 1).drop("members")
    return lookup_join(members, shared_hubs, keys, spread_by="node").select(
        "node", "link"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, link)`` for every non-root node, where ``link`` is the component's root (its minimum node)."""
    oriented_edges = edges.select(
        greatest("node", "link").alias("node"), least("node", "link").alias("link")
    )
    with scratch_folder(edges.sparkSession) as scratch_dir:
        edges = materialize(
            oriented_edges.where(col("node") != col("link")).distinct(), scratch_dir
        )
        leaves = materialize(
            _summarise_lower_neighbours(edges).where(col("degree") == 1).drop("degree"),
            scratch_dir,
        )
        core = materialize(edges.join(leaves, ["node", "link"], "anti"), scratch_dir)
        while not _summarise_lower_neighbours(core).where(col("degree") > 1).isEmpty():
            core = materialize(
                _small_star(materialize(_large_star(core), scratch_dir)), scratch_dir
            )
        rooted_leaves = Lookup.of(
            core.toDF("link", "root"), ["link"], scratch_dir
        ).join(leaves, spread_by="node", how="left")
        return materialize(
            core.union(rooted_leaves.select("node", coalesce("root", "link")))
        )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component id, the minimum node reachable along ``edges``, as ``output_col``."""
    roots = connected_components(edges).toDF(node_col, output_col)
    return df.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("link").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum lower neighbour, if it has one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "link")
    joined = salted_join(edges, min_neighbours, ["link"], spread_by="node", how="left")
    return joined.select("node", coalesce("lowest", "link").alias("link"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to its minimum neighbour."""
    node = when(col("link") == col("lowest"), col("node")).otherwise(col("link"))
    joined = salted_join(edges, _get_min_neighbours(edges), ["node"], spread_by="link")
    return joined.select(node.alias("node"), col("lowest").alias("link")).distinct()


def _summarise_lower_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``link``) and ``degree`` (1 in a star) of each node with a lower neighbour."""
    endpoints = edges.unionByName(
        edges.select(col("link").alias("node")), allowMissingColumns=True
    )
    return (
        endpoints.groupBy("node")
        .agg(F.min("link").alias("link"), count("*").alias("degree"))
        .dropna()
    )
