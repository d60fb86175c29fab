"""Exact k-nearest-neighbour search by great-circle distance.

Each site (a distinct coordinate pair) gets its search radius from a few adjacent points in Z-order. Space is bisected
until each cell holds few points, so dense areas get fine cells and sparse areas coarse ones. Every point is in one
cell, and a site is joined only to cells within its radius, so shuffle size grows linearly with the number of sites.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    cos,
    degrees,
    element_at,
    floor,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    posexplode,
    radians,
    row_number,
    sin,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from lauter.files import materialize
from lauter.operators.skew import Lookup, lookup_join

EARTH_RADIUS_KM = 6371.0
CELL_POINTS = 32
CELLS_PER_REGION = 32

_SITE = ("latitude", "longitude")
_AXES = ("x", "y", "z")
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def has_valid_coordinates() -> Column:
    """Return true for coordinates that are in range and not both zero."""
    latitude, longitude = map(col, _SITE)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def nearest_neighbours(rows: DataFrame, key: str, k: int = 3) -> DataFrame:
    """Pair each row that has valid coordinates with its ``k`` nearest neighbours.

    Adds ``neighbour_rank``, ``neighbour`` and ``distance_km``. ``key`` must be unique and is used to break ties.
    Rows with identical coordinates share a single search.
    """
    rows = materialize(rows.where(has_valid_coordinates()))
    # A search needs at most this many rows from any one site: k neighbours plus the row itself.
    n_nearest = k + 1
    targets = rows.withColumn(
        "turn", row_number().over(Window.partitionBy(*_SITE).orderBy(key))
    )
    targets = targets.where(col("turn") <= n_nearest).select(
        struct(*rows.columns).alias("row"), "turn"
    )
    targets = materialize(_with_radius_and_cell(targets, n_nearest))

    sites = targets.where(col("turn") == 1).select(
        "row.latitude", "row.longitude", "radius", "arc"
    )
    site_cells = _with_candidate_cells(sites, targets).withColumn(
        "point", _to_unit_vector(*_SITE)
    )
    target_points = targets.select(
        "cell", "row", _to_unit_vector("row.latitude", "row.longitude").alias("target")
    )
    candidates = site_cells.join(target_points.hint("merge"), "cell")

    rank_window = Window.partitionBy(*_SITE).orderBy("distance_km", f"row.{key}")
    nearest = (
        candidates.where(_chord_distance(col("point"), col("target")) <= col("radius"))
        .select(*_SITE, "row", _haversine_km(col("row")).alias("distance_km"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= n_nearest)
        .withColumn(
            "nearest",
            collect_list(struct("distance_km", "row")).over(
                rank_window.rowsBetween(*_ALL_ROWS)
            ),
        )
        .where(col("rank") == 1)
        .select(*_SITE, "nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["row"][key] != col(key)), 1, k
    )
    return (
        _with_nearest(rows, materialize(nearest), key)
        .select(*rows.columns, posexplode(neighbours).alias("neighbour_rank", "found"))
        .withColumn("neighbour_rank", col("neighbour_rank") + 1)
        .select(
            *rows.columns,
            "neighbour_rank",
            col("found.row").alias("neighbour"),
            "found.distance_km",
        )
    )


def _with_nearest(rows: DataFrame, sites: DataFrame, key: str) -> DataFrame:
    """Add the ``nearest`` list of each row's site.

    A list that includes another site already contains all of its own site's rows, so a join is only
    needed for dense sites, whose lists are entirely at distance zero.
    """
    is_dense = element_at("nearest", -1)["distance_km"] == 0
    latitude, longitude = map(col, _SITE)
    site_rows = F.filter(
        "nearest.row",
        lambda row: (row["latitude"] == latitude) & (row["longitude"] == longitude),
    )
    sparse_site_rows = sites.where(~is_dense).select(inline(site_rows), "nearest")
    return sparse_site_rows.unionByName(
        lookup_join(rows, sites.where(is_dense), _SITE, spread_by=key)
    )


def _with_radius_and_cell(targets: DataFrame, n_nearest: int) -> DataFrame:
    """Add a search ``radius`` covering ``n_nearest`` points, the point's ``cell``, and its Z-order position.

    ``part`` is the partition id and ``step`` is the row number within that partition.
    ``radius`` is a chord length on the unit sphere, and ``arc`` is the same distance in degrees.
    """
    ordered = targets.withColumn("order", _z_order()).repartitionByRange("order")
    ordered = ordered.withColumns(
        {
            "part": spark_partition_id(),
            "point": _to_unit_vector("row.latitude", "row.longitude"),
        }
    )
    z_window = Window.partitionBy("part").orderBy("order")
    nearby_points = collect_list("point").over(
        z_window.rowsBetween(-2 * n_nearest, 2 * n_nearest)
    )
    indexed = ordered.withColumns(
        {
            "near": nearby_points,
            "step": row_number().over(z_window),
            "cell": _cell_prefix(z_window),
        }
    )
    chord_distances = sort_array(
        transform("near", lambda other: _chord_distance(col("point"), other))
    )
    # The tolerance keeps points that tie in kilometres but differ in chord length due to rounding.
    radius = coalesce(get(chord_distances, n_nearest - 1), lit(2.0)) + 1e-12
    arc = degrees(2 * asin(least(col("radius") / 2, lit(1.0))))
    return indexed.select(
        *targets.columns, "cell", "part", "step", radius.alias("radius")
    ).withColumn("arc", arc)


def _cell_prefix(z_window: WindowSpec) -> Column:
    """Return the shortest prefix of ``order`` not shared with the points ``CELL_POINTS`` rows before and after.

    Near a partition boundary, the partition's first or last point is used instead.
    A leading 1 bit distinguishes prefixes of different lengths.
    """
    lag_order = coalesce(
        lag("order", CELL_POINTS).over(z_window), F.min("order").over(z_window)
    )
    lead_order = coalesce(
        lead("order", CELL_POINTS).over(z_window),
        F.max("order").over(z_window.rowsBetween(*_ALL_ROWS)),
    )
    differing_bits = least(
        *(col("order").bitwiseXOR(other) for other in (lag_order, lead_order))
    )
    return call_function(
        "shiftright", col("order") + 2**62, length(F.bin(differing_bits)) - 1
    )


def _with_candidate_cells(sites: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair each site with every ``cell`` that may contain a point within its ``radius``.

    Consecutive cells in Z-order are grouped into regions, recursively, to form a bounding box hierarchy.
    Each site traverses it from the root, so most out-of-range cells are pruned without being compared.
    """
    max_partition_id, max_partition_size = (
        targets.agg(F.max("part"), F.max("step")).fillna(0).first()
    )
    position = col("part").cast("long") * max_partition_size + col("step") - 1
    latitude, longitude = (col("row")[name].cast("double") for name in _SITE)
    boxes = targets.withColumns(
        {"south": latitude, "north": latitude, "west": longitude, "east": longitude}
    )
    region_size = CELL_POINTS * CELLS_PER_REGION
    levels = [
        _build_bounding_box_lookup(
            boxes.withColumn("region", floor(position / region_size))
        )
    ]
    while region_size < (max_partition_id + 1) * max_partition_size:
        parent_cols = {
            "cell": col("region"),
            "region": floor(col("region") / CELLS_PER_REGION),
        }
        levels.append(
            _build_bounding_box_lookup(levels[-1].rows.withColumns(parent_cols))
        )
        region_size *= CELLS_PER_REGION

    # Meridians are closest at the highest absolute latitude in range; at a pole, every longitude is in range.
    longitude_scale = cos(radians(least(F.abs("latitude") + col("arc"), lit(90.0))))
    site_cells = sites.withColumns(
        {"sweep": col("arc") / longitude_scale, "cell": lit(0).cast("long")}
    )
    for level in reversed(levels):
        child_cells = level.join(
            site_cells.withColumnRenamed("cell", "region"), spread_by=None
        )
        site_cells = child_cells.where(_intersects_search_bounds()).select(
            *site_cells.columns
        )
    return site_cells.select(*sites.columns, "cell")


def _build_bounding_box_lookup(boxes: DataFrame) -> Lookup:
    """Build a lookup of the bounding box of each ``cell``, keyed by ``region``."""
    min_exprs = (F.min(name).alias(name) for name in ("region", "south", "west"))
    max_exprs = (F.max(name).alias(name) for name in ("north", "east"))
    return Lookup.of(boxes.groupBy("cell").agg(*min_exprs, *max_exprs), ["region"])


def _intersects_search_bounds() -> Column:
    """Return true if a box is within a site's ``arc`` in latitude and ``sweep`` in longitude, with wraparound."""
    latitude, longitude, south, north, west, east = map(
        col, (*_SITE, "south", "north", "west", "east")
    )
    lat_gap = greatest(south - latitude, latitude - north)
    lon_gap = greatest(west - longitude, longitude - east)
    wrapped_lon_gap = 360 - greatest(east - longitude, longitude - west)
    return (lat_gap <= col("arc")) & (least(lon_gap, wrapped_lon_gap) <= col("sweep"))


def _z_order() -> Column:
    """Interleave latitude and longitude bits into a Morton code by parsing their binary digits in base 4."""
    scaled_coords = (col("row.latitude") + 90) / 180, (col("row.longitude") + 180) / 360
    lat_bits, lon_bits = (
        conv(F.bin(floor(coord * 2**30)), 4, 10).cast("long") for coord in scaled_coords
    )
    return 2 * lon_bits + lat_bits


def _to_unit_vector(latitude: str, longitude: str) -> Column:
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    components = cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
    return struct(
        *(component.alias(axis) for axis, component in zip(_AXES, components))
    )


def _chord_distance(left: Column, right: Column) -> Column:
    return sqrt(
        sum((left[axis] - right[axis]) * (left[axis] - right[axis]) for axis in _AXES)
    )


def _haversine_km(other: Column) -> Column:
    """Return the haversine distance to ``other`` in kilometres, which is exactly 0 for identical coordinates."""
    lat_term, lon_term = (
        F.pow(sin(radians(other[name] - col(name)) / 2), 2) for name in _SITE
    )
    haversine = (
        lat_term + cos(radians("latitude")) * cos(radians(other["latitude"])) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
