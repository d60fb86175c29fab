"""Tests for nearest-neighbour search against a brute-force, all-pairs reference implementation."""

import random

import numpy as np
import pytest

from lauter.operators import neighbours, skew
from lauter.operators.neighbours import nearest_neighbours
from lauter.queries.matching import nearest_breweries
from lauter.session import settings
from tests.helpers import measured, run_sql

GEOCODED_LISTINGS_SQL = """
SELECT ingest_seq, latitude, longitude, id FROM breweries WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_on DESC, ingest_seq) = 1
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
"""


def brute_force(points: list[tuple]) -> dict[tuple, tuple]:
    """Find the three nearest neighbours of each ``(seq, latitude, longitude, name)`` point by haversine distance.

    Returns a mapping from ``(name, rank)`` to ``(neighbour_name, distance_km)``.
    """
    points, expected = sorted(points), {}
    latitudes, longitudes = (
        np.array([point[axis] for point in points], float) for axis in (1, 2)
    )
    for point_idx, (_, latitude, longitude, name) in enumerate(points):
        hav_lat, hav_lon = (
            np.sin(np.radians(delta) / 2) ** 2
            for delta in (latitudes - latitude, longitudes - longitude)
        )
        haversine = (
            hav_lat
            + np.cos(np.radians(latitude)) * np.cos(np.radians(latitudes)) * hav_lon
        )
        distances = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        nearest_indices = [
            idx for idx in np.argsort(distances, kind="stable")[:4] if idx != point_idx
        ][:3]
        for rank, idx in enumerate(nearest_indices, 1):
            expected[name, rank] = points[idx][3], pytest.approx(
                distances[idx], rel=1e-9, abs=0
            )
    return expected


def test_nearest_breweries_matches_brute_force(on_all_tables):
    def check(spark, data_dir):
        rows = nearest_breweries(spark, data_dir).collect()
        actual = {
            (row.id, row.neighbour_rank): (row.neighbour_id, row.distance_km)
            for row in rows
        }
        assert len(actual) == len(rows)
        assert actual == brute_force(run_sql(data_dir, GEOCODED_LISTINGS_SQL)[1])

    on_all_tables(check)


@pytest.mark.parametrize("size", [2, 1000])
def test_handles_duplicate_coordinates_dense_cluster_poles_and_antimeridian(
    table, size
):
    rng = random.Random(0)
    coords = [
        (10.0, 179.999),
        (-10.5, -0.3),
        (10.0, -179.998),
        (89.99, 3.0),
        (89.98, -170.0),
        (-90.0, 5.0),
    ]
    coords += [(48.0, 11.0)] * 300 + [
        (rng.gauss(48, 1e-3), rng.gauss(11, 1e-3)) for _ in range(300)
    ]
    coords += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)]
    points = [
        (seq, *coord, seq) for seq, coord in zip(rng.sample(range(10**6), size), coords)
    ]
    rows = nearest_neighbours(
        table("seq int, latitude double, longitude double, name int", points), "seq"
    ).collect()
    actual = {
        (row.name, row.neighbour_rank): (row.neighbour.name, row.distance_km)
        for row in rows
    }
    assert actual == brute_force(points)


def test_shuffle_size_is_bounded_across_cluster_densities_without_broadcast(
    spark, table, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rng = random.Random(0)
    clusters = [
        (rng.uniform(-50, 50), rng.uniform(-150, 150), 4 / 2**density)
        for density in range(16)
    ]
    coords = [
        (rng.gauss(lat, stddev), rng.gauss(lon, stddev))
        for lat, lon, stddev in clusters
        for _ in range(200)
    ]
    points = [(seq, *coord, seq) for seq, coord in enumerate(coords)]
    points_df = table("seq int, latitude double, longitude double, name int", points)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        rows = nearest_neighbours(points_df, "seq").collect()
    actual = {
        (row.name, row.neighbour_rank): (row.neighbour.name, row.distance_km)
        for row in rows
    }
    assert actual == brute_force(points)
    assert metrics["shuffle_bytes"] < 1200 * len(points)


def test_nested_regions_find_all_neighbours_across_poles_and_antimeridian(
    spark, table, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 4)
    monkeypatch.setattr(neighbours, "CELLS_PER_REGION", 8)
    rng = random.Random(0)
    coords = [
        (sign * rng.uniform(89, 90), rng.uniform(-180, 180))
        for sign in (-1, 1)
        for _ in range(150)
    ]
    coords += [
        (rng.uniform(60, 70), sign * rng.uniform(179.8, 180))
        for sign in (-1, 1)
        for _ in range(150)
    ]
    coords += [coord for coord in coords[::10] for _ in range(rng.randint(1, 5))]
    coords += [
        (90.0, 180.0),
        (-90.0, -180.0),
        (65.0, 180.0),
        (0.0, 7.0),
        (-0.0, 7.0),
        (1e-200, 7.0),
    ]
    points = [
        (seq, *coord, seq)
        for seq, coord in zip(rng.sample(range(10**6), len(coords)), coords)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        points_df = table(
            "seq int, latitude double, longitude double, name int", points
        )
        rows = nearest_neighbours(points_df, "seq").collect()
    actual = {
        (row.name, row.neighbour_rank): (row.neighbour.name, row.distance_km)
        for row in rows
    }
    assert len(actual) == len(rows)
    assert actual == brute_force(points)
