"""Tests for nearest-neighbour searches: shuffle volume and results on edge-case rows.

All readings and sites in this module are synthetic.
"""

import math
import random
import re

import pytest

from gammatlas.cli import JOBS
from gammatlas.geometry import Plane
from gammatlas.operators import lookup, neighbours
from gammatlas.plain_sql import load_statements
from tests.support import Reading, assert_matches_sql, assert_same_rows

SQL = load_statements()


def generate_random_points(
    seed: int, count: int, degrees: float
) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    return [
        (40.112 + rng.uniform(0, degrees), -88.227 + rng.uniform(0, degrees))
        for _ in range(count)
    ]


def add_row_ids(points) -> list[tuple]:
    return [(row_id, *point) for row_id, point in enumerate(points)]


def test_knn_breaks_ties_on_cell_boundaries_in_all_hemispheres(spark):
    plane = Plane(2.0**17, 2.0**17)
    quarter_cell = 50 * neighbours._DISTANCE_TOLERANCE_FACTOR / 8 / 2**17
    points = [
        (i * quarter_cell / 2, j * quarter_cell / 2)
        for i in range(-16, 17)
        for j in range(-16, 17)
    ]
    sites = add_row_ids(points[::7])

    def find_nearest(lat: float, lon: float) -> list[tuple]:
        offsets = (
            ((lat - point[0]) * plane.lat_m, (lon - point[1]) * plane.lon_m, point)
            for point in points
        )
        return sorted((math.sqrt(y * y + x * x), *point) for y, x, point in offsets)[:3]

    result = neighbours.find_k_nearest(
        spark.createDataFrame(sites, "site_id long, lat double, lon double"),
        spark.createDataFrame(points, "sample_lat double, sample_lon double"),
        plane,
        k=3,
        radius_m=50,
    )
    assert_same_rows(
        result.select(
            "site_id", "place", "distance_m", "sample_lat", "sample_lon"
        ).collect(),
        [
            (site_id, rank, *row)
            for site_id, *point in sites
            for rank, row in enumerate(find_nearest(*point), 1)
        ],
    )


@pytest.fixture
def odd_sites(tables) -> str:
    point_a = (40.112, -88.227)
    point_b = (40.114, -88.225)
    point_c = (40.11, -88.229)
    readings = [Reading("A", *point_a, 30)] * 2 + [
        Reading(None, *point_a, 60),
        Reading("A", *point_b, 20),
    ]
    readings += [Reading("A", *point_c, 10), Reading(lat=None), Reading(gamma_cps=None)]
    sites = [
        (1, *point_a),
        (1, *point_a),
        (2, *point_a),
        (None, *point_b),
        (3, *point_c),
    ]
    sites += [
        (4, None, -88.227),
        (5, math.nan, -88.227),
        (6, 40.112, math.inf),
        (7, 0.0, 0.0),
    ]
    return tables(readings=readings, target_sites=sites)


def test_nearest_samples_handles_duplicate_sites_null_ids_and_invalid_positions(
    spark, odd_sites
):
    result = JOBS["nearest_samples"](spark, odd_sites)
    assert_same_rows(
        result.select("site_id", "place", "n_readings", "avg_gamma").collect(),
        [
            (1, 1, 3, 40.0),
            (1, 1, 3, 40.0),
            (2, 1, 3, 40.0),
            (None, 1, 1, 20.0),
            (3, 1, 1, 10.0),
        ],
    )


@pytest.mark.parametrize(("radius_m", "n_found"), [(1e-9, 1), (math.inf, 3)])
def test_nearest_samples_handles_near_zero_and_infinite_radius(
    spark, odd_sites, radius_m, n_found
):
    result = JOBS["nearest_samples"](spark, odd_sites, radius_m=radius_m)
    assert result.filter("site_id = 3").count() == n_found


def test_only_samples_of_duplicate_positions_are_joined_to_sites(
    spark, tables, monkeypatch
):
    original_join = lookup.LookupTable.join
    lookup_row_counts = []

    def spy_join(self, df, *args):
        if "site_id" in df.columns:
            lookup_row_counts.append(self.table.count())
        return original_join(self, df, *args)

    points = generate_random_points(5, 100, 1e-3)
    readings = [
        Reading("A", *point, 20 + n % 50)
        for n, point in enumerate(generate_random_points(6, 300, 1e-3))
    ]
    folder = tables(readings=readings, target_sites=add_row_ids(points + points[:2]))
    monkeypatch.setattr(lookup.LookupTable, "join", spy_join)
    assert_matches_sql(JOBS["idw_at_sites"](spark, folder), folder, SQL["idw_at_sites"])
    assert lookup_row_counts == [2 * 12]


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.BROADCAST_BYTES])
def test_idw_handles_duplicate_sites_null_ids_and_invalid_positions(
    spark, odd_sites, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    assert_same_rows(
        JOBS["idw_at_sites"](spark, odd_sites).collect(),
        [(1, 2, 40.0), (1, 2, 40.0), (2, 1, 40.0), (3, 1, 10.0)]
        + [(site_id, 0, None) for site_id in (None, 4, 5, 6, 7)],
    )
