import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_rows
from tillworks.functions.geodesy import (
    EQUATORIAL_RADIUS,
    POLAR_RADIUS,
    chord_distance,
    to_ecef,
    geodesic_lengths,
    geodesic_metres,
    max_candidate_chord,
)


def integrate_geodesic(latitude, bearing, metres, steps=2000):
    """Return the (longitude, latitude) endpoint of a geodesic from longitude 0, by RK4 integration on the ellipsoid."""
    inv_radii_sq = (
        np.array([[EQUATORIAL_RADIUS], [EQUATORIAL_RADIUS], [POLAR_RADIUS]]) ** -2.0
    )
    lat_rad = np.radians(latitude)
    bearing = np.radians(bearing)
    zero = np.zeros_like(latitude)
    up = np.array([np.cos(lat_rad), zero, np.sin(lat_rad)])
    heading = np.array(
        [
            -np.sin(lat_rad) * np.cos(bearing),
            np.sin(bearing),
            np.cos(lat_rad) * np.cos(bearing),
        ]
    )
    state = np.array(
        [up / inv_radii_sq / np.sqrt((up**2 / inv_radii_sq).sum(0)), heading]
    )

    def compute_increment(current):
        normal = inv_radii_sq * current[0]
        return (
            np.array(
                [
                    current[1],
                    -normal
                    * (inv_radii_sq * current[1] ** 2).sum(0)
                    / (normal**2).sum(0),
                ]
            )
            * metres
            / steps
        )

    for _ in range(steps):
        k1 = compute_increment(state)
        k2 = compute_increment(state + k1 / 2)
        k3 = compute_increment(state + k2 / 2)
        state = state + (k1 + 2 * k2 + 2 * k3 + compute_increment(state + k3)) / 6
    x, y, z = inv_radii_sq * state[0]
    return np.degrees(np.arctan2(y, x)), np.degrees(np.arctan2(z, np.hypot(x, y)))


def test_geodesic_lengths_match_numerical_integration():
    rng = np.random.default_rng(2)
    start_lat = rng.uniform(-89, 89, 400)
    metres = 10 ** rng.uniform(-1, 7.25, 400)
    metres[:100] = rng.uniform(19_000_000, 19_960_000, 100)
    endpoints = integrate_geodesic(start_lat, rng.uniform(0, 360, 400), metres)
    assert geodesic_lengths(np.zeros(400), start_lat, *endpoints) == pytest.approx(
        metres, abs=1e-6, rel=2e-11
    )
    assert (
        geodesic_lengths(np.zeros(400), start_lat, *endpoints)
        == geodesic_lengths(*endpoints, np.zeros(400), start_lat)
    ).all()


def test_known_distances(spark):
    cases = [
        (0.0, 0.0, 1.0, 0.0, 111_319.491),
        (179.999, 0.0, -179.999, 0.0, 222.639),
        (180.0, 10.0, -180.0, 10.0, 0.0),
        (12.5, 41.0, 12.5, 41.0, 0.0),
        (0.0, 90.0, 0.0, -90.0, 20_003_931.459),
        (0.0, 0.0, 180.0, 0.0, 20_003_931.459),
        (10.0, 35.0, -170.0, -35.0, 20_003_931.459),
        (0.0, 0.0, 179.0, 0.0, 19_926_188.852),
        # The nearly antipodal example from Karney's paper.
        (0.0, -30.0, 179.8, 29.9, 19_989_832.828),
        (None, 0.0, 1.0, 0.0, None),
    ]
    pairs_df = make_df(
        spark, "a double, b double, c double, d double, expected double", cases
    )
    for expected, metres in collect_rows(
        pairs_df.select("expected", geodesic_metres(*map(col, "abcd")))
    ):
        assert metres == pytest.approx(expected, abs=1e-3)


def test_max_candidate_chord_covers_all_equidistant_points(spark):
    rng = np.random.default_rng(3)
    start_lat = np.repeat(rng.uniform(-89, 89, 60), 12)
    metres = np.repeat(np.geomspace(1, 19_900_000, 60), 12)
    rows = zip(
        metres,
        start_lat,
        *integrate_geodesic(start_lat, np.tile(np.arange(12) * 15.0, 60), metres),
    )
    points_df = make_df(
        spark, "metres double, start double, lon double, lat double", list(rows)
    ).withColumns(
        {"a": to_ecef(lit(0.0), col("start")), "b": to_ecef(col("lon"), col("lat"))}
    )
    coverage_df = points_df.groupBy("metres").agg(
        F.max(chord_distance("a", "b"))
        <= max_candidate_chord(F.min(chord_distance("a", "b")))
    )
    assert all(covered for _, covered in collect_rows(coverage_df))
