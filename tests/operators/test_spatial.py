import random
from fractions import Fraction

import pytest

from tests import brute_force
from tests.support import collect_multiset, make_df, collect_rows
from tillworks.operators.containment import join_points_in_polygons
from tillworks.operators.nearest import find_closest_pair, find_nearest_neighbours
from tillworks.operators.proximity import with_proximity_clusters

SITES_SCHEMA = "name string, type string, longitude double, latitude double"
AREAS_SCHEMA = "area string, rings array<array<struct<lon: double, lat: double>>>"


def make_random_sites(rng, count, longitude, latitude, spread, name=None, kind="bar"):
    return [
        (
            name or f"cafe {rng.randrange(10**6)}",
            kind,
            (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
            min(90.0, latitude + rng.uniform(-spread, spread) / 2),
        )
        for _ in range(count)
    ]


def make_edge_case_sites():
    rng = random.Random(6)
    return [
        *make_random_sites(rng, 150, 37.6, 55.7, 0.012),
        *make_random_sites(rng, 60, 37.6, 55.7, 0.012, kind="pizzeria"),
        *make_random_sites(rng, 80, 30.3, 59.9, 0.004, name="chain"),
        *make_random_sites(rng, 40, 12.5, 41.9, 0),
        *make_random_sites(rng, 25, 180, -41, 0.003),
        *make_random_sites(rng, 25, 0, 0, 179),
        *[
            (f"polar {degrees}", "bar", float(degrees), 90 - degrees % 3 / 2000)
            for degrees in range(-170, 180, 40)
        ],
        ("east edge", "bar", 180.0, 5.0),
        ("west edge", "bar", -180.0, 5.0),
        ("here", "kiosk", 10.0, 20.0),
        ("antipode", "kiosk", -170.1, -20.05),
        ("alone", "canteen", 1.0, 1.0),
        ("alone", "canteen", 2.0, 2.0),
        ("middle", "tie", 0.0, 0.0),
        ("b east", "tie", 1.0, 0.0),
        ("a west", "tie", -1.0, 0.0),
    ]


@pytest.mark.parametrize("fan_out", [5, 64])
def test_nearest_neighbours_match_brute_force(spark, fan_out):
    sites = make_edge_case_sites()
    null_coords_site = ("nowhere", "bar", None, None)
    actual = collect_rows(
        find_nearest_neighbours(
            make_df(spark, SITES_SCHEMA, [*sites, null_coords_site]),
            "type",
            "name",
            fan_out,
        )
    )
    expected = {
        **brute_force.nearest_competitors(sites),
        null_coords_site: (None, None),
    }
    assert len(actual) == len(expected)
    for *site, neighbour, metres in actual:
        assert (metres, neighbour) == pytest.approx(expected[tuple(site)], abs=1e-6)


def test_closest_pair_can_span_antimeridian(spark):
    bars = [
        ("b", "bar", 179.999, 0.0),
        ("a", "bar", -179.999, 0.0),
        ("c", "bar", 179.9, 0.0),
    ]
    ineligible_neighbours = [("c", "bar", 179.9001, 0.0), ("d", "pizzeria", 179.9, 0.0)]
    [pair] = collect_rows(
        find_closest_pair(
            make_df(spark, SITES_SCHEMA, bars + ineligible_neighbours), "type", "name"
        )
    )
    assert pair == pytest.approx(("a", "b", "bar", 222.639), abs=1e-3)


def test_closest_pair_uses_ellipsoidal_distance(spark):
    sites = [
        ("origin", "bar", 0.0, 0.0),
        ("east", "bar", 1.0, 0.0),
        ("north", "bar", 0.0, 1.003),
    ]
    assert collect_rows(
        find_closest_pair(make_df(spark, SITES_SCHEMA, sites), "type", "name"), "first"
    ) == [("north",)]


def test_clusters_match_brute_force(spark):
    rng = random.Random(7)
    # Two diagonal lines of points just over the distance threshold apart, and two that fall just within it at one point.
    separated = [
        ("row", "bar", 20 + n / 10**5 + offset, n / 10**5)
        for n in range(0, 120, 2)
        for offset in (0, 0.001277)
    ]
    connected = [
        ("near", "bar", 21 + n / 10**5 + offset, n / 10**5)
        for n in range(0, 120, 2)
        for offset in (0, 0.001277)
    ]
    connected.append(("bridge", "bar", 21.001005, 0.001))
    sites = (
        make_edge_case_sites()
        + make_random_sites(rng, 200, 5, 5, 0.0004)
        + separated
        + connected
    )
    assert [
        len(brute_force.brute_force_clusters(subset, 100))
        for subset in (separated, connected)
    ] == [2, 1]
    actual = collect_rows(
        with_proximity_clusters(make_df(spark, SITES_SCHEMA, sites), 100)
    )
    assert brute_force.partition(
        (row[:4], row[4]) for row in actual
    ) == brute_force.brute_force_clusters(sites, 100)


def test_cluster_distance_threshold_has_millimetre_precision(spark):
    degrees_per_metre = 1 / 111_319.490793
    sites = [
        ("a", "bar", 0.0, 0.0),
        ("b", "bar", 99.9995 * degrees_per_metre, 0.0),
        ("c", "bar", 200.0 * degrees_per_metre, 0.0),
    ]
    actual = collect_rows(
        with_proximity_clusters(make_df(spark, SITES_SCHEMA, sites), 100),
        "name",
        "cluster",
    )
    assert brute_force.partition(actual) == {frozenset("ab"), frozenset("c")}


def polygon_contains(rings, x, y):
    x, y, crossings = Fraction(x), Fraction(y), 0
    for ring in rings:
        vertices = [(Fraction(lon), Fraction(lat)) for lon, lat in ring]
        for (x1, y1), (x2, y2) in zip(vertices, vertices[1:] + vertices[:1]):
            in_edge_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(
                y1, y2
            )
            if in_edge_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
                return False
            crossings += (x1 > x) != (x2 > x) and y < y1 + (x - x1) * (y2 - y1) / (
                x2 - x1
            )
    return crossings % 2 == 1


def test_point_in_polygon_join_matches_exact_arithmetic(spark):
    rng = random.Random(8)
    areas = {
        "with a hole": [
            [(0, 0), (6, 0), (6, 6), (0, 6), (0, 0)],
            [(2, 2), (2, 4), (4, 4), (4, 2), (2, 2)],
        ],
        "two pieces, unclosed": [
            [(-4, -4), (-1, -4), (-4, -1)],
            [(5, 5), (8, 5), (8, 8)],
            [],
        ],
        "tiny": [[(0.9999, 0.9999), (1.0001, 0.9999), (1, 1.0001)]],
        "larger than the map": [[(-1e6, -1e6), (1e6, -1e6), (0, 1e6)]],
        "a point": [[(3, 3)]],
        **{
            f"tangle {n}": [
                [(rng.randint(-4, 8), rng.randint(-4, 8)) for _ in range(9)]
            ]
            for n in range(6)
        },
    }
    square = [(0, 0), (6, 0), (6, 6), (0, 6)]
    invalid_polygons = [
        None,
        [],
        [square, None],
        [[*square, None]],
        [[*square, (None, 1)]],
        [[*square, (float("nan"), 1)]],
    ]
    points = [(x / 2, y / 2) for x in range(-9, 18) for y in range(-9, 18)]
    actual = join_points_in_polygons(
        make_df(
            spark,
            "longitude double, latitude double",
            [*points, (None, 1.0), (float("nan"), 1.0)],
        ),
        make_df(
            spark,
            AREAS_SCHEMA,
            [*areas.items(), *(("unsound", rings) for rings in invalid_polygons)],
        ),
        "rings",
    )
    expected = [
        (x, y, name)
        for x, y in points
        for name, rings in areas.items()
        if polygon_contains(rings, x, y)
    ]
    assert collect_multiset(actual) == collect_multiset(expected)
