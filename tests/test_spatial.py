import random
from itertools import combinations

import pytest

from roadledger.operators.spatial import (
    find_nearest_within_radius,
    cluster_by_proximity,
)
from tests.support import row_multiset, brute_force_components, haversine_metres, table


def generate_clustered_points(rng, n_points):
    """Generate point clusters of widely varying density, including at the antimeridian, the equator and a pole."""
    points = []
    for _ in range(n_points):
        lat, lon = rng.choice(
            [(41.3, -52.2), (41.3015, -52.2), (0, 180), (90, 0), (-33, 0)]
        )
        jitter = rng.choice([0, 0.00001, 0.0006, 0.005])
        lat += rng.uniform(-jitter, jitter)
        lon += rng.uniform(-180, 180) if lat > 89 else rng.uniform(-jitter, jitter)
        points.append((min(lat, 89.99999), (lon + 180) % 360 - 180))
    return points


def test_nearest_site_matches_brute_force(any_spark):
    rng = random.Random(3)
    sites = generate_clustered_points(rng, 400)
    query_points = [*generate_clustered_points(rng, 300), (10.0, 10.0)]
    nearest = {
        point: min((haversine_metres(point, site), n) for n, site in enumerate(sites))
        for point in query_points
    }
    expected = {
        point: (pytest.approx(metres, abs=1e-6), n)
        for point, (metres, n) in nearest.items()
        if metres <= 250
    }

    matches = find_nearest_within_radius(
        table(any_spark, "lat double, lon double", query_points),
        table(
            any_spark,
            "lat double, lon double, n int",
            [(*site, n) for n, site in enumerate(sites)],
        ),
        250,
        "n",
    ).collect()
    assert 100 < len(matches) == len(expected) < len(nearest)
    assert {(row.lat, row.lon): (row.distance_m, row.n) for row in matches} == expected


def test_proximity_clusters_match_brute_force(any_spark):
    rng = random.Random(4)
    events = [
        (n, *point, 60 * rng.randrange(-40, 40) * rng.choice([1, 1, 20]))
        for n, point in enumerate(generate_clustered_points(rng, 900))
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(events, 2)
        if abs(a[3] - b[3]) <= 600 and haversine_metres(a[1:], b[1:]) <= 50
    ]
    expected = {
        (n, min(component), len(component)): 1
        for component in brute_force_components(edges)
        for n in component
    }
    events_df = table(any_spark, "n int, lat double, lon double, moment bigint", events)
    assert len(brute_force_components(edges)) > 20
    assert row_multiset(cluster_by_proximity(events_df, "n", 50, 600)) == expected


def test_distance_and_time_thresholds_are_inclusive_and_exact(spark):
    degrees_per_metre = 1 / haversine_metres((0, 0), (1, 0))
    offsets = [(0, 600), (0, 601), (49.999, 0), (50.001, 0)]
    events = []
    for n, (metres, seconds) in enumerate(offsets):
        events += [
            (2 * n, 10.0, float(n), 599),
            (2 * n + 1, 10 + metres * degrees_per_metre, float(n), 599 + seconds),
        ]
    clusters_df = cluster_by_proximity(
        table(spark, "n int, lat double, lon double, moment bigint", events),
        "n",
        50,
        600,
    )
    assert sorted(row_multiset(clusters_df, "n", "group_id")) == [
        (0, 0),
        (1, 0),
        (4, 4),
        (5, 4),
    ]
