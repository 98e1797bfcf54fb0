"""K-means clustering of crash locations into compact zones."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    try_element_at,
)

from roadledger.datasets import CRASH_ID
from roadledger.operators.ordering import compute_exact_medians
from roadledger.plans.entities import read_current_crashes, filter_geolocated
from roadledger.workspace import checkpoint

Centroid = tuple[float, float]

# Crashes further than this from the median position are treated as outside the city.
CITY_RADIUS_DEGREES = 1.0
_SEED_CELLS_PER_DEGREE = 256
# Convergence tolerance: stop once a centroid update would lower the total squared distance by at most this fraction.
_MIN_GAIN = 0.005


def fit_centroids(points: DataFrame, n_zones: int, lon_scale: float) -> list[Centroid]:
    """Return up to ``n_zones`` sorted centroids, each with at least one assigned point.

    Most k-means iterations run on a grid of weighted cells, whose size does not grow with the data. Full passes over
    the points then refine the centroids, and split zones while there are too few. One or two passes usually suffice.
    """
    centroids = _init_centroids(points, n_zones, lon_scale)
    while True:
        zones = _summarise_zones(assign_zones(points, centroids, lon_scale)).collect()
        cost_reduction = sum(
            zone.n_points
            * (
                (zone.lat - zone.centre_lat) ** 2
                + ((zone.lon - zone.centre_lon) * lon_scale) ** 2
            )
            for zone in zones
        )
        split_candidates = sorted(
            (zone for zone in zones if zone.cost > 0), key=lambda zone: -zone.cost
        )
        new_centroids = [
            (zone.far_lat, zone.far_lon)
            for zone in split_candidates[: n_zones - len(zones)]
        ]
        if not new_centroids and cost_reduction <= _MIN_GAIN * sum(
            zone.cost for zone in zones
        ):
            return sorted((zone.centre_lat, zone.centre_lon) for zone in zones)
        centroids = sorted({*((zone.lat, zone.lon) for zone in zones), *new_centroids})


def _summarise_zones(assignments: DataFrame) -> DataFrame:
    """Return one row per non-empty zone, with its point count, cost, mean position and farthest point."""
    aggregations = [
        count("*").alias("n_points"),
        F.sum("squared_distance").alias("cost"),
    ]
    for axis in ("lat", "lon"):
        # Clamp the mean so that floating-point error cannot shift it when all points are identical.
        aggregations.append(
            least(greatest(avg(axis), F.min(axis)), F.max(axis)).alias(axis)
        )
        aggregations.append(max_by(axis, "squared_distance").alias(f"far_{axis}"))
    return assignments.groupBy("centre_lat", "centre_lon").agg(*aggregations)


def _init_centroids(
    points: DataFrame, n_zones: int, lon_scale: float
) -> list[Centroid]:
    position = array_to_vector(array(avg("lat"), avg("lon") * lon_scale))
    grid = points.groupBy(
        *(floor(col(axis) * _SEED_CELLS_PER_DEGREE) for axis in ("lat", "lon"))
    )
    cells = checkpoint(
        grid.agg(position.alias("features"), count("*").alias("weight")).select(
            "features", "weight"
        )
    )
    seeds = [cell.features for cell in cells.take(n_zones + 1)]
    if 1 < n_zones < len(seeds):
        seeds = (
            KMeans(k=n_zones, weightCol="weight", seed=0).fit(cells).clusterCenters()
        )
    return sorted(
        {(float(lat), float(lon) / lon_scale) for lat, lon in seeds[:n_zones]}
    )


def assign_zones(
    points: DataFrame, centroids: list[Centroid], lon_scale: float
) -> DataFrame:
    """Add the 1-based ``zone_no`` of the nearest centroid, its coordinates and the ``squared_distance`` to it."""
    distances_sql = ", ".join(
        f"pow(lat - {lat!r}D, 2) + pow((lon - {lon!r}D) * {lon_scale!r}D, 2)"
        for lat, lon in centroids
    )
    lats, lons = (
        lit([centroid[axis] for centroid in centroids]).cast("array<double>")
        for axis in (0, 1)
    )
    return (
        points.withColumn(
            "distances", expr(f"array({distances_sql})").cast("array<double>")
        )
        .withColumn("squared_distance", array_min("distances"))
        .withColumn("zone_no", expr("int(array_position(distances, squared_distance))"))
        .withColumns(
            {
                "centre_lat": try_element_at(lats, "zone_no"),
                "centre_lon": try_element_at(lons, "zone_no"),
            }
        )
        .drop("distances")
    )


def crash_zone_centres(
    spark: SparkSession, data_dir: str, *, n_zones: int = 20
) -> DataFrame:
    """Cluster the crashes located in the city into compact zones, and return each with its zone and centroid."""
    points = checkpoint(
        filter_geolocated(read_current_crashes(spark, data_dir)).select(
            CRASH_ID, "lat", "lon"
        )
    )
    median = compute_exact_medians(
        points.withColumn("city", lit(0)), ["city"], ["lat", "lon"], CRASH_ID
    ).first()
    centroids, lon_scale = [], 1.0
    if median:
        offset = greatest(
            F.abs(col("lat") - median.lat), F.abs(col("lon") - median.lon)
        )
        points = points.filter(offset <= CITY_RADIUS_DEGREES)
        lon_scale = math.cos(math.radians(median.lat))
        centroids = fit_centroids(points, n_zones, lon_scale)
    return assign_zones(points, centroids, lon_scale).drop("squared_distance")
