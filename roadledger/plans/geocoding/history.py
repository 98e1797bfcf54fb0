"""Impute missing locations and validate geocoder results from geolocated crashes, without using geocoder quota."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from roadledger.datasets import CRASH_ID
from roadledger.functions.geo import distance_m, is_valid_lat_lon
from roadledger.functions.text import normalize_label
from roadledger.operators.ordering import compute_exact_medians
from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.operators.spatial import find_nearest_within_radius
from roadledger.plans.entities import (
    read_current_crashes,
    filter_geolocated,
    with_intersection,
    with_lat_lon,
)
from roadledger.plans.geocoding.service import parse_answered_calls
from roadledger.sources.landed import read_geocoder_calls
from roadledger.workspace import checkpoint, run_concurrently

_INTERSECTION_COLUMNS = ["street_a", "street_b"]
_COORDINATE_COLUMNS = ["lat", "lon"]


def coordinates_from_intersection_history(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Impute missing or unusable coordinates with the median position of other crashes at the same intersection."""
    crashes = with_intersection(
        with_lat_lon(read_current_crashes(spark, data_dir), check_range=False)
    )
    crashes = checkpoint(
        crashes.select(CRASH_ID, "row_no", *_INTERSECTION_COLUMNS, *_COORDINATE_COLUMNS)
    )
    reference_df = crashes.filter("lat IS NOT NULL AND street_a IS NOT NULL")
    intersection_medians = compute_exact_medians(
        reference_df, _INTERSECTION_COLUMNS, _COORDINATE_COLUMNS, "row_no"
    )
    missing_coordinates_df = crashes.filter("lat IS NULL").drop(*_COORDINATE_COLUMNS)
    return salted_join(
        missing_coordinates_df,
        intersection_medians,
        _INTERSECTION_COLUMNS,
        "left",
        spread_by=["row_no"],
    ).selectExpr(
        CRASH_ID,
        "zeroifnull(n_rows) AS n_donors",
        "lat AS filled_lat",
        "lon AS filled_lon",
    )


def borough_from_nearest_crash(
    spark: SparkSession, data_dir: str, *, radius_m: float = 250
) -> DataFrame:
    """Impute missing boroughs of geolocated crashes from the nearest crash with a borough within ``radius_m``."""
    crashes = filter_geolocated(read_current_crashes(spark, data_dir))
    crashes = checkpoint(
        crashes.select(
            CRASH_ID,
            "row_no",
            *_COORDINATE_COLUMNS,
            normalize_label("borough").alias("filled_borough")
        )
    )
    missing_borough_df = crashes.filter("filled_borough IS NULL").select(
        CRASH_ID, *_COORDINATE_COLUMNS
    )
    reference_df = crashes.filter("filled_borough IS NOT NULL").drop(CRASH_ID)
    nearest_df, hot_keys = run_concurrently(
        spark,
        lambda: find_nearest_within_radius(
            missing_borough_df, reference_df, radius_m, "row_no"
        ),
        lambda: find_hot_keys(missing_borough_df, _COORDINATE_COLUMNS),
    )
    imputed_df = salted_join(
        missing_borough_df,
        nearest_df,
        _COORDINATE_COLUMNS,
        "left",
        spread_by=[CRASH_ID],
        hot=hot_keys,
    )
    return imputed_df.select(CRASH_ID, "filled_borough", "distance_m")


def geocoder_plausibility_check(
    spark: SparkSession, data_dir: str, *, tolerance_m: float = 3000
) -> DataFrame:
    """Flag geocoder results more than ``tolerance_m`` from the median crash position in the requested zip code."""

    def compute_zip_medians() -> DataFrame:
        crashes = filter_geolocated(read_current_crashes(spark, data_dir)).withColumn(
            "zip_code", trim("zip_code")
        )
        crashes_with_zip = checkpoint(
            crashes.filter("zip_code <> ''").select(
                "zip_code", "row_no", *_COORDINATE_COLUMNS
            )
        )
        medians = compute_exact_medians(
            crashes_with_zip, ["zip_code"], _COORDINATE_COLUMNS, "row_no"
        )
        return medians.selectExpr("zip_code", "lat AS centre_lat", "lon AS centre_lon")

    calls = parse_answered_calls(read_geocoder_calls(spark, data_dir))
    zip_medians, geocoder_results = run_concurrently(
        spark,
        compute_zip_medians,
        lambda: checkpoint(
            calls.select("call_id", trim("zip_code").alias("zip_code"), "pair.*")
        ),
    )
    joined_df = salted_join(
        geocoder_results.filter(is_valid_lat_lon("lat", "lon")),
        zip_medians,
        ["zip_code"],
        "left",
        spread_by=["call_id"],
    )
    distance = distance_m(*map(col, ("lat", "lon", "centre_lat", "centre_lon")))
    return joined_df.select("call_id", distance.alias("distance_m")).withColumn(
        "suspect", col("distance_m") > tolerance_m
    )
