"""Crash and vehicle entity definitions and measures shared across jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, when, zeroifnull

from roadledger.datasets import CRASH_ID, CRASHES, LANDED_ARRIVAL
from roadledger.functions.geo import is_valid_lat_lon, parse_coordinate
from roadledger.functions.keys import is_valid_vehicle_id, build_record_key
from roadledger.functions.numeric import parse_count
from roadledger.functions.temporal import parse_date
from roadledger.functions.text import normalize_label_or_unknown, street_name
from roadledger.operators.columns import with_columns_no_pushdown
from roadledger.operators.duplicates import keep_first, keep_last
from roadledger.sources.landed import read_dataset

# Join key between a person and the vehicle they occupied.
OCCUPANT_KEY = (CRASH_ID, "vehicle_id")
CASUALTY_COLUMNS = {
    "n_injured": "number_of_persons_injured",
    "n_killed": "number_of_persons_killed",
}


def get_first_versions(crashes: DataFrame) -> DataFrame:
    """Deduplicate crashes, keeping the first version of each. Rows with a null ID are treated as one crash."""
    return keep_first(crashes, [CRASH_ID], LANDED_ARRIVAL.order)


def get_latest_versions(
    crashes: DataFrame,
    order: Sequence[str] = LANDED_ARRIVAL.order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate crashes, keeping the latest version of each. Rows with a null ID are treated as one crash."""
    return keep_last(crashes, [*within, CRASH_ID], order)


def read_current_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each crash for reporting, excluding rows with a null ID."""
    return get_latest_versions(
        read_dataset(spark, data_dir, CRASHES).filter(isnotnull(CRASH_ID))
    )


def with_vehicle_key(vehicles: DataFrame) -> DataFrame:
    """Add ``merge_key_vehicle``, the key shared by all duplicates of a vehicle record."""
    return vehicles.withColumn(
        "merge_key_vehicle", build_record_key(CRASH_ID, "unique_id")
    )


def first_vehicles(
    vehicles: DataFrame,
    order: Sequence[str] = LANDED_ARRIVAL.order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate vehicles, keeping the first record for each merge key."""
    return keep_first(with_vehicle_key(vehicles), [*within, "merge_key_vehicle"], order)


def get_joinable_vehicles(vehicles: DataFrame, *columns: str) -> DataFrame:
    """Select :data:`OCCUPANT_KEY` and the given columns for vehicles with a valid ID that persons can reference."""
    return vehicles.filter(is_valid_vehicle_id("unique_id")).select(
        CRASH_ID, col("unique_id").alias("vehicle_id"), *columns
    )


def has_coordinates() -> Column:
    """Return whether the raw latitude and longitude are both finite, non-zero numbers. The result is never null."""
    return isnotnull(parse_coordinate("latitude")) & isnotnull(
        parse_coordinate("longitude")
    )


def with_lat_lon(crashes: DataFrame, *, check_range: bool) -> DataFrame:
    """Add ``lat`` and ``lon`` in degrees. If either is invalid, both are null."""
    parsed = with_columns_no_pushdown(
        crashes,
        {"lat": parse_coordinate("latitude"), "lon": parse_coordinate("longitude")},
    )
    is_valid = (
        is_valid_lat_lon("lat", "lon")
        if check_range
        else isnotnull("lat") & isnotnull("lon")
    )
    return parsed.withColumns(
        {name: when(is_valid, col(name)) for name in ("lat", "lon")}
    )


def filter_geolocated(crashes: DataFrame) -> DataFrame:
    """Filter to crashes with valid, in-range coordinates, adding ``lat`` and ``lon``."""
    return with_lat_lon(crashes, check_range=True).filter("lat IS NOT NULL")


def filter_valid_dates(crashes: DataFrame) -> DataFrame:
    """Filter to crashes with a valid date, adding the parsed date as ``day`` and normalising the borough."""
    valid_crashes = with_columns_no_pushdown(
        crashes, {"day": parse_date("crash_date")}
    ).filter("day IS NOT NULL")
    return valid_crashes.withColumn("borough", normalize_label_or_unknown("borough"))


def with_intersection(crashes: DataFrame) -> DataFrame:
    """Add the sorted, normalised street names as ``street_a`` and ``street_b``. If either is missing, both are null."""
    streets = {
        "street_a": street_name("on_street_name"),
        "street_b": street_name("off_street_name"),
    }
    has_both_streets = isnotnull("street_a") & isnotnull("street_b")
    sorted_streets = {
        "street_a": when(has_both_streets, least(*streets)),
        "street_b": when(has_both_streets, greatest(*streets)),
    }
    return with_columns_no_pushdown(crashes, streets).withColumns(sorted_streets)


def with_casualties(
    crashes: DataFrame, count_columns: Mapping[str, str] = CASUALTY_COLUMNS
) -> DataFrame:
    """Add ``n_crashes`` (always 1) and the parsed count columns for aggregation. Invalid counts default to 0."""
    parsed_counts = {
        name: zeroifnull(parse_count(source_column))
        for name, source_column in count_columns.items()
    }
    return crashes.withColumns({"n_crashes": lit(1), **parsed_counts})


def sum_casualties(count_columns: Mapping[str, str] = CASUALTY_COLUMNS) -> list[Column]:
    """Return sum aggregations for the columns added by :func:`with_casualties`, aliased to the same names."""
    return [F.sum(name).alias(name) for name in ("n_crashes", *count_columns)]
