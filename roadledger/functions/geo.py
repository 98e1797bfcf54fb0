"""Coordinate parsing, validation and distance calculation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    lit,
    radians,
    regexp_extract,
    rlike,
    sin,
    sqrt,
    struct,
    when,
)

from roadledger.functions import ColumnOrName
from roadledger.functions.numeric import DECIMAL_PATTERN, parse_decimal

EARTH_RADIUS_M = 6_371_000.0

_COORDINATE_PATTERN = rf"\s*+({DECIMAL_PATTERN}|None)\s*+"
_COORDINATE_PAIR_PATTERN = rf"\A\s*+(?:\({_COORDINATE_PATTERN},{_COORDINATE_PATTERN}\)|{_COORDINATE_PATTERN},{_COORDINATE_PATTERN})\s*+\z"


def parse_coordinate(text: ColumnOrName) -> Column:
    """Parse a coordinate in degrees. Returns null if invalid or zero, the source's sentinel for an unknown location."""
    return parse_decimal(text, reject=[0.0])


def is_valid_lat_lon(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether latitude and longitude are both in range."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def parse_coordinate_pair(text: ColumnOrName) -> Column:
    """Parse ``(lat, lon)``, with optional parentheses, into a struct.

    A literal ``None`` makes only the corresponding field null. Any other invalid input returns a null struct.
    """
    lat_text, lon_text = (
        regexp_extract(
            text, rf"\A\s*+\(?{_COORDINATE_PATTERN},{_COORDINATE_PATTERN}", group
        )
        for group in (1, 2)
    )
    lat = parse_decimal(lat_text)
    lon = parse_decimal(lon_text)
    both_valid = (lat.isNotNull() | (lat_text == "None")) & (
        lon.isNotNull() | (lon_text == "None")
    )
    return when(
        rlike(text, lit(_COORDINATE_PAIR_PATTERN)) & both_valid,
        struct(lat.alias("lat"), lon.alias("lon")),
    )
