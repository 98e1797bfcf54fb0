"""String keys for identifying vehicles and joining persons to them. Ids in keys are never trimmed or cast."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    substring_index,
    trim,
    when,
)

from roadledger.functions import ColumnOrName
from roadledger.functions.text import is_blank

# Sentinels for a null id within a key, and for "no vehicle".
NULL_ID = "nan"
NULL_VEHICLE_ID = "NULL"

MIN_PHYSICAL_ID_LENGTH = 4


def format_id(identifier: ColumnOrName) -> Column:
    """Format an id for use in a key, replacing null with ``NULL_ID``."""
    return coalesce(identifier, lit(NULL_ID))


def build_record_key(crash_id: ColumnOrName, record_id: ColumnOrName) -> Column:
    """Build the ``{crash}_{record}`` key used to deduplicate vehicle records."""
    return concat_ws("_", format_id(crash_id), format_id(record_id))


def build_crash_group_key(crash_id: ColumnOrName) -> Column:
    """Build a grouping key shared by crash ids whose record keys can collide, such as 1 and 1_2, or null and "nan"."""
    return substring_index(format_id(crash_id), "_", 1)


def normalize_vehicle_id(vehicle_id: str) -> Column:
    """Return the id used to join persons to vehicles, replacing null or blank ids with the string ``NULL``."""
    return when(~is_blank(vehicle_id), col(vehicle_id)).otherwise(NULL_VEHICLE_ID)


def build_merge_key(crash_id: ColumnOrName, vehicle_id: str) -> Column:
    """Build the ``{crash}_{normalized vehicle id}`` join key between persons and the crash-vehicle table."""
    return build_record_key(crash_id, normalize_vehicle_id(vehicle_id))


def is_valid_vehicle_id(vehicle_id: str) -> Column:
    """Check whether an id can reference a vehicle, meaning it is not null, blank or the string ``NULL``."""
    return normalize_vehicle_id(vehicle_id) != NULL_VEHICLE_ID


def physical_vehicle(vehicle_id: ColumnOrName) -> Column:
    """Return the space-trimmed physical vehicle id, or null for the short slot numbers in legacy records."""
    trimmed = trim(vehicle_id)
    return when(length(trimmed) >= MIN_PHYSICAL_ID_LENGTH, trimmed)
