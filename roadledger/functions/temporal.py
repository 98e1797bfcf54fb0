"""Date and time helpers. All values are timezone-naive local times; a time of day is a timestamp on a fixed date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    date_format,
    from_json,
    get,
    lit,
    timestamp_diff,
    to_date,
    to_json,
    to_timestamp_ntz,
    trim,
    typeof,
    unix_date,
    when,
    year,
)

from roadledger.functions import ColumnOrName
from roadledger.functions.arrays import bind_once
from roadledger.functions.text import matches_pattern

DayParts = Mapping[str, tuple[int, int]]

# Inclusive start and end hour of each day part.
DAY_PARTS: DayParts = {
    "Night": (23, 6),
    "Morning": (7, 10),
    "Midday": (11, 13),
    "Afternoon": (14, 18),
    "Evening": (19, 22),
}
# Coarser buckets, for comparison with exports that label all non-night hours as morning.
NIGHT_AND_MORNING: DayParts = {"Night": (23, 6), "Morning": (7, 22)}

# Formatting uses the session time zone, so this date was chosen to have no DST or offset transition in any zone.
_REFERENCE_DATE = "2001-01-10"
_ISO_DATE_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{3})?)?"
)
_MINUTES_SECONDS_PATTERN = r":[0-5][0-9](?::[0-5][0-9])?"
_TIME_24H_PATTERN = rf"(?:[01]?[0-9]|2[0-3]){_MINUTES_SECONDS_PATTERN}"
_TIME_12H_PATTERN = rf"(?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AaPp][Mm]"


def parse_timestamp(text: ColumnOrName, other_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd['T'HH:mm:ss[.SSS]]``, falling back to the given Spark datetime patterns.

    Returns null for unrecognised formats and invalid dates. Date and timestamp columns are passed through.
    """
    already_parsed = typeof(text).isin("date", "timestamp", "timestamp_ntz")
    iso_ts = when(
        already_parsed | matches_pattern(text, _ISO_DATE_PATTERN),
        trim(text).try_cast("timestamp_ntz"),
    )
    return coalesce(
        iso_ts, *(_parse_with_pattern(trim(text), pattern) for pattern in other_formats)
    )


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse a timestamp with the given pattern, returning null if it does not match.

    Avoids ``try_to_timestamp``, which raises on input that only Spark's lenient legacy parser accepts.
    """
    json_text = to_json(create_map(lit("value"), text))
    parsed = from_json(
        json_text, "value timestamp_ntz", {"timestampNTZFormat": pattern}
    )["value"]
    return bind_once(parsed, lambda ts: when(year(ts).between(1, 9999), ts))


def parse_date(text: ColumnOrName, other_formats: Sequence[str] = ()) -> Column:
    """Parse with :func:`parse_timestamp` and return the date part."""
    return to_date(parse_timestamp(text, other_formats))


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``H:mm[:ss]`` or case-insensitive ``h:mm[:ss] AM/PM``. Anything else, including ``24:00``, becomes null."""
    ts_text = concat(lit(f"{_REFERENCE_DATE} "), trim(text))
    return when(
        matches_pattern(text, _TIME_24H_PATTERN), ts_text.try_cast("timestamp_ntz")
    ).when(
        matches_pattern(text, _TIME_12H_PATTERN),
        to_timestamp_ntz(ts_text, lit("yyyy-MM-dd h:mm[:ss] a")),
    )


def format_time(time: ColumnOrName, pattern: str = "HH:mm:ss") -> Column:
    """Format a time of day with a Spark datetime pattern."""
    return date_format(time, pattern)


def to_epoch_seconds(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine a date and a time of day into seconds since the Unix epoch."""
    seconds_since_midnight = timestamp_diff(
        "SECOND", lit(_REFERENCE_DATE).cast("timestamp_ntz"), time
    )
    return unix_date(date).cast("bigint") * (24 * 3600) + seconds_since_midnight


def get_day_part(time: ColumnOrName, day_parts: DayParts = DAY_PARTS) -> Column:
    """Return the name of the day part that contains ``time``, or null if no part covers that hour."""
    part_by_hour: list[str | None] = [None] * 24
    for name, (start_hour, end_hour) in day_parts.items():
        if not (0 <= start_hour < 24 and 0 <= end_hour < 24):
            raise ValueError(f"The hours of {name} must lie between 0 and 23.")
        for hour in range(start_hour, start_hour + (end_hour - start_hour) % 24 + 1):
            if part_by_hour[hour % 24]:
                raise ValueError(
                    f"Hour {hour % 24} belongs to both {part_by_hour[hour % 24]} and {name}."
                )
            part_by_hour[hour % 24] = name
    return get(lit(part_by_hour), F.hour(time))


def format_year_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def format_month_name(date: ColumnOrName) -> Column:
    """Return the full English month name of a date."""
    return date_format(date, "MMMM")
