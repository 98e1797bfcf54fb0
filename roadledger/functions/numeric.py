"""Strict numeric parsing. Surrounding ASCII spaces are ignored; malformed or out-of-range values become null."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, get, trim, when

from roadledger.functions import ColumnOrName
from roadledger.functions.text import matches_pattern

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
MAX_AGE = 120


def parse_decimal(text: ColumnOrName, *, reject: Sequence[float] = ()) -> Column:
    """Parse a finite double that is not in ``reject``. Unlike a cast, this rejects ``NaN``, ``1d`` and hexadecimal."""
    # Filter a single-element array so the string is parsed once, rather than once per comparison with a rejected value.
    parsed_array = array(_cast_if_matches(text, DECIMAL_PATTERN, "double"))
    return get(reduce(array_remove, (math.inf, -math.inf, *reject), parsed_array), 0)


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer consisting of an optional sign followed by digits."""
    return _cast_if_matches(text, "[+-]?[0-9]+", data_type)


def parse_count(text: ColumnOrName) -> Column:
    """Parse an unsigned count of one to nine digits."""
    return _cast_if_matches(text, "[0-9]{1,9}", "bigint")


def parse_age(text: ColumnOrName) -> Column:
    """Parse an age in years. Returns null for negative numbers, birth years and sentinel values such as 999."""
    age = _cast_if_matches(text, "[0-9]+", "int")
    return when(age <= MAX_AGE, age)


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(matches_pattern(text, pattern), trim(text).try_cast(data_type))
