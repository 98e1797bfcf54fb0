"""Conversion of raw strings to the value types declared in the dataset registry."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column

from roadledger.functions import ColumnOrName
from roadledger.functions.numeric import parse_decimal, parse_integer
from roadledger.functions.temporal import parse_time, parse_timestamp

_PARSERS: dict[str, Callable[[ColumnOrName], Column]] = {
    "date": parse_timestamp,
    "time": parse_time,
    "decimal": parse_decimal,
    "int": partial(parse_integer, data_type="int"),
    "bigint": parse_integer,
}


def parse_as_type(text: ColumnOrName, value_type: str) -> Column:
    """Parse a string as ``value_type``, returning null if it is malformed or out of range."""
    return _PARSERS[value_type](text)
