"""Helpers for building array expressions."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    get,
    lit,
    split,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it for each use in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a large numeric array from a single literal. ``lit`` would make one JVM call per element."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def count_bounds_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the bounds less than ``value`` by binary search. Bounds must be ascending. Returns 0 for null."""
    bounds_array = constant_array(bounds, "bigint")
    steps = constant_array(
        (1 << bit for bit in reversed(range(len(bounds).bit_length()))), "int"
    )

    def advance(n_below: Column, step: Column) -> Column:
        return when(
            get(bounds_array, n_below + step - 1) < value, n_below + step
        ).otherwise(n_below)

    return aggregate(steps, lit(0), advance)
