"""Reduce shuffle size by packing many short string columns into one.

Spark stores an eight-byte offset for every string in a row and pads the string to a multiple of eight bytes. For short
labels this overhead exceeds the data itself and compresses poorly. Concatenating them incurs it only once per row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    is_valid_utf8,
    split,
    when,
)

_SEPARATOR, _NULL = "\x1f", "\x1e"


def apply_with_packed_columns(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``transform`` with the string columns not in ``keep`` packed into one value, then unpack them.

    ``transform`` may shuffle, sort, filter or deduplicate rows, but must not change the columns. Packing is lossless:
    rows that would not round-trip as a delimited string fall back to an array.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep
    ]
    if len(string_cols) < 2:
        return transform(df)
    other_cols = [name for name in df.columns if name not in string_cols]

    concatenated = df.select(
        *other_cols, array(*string_cols).alias("_values")
    ).withColumns(
        {
            "_joined": array_join("_values", _SEPARATOR, _NULL),
            "_bare": array_join("_values", ""),
        }
    )
    has_reserved_chars = col("_bare").contains(_SEPARATOR) | col("_bare").contains(
        _NULL
    )
    packed = concatenated.withColumn(
        "_splits", ~has_reserved_chars & is_valid_utf8("_joined")
    ).select(
        *other_cols,
        when(col("_splits"), col("_joined")).alias("_joined"),
        when(~col("_splits"), col("_values")).alias("_values"),
    )

    split_values = F.transform(
        split("_joined", _SEPARATOR), lambda value: when(value != _NULL, value)
    )
    transformed = transform(packed).withColumn(
        "_values", coalesce("_values", split_values)
    )
    unpacked_cols = {
        name: get("_values", index).alias(name)
        for index, name in enumerate(string_cols)
    }
    return transformed.select(*(unpacked_cols.get(name, name) for name in df.columns))
