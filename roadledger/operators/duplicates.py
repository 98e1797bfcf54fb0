"""Duplicate detection and deduplication by key. Null keys compare equal unless documented otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number, struct

from roadledger.functions import ColumnOrName
from roadledger.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_totals,
)


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique appears in more than one row."""


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``row_number_col``.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(row_number_col, row_number().over(window)).filter(
        f"{row_number_col} <= {n:d}"
    )


def keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the entire earliest row."""
    return top_n_per_key(df, keys, order_by, 1, "_copy_no").drop("_copy_no")


def keep_last(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire latest row. Its nulls are not filled from earlier rows."""
    return keep_first(df, keys, [desc(name) for name in order_by])


def find_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows with a duplicate key. ``is_first`` marks the earliest occurrence of each key."""
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    aggregates = [count("*").alias("_copies"), F.min(sort_key).alias("_earliest")]
    duplicates = with_group_totals(
        df, keys, aggregates, spread_by=order_by, having=col("_copies") > 1
    )
    return duplicates.withColumn("is_first", sort_key == col("_earliest")).drop(
        "_copies", "_earliest"
    )


def count_keys_per_page(
    df: DataFrame, key: str, page_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per key and page, with ``n_rows``, ``within_page`` and ``seen_before``.

    ``within_page`` is true if the key is duplicated within the page, and ``seen_before`` if it appears in an earlier
    page. ``seen_before`` is always false for null keys.
    """
    hot_keys = find_hot_keys(df, [key]) if hot_keys is None else hot_keys
    key_counts = df.groupBy(key, page_col).agg(count("*").alias("n_rows"))
    page_ranges = df.groupBy(key).agg(
        F.min(page_col).alias("_first_page"), F.max(page_col).alias("_last_page")
    )
    multi_page_keys = page_ranges.filter("_first_page < _last_page")
    return salted_join(
        key_counts, multi_page_keys, [key], "left", spread_by=[page_col], hot=hot_keys
    ).select(
        key,
        page_col,
        "n_rows",
        (col("n_rows") > 1).alias("within_page"),
        coalesce(col(page_col) > col("_first_page"), lit(False)).alias("seen_before"),
    )


def find_page_duplicates(
    df: DataFrame, key: str, page_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return rows whose key is duplicated within their page or appears in an earlier page.

    The result includes the flags from :func:`count_keys_per_page`. Unlike :func:`find_duplicates`, this excludes a
    key's first occurrence if it is unique within its page.
    """
    hot_keys = find_hot_keys(df, [key])
    duplicate_keys = (
        count_keys_per_page(df, key, page_col, hot_keys)
        .filter("within_page OR seen_before")
        .drop("n_rows")
    )
    # A key can only be hot within one page if it is hot overall.
    hot_page_keys = find_hot_keys(df, [key, page_col]) if hot_keys else hot_keys
    return salted_join(
        df,
        duplicate_keys,
        [key, page_col],
        spread_by=order_by,
        nulls_equal=True,
        hot=hot_page_keys,
    )


def require_unique(df: DataFrame, key: str, within: Sequence[str] = ()) -> None:
    """Raise :class:`DuplicateKeyError` with an example value if ``key`` is not unique in each ``within`` group."""
    require_unique_counts(df.groupBy(*within, key).count(), key, "count")


def require_unique_counts(key_counts: DataFrame, key: str, count_col: str) -> None:
    """Like :func:`require_unique`, for pre-aggregated input where ``count_col`` holds the row count of each key."""
    duplicate = (
        key_counts.filter(col(count_col) > 1)
        .select(key, count_col)
        .orderBy(key)
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"{key} must be unique, but {duplicate[0]!r} is held by {duplicate[1]} rows."
        )
