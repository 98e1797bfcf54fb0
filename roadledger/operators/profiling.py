"""Column profiling and data quality statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadledger.operators.columns import union_all

# Log2 of the number of HyperLogLog registers. This size gives a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(
    df: DataFrame, columns: Sequence[str], *metrics: Column
) -> DataFrame:
    """Return ``column_name``, 1-based ``column_pos``, ``n_rows``, ``n_non_null`` and ``metrics`` for each column.

    Each metric is an aggregate over ``value``. All columns are profiled in one pass, by the same generated code.
    """
    counts = (count("*") - 1).alias("n_rows"), count("value").alias("n_non_null")
    return _with_column_name(
        _unpivot_columns(df, columns).groupBy("column_pos").agg(*counts, *metrics),
        columns,
    )


def count_matching_values(
    df: DataFrame, columns: Sequence[str], **predicates: Callable[[str], Column]
) -> DataFrame:
    """Count the values that match each predicate. Like :func:`profile_columns`, but without unpivoting the input."""
    column_counts = (
        struct(
            count(name).alias("n_non_null"),
            *(
                count_if(predicate(name)).alias(metric)
                for metric, predicate in predicates.items()
            ),
        )
        for name in columns
    )
    totals_df = df.agg(
        count("*").alias("n_rows"), array(*column_counts).alias("counts")
    )
    exploded_df = totals_df.select("n_rows", posexplode("counts"))
    return _with_column_name(
        exploded_df.selectExpr("pos + 1 AS column_pos", "n_rows", "col.*"), columns
    )


def count_invalid(
    df: DataFrame, columns: Sequence[str], is_valid: Column, order_by: str
) -> DataFrame:
    """Return each column's name, position, ``n_non_null``, ``n_invalid`` and ``first_invalid`` value by ``order_by``.

    ``is_valid`` is a predicate on ``value`` and may also reference ``column_pos``.
    """
    # Grouping by the invalid value first leaves only numeric aggregates, which avoids a sort-based aggregation.
    grouped = _unpivot_columns(df, columns, order_by).groupBy(
        "column_pos", when(~is_valid, col("value")).alias("invalid")
    )
    counts_df = grouped.agg(
        count("value").alias("n_values"), F.min(order_by).alias("first_seen")
    )
    totals_df = counts_df.groupBy("column_pos").agg(
        F.sum("n_values").alias("n_non_null"),
        expr("sum(nvl2(invalid, n_values, 0)) AS n_invalid"),
        expr("min_by(invalid, nvl2(invalid, first_seen, NULL)) AS first_invalid"),
    )
    return _with_column_name(totals_df, columns)


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to ``column_pos`` and ``value``, adding one null row per column so that empty columns still appear."""
    values_df = df.select(
        *id_columns,
        posexplode(array(*(f"`{name}`" for name in columns))).alias("index", "value"),
    )
    padding_df = df.sparkSession.tvf.explode(
        sequence(lit(0), lit(len(columns) - 1))
    ).toDF("index")
    return union_all([values_df, padding_df]).selectExpr(
        "index + 1 AS column_pos", "value", *id_columns
    )


def _with_column_name(profile_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return profile_df.select(
        element_at(lit(list(columns)), col("column_pos")).alias("column_name"), "*"
    )


def profile_key_uniqueness(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row comparing the number of fully non-null keys with the number of distinct keys."""
    counts_df = df.agg(
        count("*").alias("n_rows"),
        call_function("count", *key_columns).alias("n_non_null"),
        count_distinct(*key_columns).alias("n_distinct"),
    )
    n_duplicates = col("n_non_null") - col("n_distinct")
    return counts_df.select(
        lit(",".join(key_columns)).alias("key_name"),
        "*",
        n_duplicates.alias("n_repeats"),
        (n_duplicates == 0).alias("is_unique"),
    )


def estimate_distinct(column: str) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null values in fixed memory."""
    # Hash the values first because the sketch ignores empty strings.
    value_hash = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(value_hash, _SKETCH_BITS))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``column_name``, ``value`` and exact ``n_rows`` for strings found in at least ``min_share`` of the rows.

    The first pass keeps a fixed number of candidates per column, with no false negatives. The second pass counts only
    those candidates, so rare values, which may make up most of the data, are never shuffled.
    """
    freq_items_df = df.freqItems(list(columns), support=min_share / 2).toDF(*columns)
    candidates_df = freq_items_df.unpivot(
        [], list(columns), "column_name", "value"
    ).withColumn("value", explode("value"))
    values_df = df.unpivot([], list(columns), "column_name", "value")
    counts_df = (
        values_df.join(broadcast(candidates_df), ["column_name", "value"])
        .groupBy("column_name", "value")
        .count()
    )
    total_rows = df.agg(count("*")).scalar()
    return counts_df.filter(col("count") / total_rows >= min_share).withColumnRenamed(
        "count", "n_rows"
    )
