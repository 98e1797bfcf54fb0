"""Order-dependent operators that avoid sorting an entire DataFrame or a hot key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from roadledger.functions import ColumnOrName
from roadledger.operators.skew import find_hot_keys, join_on
from roadledger.workspace import checkpoint

# Pages that end within this many rows use a top-k query, in which every task returns up to k rows.
MAX_TOP_K = 10_000


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], row_number_col: str, start: int = 1
) -> DataFrame:
    """Sort the rows and add consecutive row numbers as the first column.

    The sorted rows are checkpointed to keep partition boundaries stable. Only one row count per partition is collected
    to the driver. Tied rows land in the same partition, so end ``order_by`` with a tie-breaker column.
    """
    helper_cols = {
        "_partition": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_serial"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_row_id, n_rows in partition_stats:
        offsets[partition_id] = start - min_row_id
        start += n_rows
    row_number = col("_serial") + get(lit(offsets), "_partition")
    return sorted_df.select(row_number.alias(row_number_col), "*").drop(*helper_cols)


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_number_col: str,
) -> DataFrame:
    """Number the rows of each key from 1, using a window for regular keys and a distributed sort for hot keys."""
    hot_keys = find_hot_keys(df, keys)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    regular_df = (df.filter(~hot_keys.include(keys)) if hot_keys else df).withColumn(
        row_number_col, row_number
    )
    if not hot_keys:
        return regular_df
    hot_df = with_row_number(
        df.filter(hot_keys.include(keys)), [*keys, *order_by], row_number_col
    )
    group_starts = hot_df.groupBy(*keys).agg(F.min(row_number_col).alias("_start"))
    joined = join_on(hot_df, broadcast(group_starts), keys, nulls_equal=True)
    return regular_df.unionByName(
        joined.withColumn(row_number_col, col(row_number_col) - col("_start") + 1).drop(
            "_start"
        )
    )


def paginate(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    page_size: int,
    row_number_col: str,
    offset: int = 0,
) -> DataFrame:
    """Return ``page_size`` rows after skipping ``offset``, with the 1-based global row number as the first column."""
    if page_size < 0 or offset < 0:
        raise ValueError(
            "The size of a page and the number of rows to skip cannot be negative."
        )
    if offset + page_size > MAX_TOP_K:
        return with_row_number(df, order_by, row_number_col).filter(
            col(row_number_col).between(offset + 1, offset + page_size)
        )
    page = (
        df.orderBy(*order_by)
        .offset(offset)
        .limit(page_size)
        .coalesce(1)
        .sortWithinPartitions(*order_by)
    )
    return page.select(
        (monotonically_increasing_id() + offset + 1).alias(row_number_col), "*"
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_number_col: str
) -> DataFrame:
    """Add a per-key row number and the preceding row as the struct ``previous``, dropping each key's first row.

    Regular keys use a window. Rows of hot keys are numbered with a distributed sort and joined to their predecessors.
    """
    row_struct = struct(*df.columns)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    hot_keys = find_hot_keys(df, keys)
    lagged_df = (df.filter(~hot_keys.include(keys)) if hot_keys else df).withColumns(
        {
            row_number_col: F.row_number().over(window).cast("bigint"),
            "previous": lag(row_struct).over(window),
        }
    )
    if hot_keys:
        hot_df = with_row_number(
            df.filter(hot_keys.include(keys)), [*keys, *order_by], "_place"
        )
        group_starts = hot_df.groupBy(*keys).agg(F.min("_place").alias("_start"))
        predecessors = hot_df.select(
            (col("_place") + 1).alias("_place"), row_struct.alias("previous")
        )
        lagged_df = lagged_df.unionByName(
            join_on(hot_df, broadcast(group_starts), keys, nulls_equal=True)
            .join(predecessors, "_place")
            .withColumn(row_number_col, col("_place") - col("_start") + 1)
            .drop("_place", "_start")
        )
    return lagged_df.filter(col(row_number_col) > 1)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Compute ``n_rows`` and the exact median of each column per group. The columns must not contain nulls.

    Spark's built-in median holds all of a group's values in memory. This instead selects the middle rows after a sort,
    which can spill to disk. For hot keys, a quantile sketch narrows the values to the 1% around the median, and only
    those go through a distributed sort, with ``tie_breaker`` spreading equal values across partitions.
    """
    hot_keys = find_hot_keys(df, keys)
    window = Window.partitionBy(*keys)
    row_numbers = {
        f"_place_{name}": F.row_number().over(window.orderBy(name)) for name in columns
    }
    regular_df = df.filter(~hot_keys.include(keys)) if hot_keys else df
    regular_df = regular_df.withColumns(
        {"_size": count("*").over(window), **row_numbers}
    )

    def middle_value_or_null(name: str) -> Column:
        return when(
            F.abs(col(f"_place_{name}") - (col("_size") + 1) / 2) < 1, col(name)
        )

    medians = regular_df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        *(avg(middle_value_or_null(name)).alias(name) for name in columns),
    )
    if not hot_keys:
        return medians

    hot_values = df.filter(hot_keys.include(keys)).unpivot(
        [*keys, tie_breaker], list(columns), "_column", "_value"
    )
    group_keys = [*keys, "_column"]

    def join_group_stats(values_df: DataFrame, stats_df: DataFrame) -> DataFrame:
        return join_on(
            values_df, broadcast(checkpoint(stats_df)), group_keys, nulls_equal=True
        )

    median_bounds = percentile_approx("_value", [0.495, 0.505]).alias("_bracket")
    hot_values = join_group_stats(
        hot_values,
        hot_values.groupBy(*group_keys).agg(count("*").alias("n_rows"), median_bounds),
    )
    candidates = checkpoint(
        hot_values.filter("_value BETWEEN _bracket[0] AND _bracket[1]")
    )
    counts_below = hot_values.groupBy(*group_keys).agg(
        expr("count_if(_value < _bracket[0]) AS _n_below")
    )
    ranked = join_group_stats(
        with_row_number_per_key(
            candidates, group_keys, ["_value", tie_breaker], "_place"
        ),
        counts_below,
    )
    middle_rows = ranked.filter("abs(_n_below + _place - (n_rows + 1) / 2) < 1")
    return medians.unionByName(
        middle_rows.groupBy(*keys, "n_rows")
        .pivot("_column", list(columns))
        .avg("_value")
    )
