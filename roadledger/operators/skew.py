"""Skew-resistant joins and aggregations for data where one key holds a large share of the rows.

Spark's adaptive skew join optimization cannot split the nullable side of an outer join, or a join whose other side was
just aggregated. Both plans are common here, so hot keys are salted explicitly. Hot key detection affects only how rows
are partitioned, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    equal_null,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from roadledger.session import (
    BROADCAST_MAX_ROWS,
    HOT_KEY_MIN_ROWS,
    ROWS_PER_TASK,
    get_shuffle_partitions,
)

_SALT_COLUMN = "_salt"
# Each salt bucket holds at most a quarter of an average shuffle partition.
_SALTS_PER_PARTITION = 4
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLE_HITS = 50
# Assumed ratio of a table's actual size to the optimizer's estimate, which is based on compressed file sizes.
_EXPANSION = 20


@dataclass(frozen=True)
class HotKeys:
    """Maps the hash of each hot key to the number of salt buckets its rows are distributed across."""

    salts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.salts)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return xxhash64(*keys).isin(*self.salts)

    def n_salts(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        salts_by_hash = map_from_arrays(
            lit(list(self.salts)), lit(list(self.salts.values()))
        )
        return when(self.include(keys), salts_by_hash[xxhash64(*keys)]).otherwise(1)


NO_HOT_KEYS = HotKeys({})


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys would overload a task.

    At most a few keys per shuffle partition can be that large, which bounds the data collected to the driver.
    """
    spark = df.sparkSession
    df = df.select(*keys)
    if _fits_in_one_task(df):
        return NO_HOT_KEYS
    min_rows = HOT_KEY_MIN_ROWS.value(spark)
    fraction = min(1.0, _SAMPLE_HITS / min_rows)
    max_keys = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    hashes_df = df.sample(fraction, seed=0).select(xxhash64(*keys).alias("key_hash"))
    counts = dict(
        hashes_df.rollup("key_hash").count().orderBy(desc("count")).take(max_keys + 1)
    )
    rows_per_salt = max(min_rows * fraction, counts.pop(None, 0) / max_keys)
    return HotKeys(
        {
            key_hash: math.ceil(count / rows_per_salt)
            for key_hash, count in counts.items()
            if count > rows_per_salt
        }
    )


def _fits_in_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, in which case it cannot overload a task or need sampling."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes * _EXPANSION
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_scan(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Repartition a file scan that would leave most cores idle. Larger scans are not shuffled.

    Text compresses so well that even one small file can be expensive to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *spread_by)
        if 2 * df.rdd.getNumPartitions() < n_cores
        else df
    )


def count_rows(*dfs: DataFrame) -> int:
    """Return the total row count of the given DataFrames."""
    return reduce(DataFrame.union, (df.select() for df in dfs)).count()


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count that uses every core and keeps partition size bounded as the input grows."""
    spark = dfs[0].sparkSession
    return max(
        math.ceil(count_rows(*dfs) / ROWS_PER_TASK.value(spark)),
        spark.sparkContext.defaultParallelism,
    )


def reduce_in_partitions(
    df: DataFrame, key: Column, reducer: Callable[[DataFrame], DataFrame], tasks: int
) -> DataFrame:
    """Apply ``reducer``, which must reduce each ``key`` independently, across ``tasks`` partitions.

    By default, one task holds all the keys of a file split before the shuffle, and a fixed share of all keys after it.
    Map-side aggregation only pays off for hot keys, so all other rows are repartitioned first.
    """
    hot_keys = find_hot_keys(df.select(key.alias("key")), ["key"])
    if not hot_keys:
        return reducer(df.repartition(tasks, key))
    is_hot = hot_keys.include([key])
    return reducer(df.filter(~is_hot).repartition(tasks, key)).union(
        reducer(df.filter(is_hot))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within the limit. Larger ones are shuffled.

    The count evaluates the DataFrame, so pass one that is already materialized.
    """
    return (
        broadcast(df) if df.count() <= BROADCAST_MAX_ROWS.value(df.sparkSession) else df
    )


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join on key columns present in both DataFrames, optionally with null-safe equality."""
    if not nulls_equal:
        return left_df.join(right_df, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys),
        [equal_null(key, right_key) for key, right_key in right_keys.items()],
        how,
    )
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    nulls_equal: bool = False,
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to ``lookup_df``, which has at most a few rows per key.

    ``how`` is inner, left, right, semi or anti, with ``skewed_df`` as the left side. Hot keys are salted with the hash
    of ``spread_by``, so the salt is deterministic across task retries. Pass ``hot`` if the hot keys are already known,
    or are cheaper to find upstream of ``skewed_df``.

    ``tasks`` forces a sort-merge join with that many partitions, so neither side is broadcast. Pass it if ``lookup_df``
    grows with the input: IDs compress so well that the optimizer mistakes millions of them for a small table.
    """

    def join(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
        if tasks:
            left_df = left_df.repartition(tasks, *on).hint("merge")
            right_df = right_df.repartition(tasks, *on)
        return join_on(left_df, right_df, on, how, nulls_equal=nulls_equal)

    if how not in ("inner", "left", "right", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    hot = find_hot_keys(skewed_df, keys) if hot is None else hot
    if not hot:
        return join(skewed_df, lookup_df, keys)

    if skewed_df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise ValueError(
            "Both sides need the same key types, or their hashes would not agree."
        )
    n_salts = hot.n_salts(keys)
    skewed_df = skewed_df.withColumn(_SALT_COLUMN, pmod(F.hash(*spread_by), n_salts))
    if how == "right":
        # An unmatched replica would produce an extra output row, so replicate only for the salts in use.
        used_salts_df = (
            skewed_df.filter(hot.include(keys)).select(*keys, _SALT_COLUMN).distinct()
        )
        lookup_df = join_on(
            lookup_df, broadcast(used_salts_df), keys, "left", nulls_equal=nulls_equal
        ).fillna({_SALT_COLUMN: 0})
    else:
        lookup_df = lookup_df.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
        )
    return join(skewed_df, lookup_df, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *,
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add each group's aggregates to its rows, keeping only the groups that satisfy ``having``.

    Null keys form a group. A window would put a whole group in one partition, so aggregates are joined back instead.
    """
    totals_df = df.groupBy(*keys).agg(*aggregates)
    if having is not None:
        totals_df = totals_df.filter(having)
    return salted_join(df, totals_df, keys, spread_by=spread_by, nulls_equal=True)
