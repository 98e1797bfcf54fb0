import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    spark_partition_id,
    xxhash64,
)

from roadledger.operators.duplicates import keep_first
from roadledger.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_on,
    reduce_in_partitions,
    salted_join,
    with_group_totals,
)
from tests.support import row_multiset, table


def make_skewed_df(spark):
    keys = (
        ["hot"] * 200 + [None] * 100 + ["orphan"] * 100 + [str(n) for n in range(200)]
    )
    return table(spark, "key string, n int", list(zip(keys, range(600))))


@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "right", "semi", "anti"])
def test_salted_join_matches_unsalted_join(tight_spark, how, nulls_equal):
    left_df = make_skewed_df(tight_spark)
    right_df = table(
        tight_spark,
        "key string, m int",
        [("hot", 1), ("hot", 2), (None, 3), ("5", 4), ("childless", 5)],
    )
    salted_df = salted_join(
        left_df, right_df, ["key"], how, spread_by=["n"], nulls_equal=nulls_equal
    )
    assert row_multiset(salted_df) == row_multiset(
        join_on(left_df, right_df, ["key"], how, nulls_equal=nulls_equal)
    )


def test_outer_join_is_correct_with_misidentified_hot_keys(tight_spark):
    left_df = table(tight_spark, "key string, n int", [("a", 1)])
    right_df = table(tight_spark, "key string", [("a",), ("b",), (None,)])
    false_hot_keys = HotKeys(
        {key_hash: 9 for (key_hash,) in right_df.select(xxhash64("key")).collect()}
    )
    joined_df = salted_join(
        left_df, right_df, ["key"], "right", spread_by=["n"], hot=false_hot_keys
    )
    assert row_multiset(joined_df) == {("a", 1): 1, ("b", None): 1, (None, None): 1}


def test_only_keys_above_row_threshold_are_hot(spark, tight_spark):
    assert not find_hot_keys(make_skewed_df(spark), ["key"])
    assert not find_hot_keys(
        spark.range(1_000_000).selectExpr("id % 100 AS key"), ["key"]
    )
    df = make_skewed_df(tight_spark)
    assert set(
        row_multiset(df.filter(find_hot_keys(df, ["key"]).include(["key"])), "key")
    ) == {
        ("hot",),
        (None,),
        ("orphan",),
    }


@pytest.mark.parametrize("how", ["inner", "right"])
def test_salted_join_distributes_hot_key_across_partitions(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(900_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df, session.range(900_000).toDF("key"), ["key"], how, spread_by=["id"]
    )
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("id").alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )
    assert max_partition_rows < 900_000 / 6


def test_group_totals_treat_null_keys_as_one_group(tight_spark):
    aggregations = [count("*").alias("size")]
    large_groups_df = with_group_totals(
        make_skewed_df(tight_spark),
        ["key"],
        aggregations,
        spread_by=["n"],
        having=col("size") > 1,
    )
    assert row_multiset(large_groups_df, "key", "size") == {
        ("hot", 200): 200,
        (None, 100): 100,
        ("orphan", 100): 100,
    }


def test_salted_join_rejects_mismatched_key_types(tight_spark):
    with pytest.raises(ValueError, match="key types"):
        salted_join(
            make_skewed_df(tight_spark),
            tight_spark.range(1).toDF("key"),
            ["key"],
            spread_by=["n"],
        )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


def test_reduce_in_partitions_matches_direct_reduction(any_spark):
    df = make_skewed_df(any_spark)
    for reducer in (
        lambda subset_df: subset_df.groupBy("key").count(),
        lambda subset_df: keep_first(subset_df, ["key"], ["n"]),
    ):
        assert row_multiset(
            reduce_in_partitions(df, col("key"), reducer, 5)
        ) == row_multiset(reducer(df))


def test_hot_keys_are_not_shuffled_to_one_partition_before_reduction(tight_spark):
    def count_partitions_per_key(subset_df):
        return (
            subset_df.withColumn("task", spark_partition_id())
            .groupBy("key")
            .agg(count_distinct("task").alias("n"))
        )

    df = tight_spark.range(0, 400, numPartitions=4).selectExpr(
        "nullif(id % 2 * id, 0) AS key"
    )
    partition_counts_df = reduce_in_partitions(
        df, col("key"), count_partitions_per_key, 5
    )
    assert row_multiset(partition_counts_df, isnull("key"), "n") == {
        (True, 4): 1,
        (False, 1): 200,
    }
