import random
from statistics import median

import pytest
from pyspark.sql.functions import desc

from roadledger.operators.ordering import (
    MAX_TOP_K,
    compute_exact_medians,
    with_row_number,
    paginate,
    with_previous_row,
)
from tests.support import row_multiset, table


@pytest.fixture
def spread_spark(tight_spark):
    """Return a session with AQE partition coalescing disabled, so operators run across multiple partitions."""
    tight_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return tight_spark


def make_keyed_values():
    choice = random.Random(1).choice
    keys = (
        ["even"] * 100 + ["odd"] * 101 + [None] * 60 + [str(n // 3) for n in range(40)]
    )
    return [
        (key, n * 2**33, choice([-1.5, 0.0, 2.0, n / 7]), float(n % 11))
        for n, key in enumerate(keys)
    ]


def test_row_numbers_are_contiguous_across_partitions(spread_spark):
    values = random.Random(0).choices(range(400), k=1000)
    df = table(spread_spark, "value int", [(value,) for value in values])
    numbered_df = with_row_number(df, [desc("value")], "place", start=0)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(sorted(values, reverse=True))
    )


@pytest.mark.parametrize(
    "skip", [0, 7, MAX_TOP_K - 1, 2 * MAX_TOP_K - 1, 3 * MAX_TOP_K]
)
def test_pagination_matches_global_sort_at_small_and_large_offsets(spark, skip):
    sorted_rows = list(enumerate(reversed(range(2 * MAX_TOP_K)), start=1))
    page_df = paginate(spark.range(2 * MAX_TOP_K), [desc("id")], 3, "place", skip)
    assert sorted(map(tuple, page_df.collect())) == sorted_rows[skip : skip + 3]


def test_previous_row_is_correct_for_hot_and_regular_keys(spread_spark):
    expected, history_by_key = {}, {}
    for key, sort_value, _, _ in make_keyed_values():
        history = history_by_key.setdefault(key, [])
        if history:
            expected[key, sort_value, len(history) + 1, history[-1]] = 1
        history.append(sort_value)
    df = table(
        spread_spark, "key string, n bigint, a double, b double", make_keyed_values()
    )
    assert (
        row_multiset(
            with_previous_row(df, ["key"], ["n"], "place"),
            "key",
            "n",
            "place",
            "previous.n",
        )
        == expected
    )


def test_medians_are_exact_for_hot_and_regular_keys(spread_spark):
    groups = {}
    for key, _, *values in make_keyed_values():
        groups.setdefault(key, []).append(values)
    expected = {
        (key, len(values), *map(median, zip(*values))): 1
        for key, values in groups.items()
    }
    df = table(
        spread_spark, "key string, n bigint, a double, b double", make_keyed_values()
    )
    assert row_multiset(compute_exact_medians(df, ["key"], ["a", "b"], "n")) == expected
