import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from roadledger.llm.mixing import (
    choose_seeds,
    mix_sources,
    allocate_budget,
    compute_source_sizes,
    assign_weights_round_robin,
    with_copy_counts,
)
from tests.llm import brute_force
from tests.support import row_multiset, table

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


@pytest.mark.parametrize(
    ("budget", "max_repeats"), [(1.5, 2), (0.3, 1), (1.99, 2), (3, 2)]
)
def test_targets_match_brute_force_redistribution(spark, budget, max_repeats):
    rng = random.Random(8)
    sizes = {f"s{n}": int(2 ** rng.uniform(0, 14)) for n in range(30)} | {
        "empty": 0,
        None: 70,
    }
    weights = {source: float(rng.choice([5, 2, 1])) for source in sizes}
    sources_df = table(
        spark,
        SOURCES_SCHEMA,
        [(source, size, weights[source]) for source, size in sizes.items()],
    )
    actual = dict(
        allocate_budget(sources_df, budget, max_repeats)
        .select("source", "target")
        .collect()
    )
    assert actual == pytest.approx(
        brute_force.targets(sizes, weights, budget, max_repeats)
    )


def test_source_without_weight_or_size_gets_zero_rate(spark):
    sources_df = table(
        spark,
        SOURCES_SCHEMA,
        [("a", 10, 1.0), ("b", 10, None), ("c", 10, 0.0), ("d", 0, 1.0)],
    )
    assert dict(allocate_budget(sources_df, 1).select("source", "rate").collect()) == {
        "a": 3,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "src10", "src2", "￮", "\N{BUS}", None]
    weighted_df = assign_weights_round_robin(
        table(spark, "source string", [(name,) for name in names[::-1]]), (5, 2, 1)
    )
    assert dict(weighted_df.collect()) == dict(
        zip(names, [5, 2, 1, 5, 2, 1, 5], strict=True)
    )


def test_copy_counts_use_deterministic_stochastic_rounding_of_rate(any_spark):
    rates = {"thin": 0.25, "whole": 2.0, None: 1.7}
    allocation_df = table(any_spark, "source string, rate double", list(rates.items()))
    allocation_df = allocation_df.selectExpr("*", "1 AS source_size", "1 AS target")
    docs_df = any_spark.range(16_000).selectExpr(
        "id AS doc_id", "array('thin', 'whole', NULL, 'other')[id % 4] AS source"
    )
    copy_counts = row_multiset(
        with_copy_counts(docs_df, allocation_df), "source", "n_copies"
    )
    assert set(copy_counts) == {
        ("thin", 0),
        ("thin", 1),
        ("whole", 2),
        (None, 1),
        (None, 2),
        ("other", 0),
    }

    mixed = row_multiset(
        mix_sources(docs_df, allocation_df), "source", "doc_id", "copy_no"
    )
    assert set(mixed.values()) == {1}
    assert Counter(source for source, _, _ in mixed) == pytest.approx(
        {s: 4000 * r for s, r in rates.items()}, abs=100
    )
    assert mixed == row_multiset(
        mix_sources(docs_df.repartition(5), allocation_df),
        "source",
        "doc_id",
        "copy_no",
    )
    assert mixed != row_multiset(
        mix_sources(docs_df, allocation_df, seed=1), "source", "doc_id", "copy_no"
    )


def test_choose_seeds_minimizes_target_error_per_source(spark):
    docs_df = spark.range(400).selectExpr(
        "id AS doc_id", "nullif(string(id % 10), '0') AS source", "id * id % 97 AS size"
    )
    allocation_df = compute_source_sizes(docs_df, "size").selectExpr(
        "*", "source_size * 1.4D AS target", "1.4D AS rate"
    )

    def compute_errors(allocation_df, seed=0):
        abs_error = F.abs(F.sum(col("size") * col("n_copies")) - F.max("target"))
        return dict(
            with_copy_counts(docs_df, allocation_df, seed)
            .groupBy("source")
            .agg(abs_error)
            .collect()
        )

    errors_by_seed = [compute_errors(allocation_df, seed) for seed in range(3)]
    best_errors = compute_errors(
        choose_seeds(docs_df, allocation_df, "size", n_seeds=3)
    )
    assert best_errors == {
        source: min(errors[source] for errors in errors_by_seed)
        for source in errors_by_seed[0]
    }
    assert best_errors not in errors_by_seed
