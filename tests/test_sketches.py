"""Tests for operators and jobs that use sketches or other summaries to avoid exhaustive comparison."""

import random
from pathlib import Path

from roadledger import jobs
from roadledger.operators.bloom import BloomFilter
from roadledger.operators.profiling import estimate_distinct, find_frequent_values
from roadledger.operators.spelling import find_canonical_spellings
from tests.support import row_multiset, connect_duckdb, make_response, table


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[j + 1] + 1,
                    previous_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def test_canonical_spellings_match_brute_force(spark):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("abé\N{BUS}", k=rng.randint(1, 5))) for _ in range(200)
    ]
    counts = {word: rng.randint(1, 4) for word in words} | {
        "x" * 300: 1,
        "x" * 299 + "y": 2,
    }
    expected = {
        (
            word,
            min(
                (-n, candidate)
                for candidate, n in counts.items()
                if edit_distance(word, candidate) <= 1
            )[1],
        ): 1
        for word in counts
    }
    canonical_df = find_canonical_spellings(
        table(spark, "word string, n int", list(counts.items())), "word", "n"
    )
    assert row_multiset(canonical_df, "word", "best.word") == expected


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    n_stored = 300_000
    stored_df = spark.range(n_stored).selectExpr("string(id) AS id")
    BloomFilter.of(stored_df.union(stored_df), "id").save(str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        <= 4 * n_stored
    )

    probe_df = spark.range(2 * n_stored).selectExpr("string(id) AS id")
    flagged_df = BloomFilter.load(spark, str(tmp_path / "filter")).screen(
        probe_df, "id", "maybe"
    )
    hits = dict(
        flagged_df.filter("maybe")
        .selectExpr(f"int(id) < {n_stored} AS stored")
        .groupBy("stored")
        .count()
        .collect()
    )
    assert hits[True] == n_stored
    assert hits[False] < 0.012 * n_stored


def test_known_crash_filter_is_consistent_with_exact_membership(spark, sample_dir):
    is_stored = dict(
        jobs.incoming_crash_membership(spark, sample_dir)
        .select("collision_id", "already_stored")
        .dropna()
        .collect()
    )
    flagged_rows = jobs.approx_known_crash_filter(spark, sample_dir).collect()
    assert sorted(row.collision_id for row in flagged_rows) == sorted(is_stored)
    assert all(
        maybe_stored for crash_id, maybe_stored in flagged_rows if is_stored[crash_id]
    )
    new_crash_flags = [
        maybe_stored
        for crash_id, maybe_stored in flagged_rows
        if not is_stored[crash_id]
    ]
    assert sum(new_crash_flags) <= 0.02 * len(new_crash_flags) + 5


def test_empty_bloom_filter_matches_no_crashes(spark, land):
    data_dir = land(
        feed_pages=[make_response([{"collision_id": 7}, {"collision_id": "7"}, {}])]
    )
    assert row_multiset(jobs.approx_known_crash_filter(spark, data_dir)) == {
        ("7", False): 1
    }


def test_frequent_values_are_found_regardless_of_partition_distribution(spark):
    df = spark.range(100_000, numPartitions=7).selectExpr(
        "CASE WHEN id < 1000 THEN 'early' WHEN id % 50 = 0 THEN '' WHEN id > 99100 THEN 'too rare' "
        "WHEN id % 3 > 0 THEN string(id) END AS a",
        "string(id) AS b",
    )
    assert row_multiset(find_frequent_values(df, ["a", "b"], 0.01)) == {
        ("a", "early", 1000): 1,
        ("a", "", 1980): 1,
    }


def test_distinct_estimates_count_blanks_but_not_nulls(spark):
    df = table(
        spark, "a string, b string", [("", None), (" ", None), ("", None), (None, None)]
    )
    assert tuple(df.agg(estimate_distinct("a"), estimate_distinct("b")).first()) == (
        2,
        0,
    )


def test_distinct_profile_is_close_to_exact_counts(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    profile = jobs.approx_distinct_profile(spark, sample_dir).collect()
    assert len(profile) == 73
    for table_name, column, n_non_null, estimate in profile:
        exact_counts = connection.execute(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table_name}"
        ).fetchone()
        assert n_non_null == exact_counts[0]
        assert abs(estimate - exact_counts[1]) <= max(2, 0.05 * exact_counts[1])
