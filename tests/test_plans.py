"""Tests for the query plan properties that determine performance at scale."""

import re

import pytest

from roadledger import jobs
from roadledger.workspace import checkpoint
from tests.support import row_multiset, make_response

REPORT_JOBS = [
    jobs.casualties_by_borough_month,
    jobs.casualty_count_check,
    jobs.child_time_mismatches,
    jobs.dangerous_intersections,
    jobs.page_duplicate_counts,
    jobs.parse_geocoder_replies,
    jobs.repeat_vehicle_history,
    jobs.type_conformance_report,
    jobs.vehicle_type_pairs,
]


@pytest.fixture
def plan_of(tight_spark, land, capsys):
    def explain(job):
        job(tight_spark, land()).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_reports_avoid_python_udfs_cross_joins_single_partitions_and_broadcasts(
    plan_of, job
):
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition|BroadcastExchange",
        plan_of(job),
    )


def test_deduplicates_before_shuffle_and_prunes_unused_columns(plan_of):
    plan = plan_of(jobs.crash_density_grid)
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "PushedFilters: [IsNotNull(collision_id)]" in plan
    assert re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == [
        "row_no",
        "latitude",
        "longitude",
        "number_of_persons_injured",
        "number_of_persons_killed",
        "collision_id",
    ]


def test_street_normalisation_is_not_duplicated_by_filter_pushdown(plan_of):
    assert plan_of(jobs.dangerous_intersections).count("regexp_replace") == 2


def test_browse_page_uses_top_k_instead_of_global_sort(plan_of):
    plan = plan_of(jobs.browse_crashes_page)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.unmatched_children,
        jobs.etl_row_reconciliation,
        jobs.incoming_crash_membership,
    ],
)
def test_stored_ids_are_not_broadcast_even_for_small_files(spark, land, capsys, job):
    rows = [{"collision_id": "1"}]
    job(
        spark,
        land(
            crashes=rows, vehicles=rows, persons=rows, feed_pages=[make_response(rows)]
        ),
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "HashJoin" not in plan


def test_reconciliation_partition_count_scales_with_row_count(spark, land, capsys):
    session = spark.newSession()
    session.conf.set("spark.roadledger.taskRows", 2)
    jobs.etl_row_reconciliation(
        session, land(crashes=[{"collision_id": str(n)} for n in range(2002)])
    ).explain()
    assert re.search(
        r"hashpartitioning\(collision_id#\d+, link#\d+, 1001\)", capsys.readouterr().out
    )


def test_deduplication_and_count_shuffles_scale_with_row_count(
    spark, land, capsys, monkeypatch
):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    monkeypatch.setattr(
        "roadledger.plans.quality.joins.checkpoint", explain_and_checkpoint
    )
    session = spark.newSession()
    n_tasks = spark.sparkContext.defaultParallelism + 10
    session.conf.set("spark.roadledger.taskRows", 2)
    rows = [{"collision_id": str(n), "unique_id": "1"} for n in range(n_tasks)] * 2
    report_df = jobs.etl_row_reconciliation(session, land(crashes=rows, vehicles=rows))
    report_df.explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\((?!table_name).*, (\d+)\), [A-Z_]+, \[",
        capsys.readouterr().out,
    )
    assert min(map(int, partition_counts)) == n_tasks
    assert row_multiset(report_df) == {
        ("crashes", 2 * n_tasks, n_tasks, 0, n_tasks): 1,
        ("vehicles", 2 * n_tasks, n_tasks, 0, n_tasks): 1,
        ("persons", 0, 0, 0, 0): 1,
    }
