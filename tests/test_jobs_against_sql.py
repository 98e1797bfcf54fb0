"""Every job with an equivalent SQL query must return the same result as that query does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadledger import jobs
from roadledger.equivalent_sql import get_equivalent_sql
from tests.dirty_tables import generate_dirty_tables
from tests.support import connect_duckdb, small_limits_session, write_tables

JOBS_WITH_SQL = [
    name for name in jobs.__all__ if get_equivalent_sql(getattr(jobs, name))
]


@pytest.fixture(scope="module")
def inputs(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "dirty": write_tables(
            tmp_path_factory.mktemp("dirty"), **generate_dirty_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, inputs):
    """Run the selected jobs concurrently, each in its own session, since query planning dominates their runtime."""

    def run_job(name, tables):
        session = (
            small_limits_session(spark) if tables == "dirty" else spark.newSession()
        )
        return getattr(jobs, name)(session, inputs[tables]).toArrow()

    module_tests = (item for item in request.session.items if item.path == request.path)
    selected_cases = [
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


@pytest.mark.parametrize("tables", ["sample", "dirty", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(results, inputs, name, tables):
    expected = connect_duckdb(inputs[tables]).execute(
        get_equivalent_sql(getattr(jobs, name))
    )
    actual = results[name, tables].result()
    assert actual.column_names == [column[0] for column in expected.description]

    actual_rows = sort_rows(tuple(row.values()) for row in actual.to_pylist())
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    assert actual_rows or tables == "empty"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(value, rel=1e-9, abs=1e-7)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert actual_row == tuple(approx_values)
