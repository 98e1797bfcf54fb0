"""Tests for reports on small inputs with hand-computed expected results. All rows are synthetic."""

from datetime import date

import pytest

from roadledger import jobs

COLUMN_ALIASES = {
    "day": "crash_date",
    "time": "crash_time",
    "injured": "number_of_persons_injured",
    "killed": "number_of_persons_killed",
    "factor": "contributing_factor_vehicle_1",
    "last_factor": "contributing_factor_vehicle_5",
    "kind": "vehicle_type_code1",
    "last_kind": "vehicle_type_code_5",
    "on": "on_street_name",
    "off": "off_street_name",
    "age": "person_age",
}
BLANK = "\t\xa0"
MONDAY = date(2024, 1, 1)


def make_record(collision_id, unique_id=None, **values):
    """Build a record for any dataset with the given IDs, expanding column aliases in ``values``."""
    fields = {COLUMN_ALIASES.get(name, name): value for name, value in values.items()}
    return {"collision_id": collision_id, "unique_id": unique_id, **fields}


def make_role_counts(outcome, *counts):
    return {
        f"number_of_{role}_{outcome}": n
        for role, n in zip(("pedestrians", "cyclist", "motorist"), counts)
    }


def calls(zip_code, *statuses, reply="text"):
    return [
        {"zip_code": zip_code, "http_status": status, "reply_text": reply}
        for status in statuses
    ]


def make_example(*expected, where="true", **tables):
    """Build a test case from input tables and the rows expected after filtering the job's output by ``where``."""
    return tables, where, expected


def normalise_value(value):
    return (
        round(value, 3)
        if isinstance(value, float)
        else tuple(value) if isinstance(value, list) else value
    )


def test_vehicle_type_pairs_returns_all_pairs_for_crash_with_thousands_of_types(
    spark, land
):
    vehicles = [
        make_record("1", str(n), vehicle_type=f"type {n % 2000}") for n in range(2010)
    ]
    pairs_df = jobs.vehicle_type_pairs(
        spark, land(crashes=[make_record("1")], vehicles=vehicles)
    )
    totals = pairs_df.selectExpr(
        "count_if(type_a < type_b)", "count_if(type_a = type_b)", "max(n_crashes)"
    ).first()
    assert tuple(totals) == (2000 * 1999 // 2, 10, 1)
