"""Tests for decoding feed responses. The malformed bodies are synthetic."""

import pytest
from pyspark.sql.types import MapType, StringType

from roadledger import jobs
from roadledger.datasets import build_string_schema
from roadledger.sources.landed import read_responses
from roadledger.sources.responses import decode, get_field_entries, explode_records
from roadledger.sources.transports import is_array_of_objects
from tests.support import row_multiset, make_response

INVALID_PAGE_BODIES = [
    *[
        '{"a": 1}',
        "null",
        "[null]",
        "[1]",
        '[""]',
        "[[]]",
        "[{}, 1]",
        "[",
        "[{}",
        "[{},]",
    ],
    *[
        "[{}] x",
        "[{}]]",
        "[{}][{}]",
        "[{}],[{}]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"other": "\\q"}]',
    ],
    *[
        '[{"a":"1"}],[{"a":"2"}]]',
        "[],[]]",
        "[],null]",
        '[{"a": 1, 2.5: 1}]',
        '[{"a": 01.5}]',
        '[{"a": 1.}]',
        "[1.5]",
    ],
]


def decode_responses(
    spark, land, responses, record_type=build_string_schema(("a", "b"))
):
    return decode(
        read_responses(spark, land(feed_pages=responses)), record_type
    ).orderBy("fetch_id")


def test_valid_page_requires_status_200_and_well_formed_array_of_objects(spark, land):
    cases = [
        (make_response(" [\n]\n"), None),
        (make_response("[{}]"), None),
        (make_response("[{}]", status=500), "http_error"),
        (make_response("[{}]", status=None), "timeout"),
        (make_response(None), "empty_body"),
        (make_response(" "), "empty_body"),
        *(
            (make_response(body), "not_an_array_of_objects")
            for body in INVALID_PAGE_BODIES
        ),
    ]
    pages = decode_responses(spark, land, [response for response, _ in cases]).collect()
    assert [page.reason for page in pages] == [reason for _, reason in cases]
    assert all((page.records is None) == (page.reason is not None) for page in pages)


def test_values_are_decoded_as_strings_with_fixed_schema(spark, land):
    body = '[{"a": 7, "b": {"z": [1, true], "y": "é"}, "c": 1}, {"A": "other case", "b": null}, {"a": "", "b": false}]'
    assert sorted(
        map(
            tuple,
            explode_records(
                decode_responses(spark, land, [make_response(body)])
            ).collect(),
        )
    ) == [
        (0, 0, "7", '{"z":[1,true],"y":"é"}'),
        (0, 1, None, None),
        (0, 2, "", "false"),
    ]


@pytest.mark.parametrize(
    "record_type",
    [build_string_schema(("a", "b")), MapType(StringType(), StringType())],
)
def test_numeric_literals_are_preserved_verbatim(spark, land, record_type):
    numbers = [
        "1e999",
        "0.12345678901234567890123",
        "0.0001",
        "1.10",
        "-0",
        "-2E+3",
        "9" * 30,
    ]
    body = ", ".join(
        f'{{"c": "1.0, \\"", "a": {number} , "b": {{"n": [{number}, "2.50"]}}}}'
        for number in numbers
    )
    records = (
        decode_responses(spark, land, [make_response(f"[{body}]")], record_type)
        .first()
        .records
    )
    assert [(record["a"], record["b"]) for record in records] == [
        (n, f'{{"n":[{n},"2.50"]}}') for n in numbers
    ]


def test_page_validation_is_consistent_across_readers(spark, land):
    valid_bodies = [
        '[{"collision_id": "1", "location": {"a": 1, "a": 2}}, {"collision_id": 2.50}]',
        "[{}]",
    ]
    data_dir = land(
        feed_pages=[
            make_response(body, offset=2 * n)
            for n, body in enumerate([*valid_bodies, *INVALID_PAGE_BODIES])
        ]
    )
    assert row_multiset(
        jobs.feed_completeness_check(spark, data_dir),
        "n_records",
        "n_failed",
        "complete",
    ) == {(3, len(INVALID_PAGE_BODIES), False): 1}
    drift_df = jobs.feed_schema_drift(spark, data_dir).filter("n_filled > 0")
    assert row_multiset(drift_df, "field", "n_records", "n_non_string") == {
        ("collision_id", 3, 1): 1,
        ("location", 3, 1): 1,
    }
    assert row_multiset(jobs.ingest_crash_feed(spark, data_dir), "collision_id") == {
        ("1",): 1,
        ("2.50",): 1,
        (None,): 1,
    }
    assert (
        list(filter(is_array_of_objects, [*valid_bodies, *INVALID_PAGE_BODIES]))
        == valid_bodies
    )


def test_duplicate_json_key_keeps_last_value(spark, land):
    pages_df = decode_responses(
        spark,
        land,
        [make_response('[{"a": 1, "b": 2, "a": 3}]')],
        MapType(StringType(), StringType()),
    )
    assert pages_df.selectExpr("records[0] AS record").select(
        get_field_entries("record")
    ).first()[0] == [("b", "2"), ("a", "3")]
