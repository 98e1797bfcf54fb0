import sys
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from roadledger.functions.geo import distance_m, parse_coordinate, parse_coordinate_pair
from roadledger.functions.keys import (
    build_merge_key,
    physical_vehicle,
    build_record_key,
)
from roadledger.functions.numeric import (
    parse_age,
    parse_count,
    parse_decimal,
    parse_integer,
)
from roadledger.functions.temporal import (
    get_day_part,
    to_epoch_seconds,
    format_time,
    parse_date,
    parse_time,
    parse_timestamp,
)
from roadledger.functions.text import (
    WHITE_SPACE,
    is_blank,
    concat_distinct_values,
    distinct_values_array,
    street_name,
    strip,
)
from tests.support import haversine_metres, table


def assert_column_results(spark, column_func, expected):
    """Assert that a column function maps each key of ``expected`` to its value."""
    df = table(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", column_func("text")).collect()) == expected


def expect_nulls(*texts):
    return dict.fromkeys([None, "", " ", *texts])


def test_whitespace_matches_unicode_definition(spark):
    # Python also treats the four information separators as whitespace, but Unicode does not.
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert set(WHITE_SPACE) == spaces
    assert_column_results(
        spark,
        is_blank,
        {
            **dict.fromkeys(["", *spaces], True),
            "\x1c": False,
            "\N{ZERO WIDTH SPACE}": False,
        },
    )
    assert_column_results(
        spark,
        strip,
        {f"{WHITE_SPACE}à b{WHITE_SPACE}": "à b", "\x00a": "\x00a", None: None},
    )


def test_street_name_normalises_case_and_whitespace(spark):
    assert_column_results(
        spark,
        street_name,
        {" Elm \t\xa0road\n": "ELM ROAD", "é": "É", **expect_nulls("\t")},
    )


def test_distinct_value_concat_cleans_more_strictly_than_array(spark):
    columns = list("abcde")
    schema = ", ".join(f"{name} string" for name in columns)
    df = table(
        spark,
        schema,
        [
            (" Glare ", "Glare", "UNSPECIFIED", None, "glare"),
            (None, "", "nan", None, None),
        ],
    )
    assert [
        tuple(row)
        for row in df.select(
            concat_distinct_values(columns), distinct_values_array(columns)
        ).collect()
    ] == [
        ("Glare, glare", [" Glare ", "Glare", "UNSPECIFIED", "glare"]),
        ("", []),
    ]


def test_parses_decimals_and_coordinates(spark):
    valid = {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0, "0": 0.0}
    assert_column_results(
        spark,
        parse_decimal,
        valid
        | expect_nulls(
            "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "1\n", "\t1", "."
        ),
    )
    assert_column_results(
        spark, parse_coordinate, {"999": 999.0, **expect_nulls("0", "-0.0", "0e5")}
    )


def test_parses_integers_counts_and_ages(spark):
    assert_column_results(
        spark,
        parse_integer,
        {
            " +007 ": 7,
            str(-(2**63)): -(2**63),
            **expect_nulls(str(2**63), "1.0", "1e3", "٣", "1\t"),
        },
    )
    assert_column_results(
        spark,
        parse_count,
        {" 12 ": 12, "999999999": 999999999, **expect_nulls("-1", "+1", "0000000001")},
    )
    assert_column_results(
        spark,
        parse_age,
        {"0": 0, "000000000000120": 120, **expect_nulls("121", "-3", "1985", "9" * 30)},
    )


def test_parses_iso_timestamps(any_spark):
    valid = {
        "2021-09-11T00:00:00.000": datetime(2021, 9, 11),
        " 2020-02-29 ": datetime(2020, 2, 29),
        "2018-11-04T00:30:05.250": datetime(2018, 11, 4, 0, 30, 5, 250_000),
    }
    invalid = [
        "2021-02-30",
        "2021-9-1",
        "09/11/2021",
        "2021-09-11 10:00:00",
        "2021-09-11T24:00:00",
        "0000-01-01",
        "today",
    ]
    assert_column_results(any_spark, parse_timestamp, valid | expect_nulls(*invalid))


def test_parse_timestamp_accepts_custom_formats_and_timestamp_input(spark):
    day = datetime(2021, 9, 11)
    invalid = expect_nulls(
        "02/30/2021", "9/11/2021", "09/11/21", "09/11/2021 x", "09/11/0000", "2021", '"'
    )
    cases = {" 09/11/2021": day, "13/09/2021": day.replace(day=13), **invalid}
    assert_column_results(
        spark, lambda text: parse_timestamp(text, ["MM/dd/yyyy", "dd/MM/yyyy"]), cases
    )
    assert_column_results(
        spark, lambda text: parse_timestamp(parse_timestamp(text)), {"2021-09-11": day}
    )


def test_parses_and_formats_times(any_spark):
    valid = {
        "0:00": "12:00 AM",
        " 9:05 ": "09:05 AM",
        "12:00": "12:00 PM",
        "12:30 am": "12:30 AM",
        "01:02:03 pM": "01:02 PM",
    }
    invalid = [
        "24:00",
        "25:61",
        "9:5",
        "0:30 AM",
        "13:00 PM",
        "9:05pm",
        "9:05:60",
        "9:05\n",
        "noon",
    ]
    assert_column_results(
        any_spark,
        lambda text: format_time(parse_time(text), "hh:mm a"),
        valid | expect_nulls(*invalid),
    )
    assert_column_results(
        any_spark,
        lambda text: to_epoch_seconds(parse_date(lit("1970-01-02")), parse_time(text)),
        {"0:01:05": 86_465},
    )


def test_get_day_part_buckets_times_by_hour(spark):
    parts = (
        ["Night"] * 7
        + ["Morning"] * 4
        + ["Midday"] * 3
        + ["Afternoon"] * 5
        + ["Evening"] * 4
        + ["Night"]
    )
    expected = {
        f"{hour}:{minute}": part
        for hour, part in enumerate(parts)
        for minute in ("00", "59")
    }
    assert_column_results(
        spark,
        lambda text: get_day_part(parse_time(text)),
        expected | expect_nulls("24:00"),
    )
    assert_column_results(
        spark,
        lambda text: get_day_part(parse_time(text), {"Rush": (8, 8)}),
        {"8:30": "Rush", "9:00": None},
    )


@pytest.mark.parametrize(
    "parts", [{"Late": (22, 2), "Early": (2, 5)}, {"Late": (22, 24)}]
)
def test_get_day_part_rejects_overlapping_or_out_of_range_hours(spark, parts):
    with pytest.raises(ValueError, match="Late"):
        get_day_part("time", parts)


def test_key_functions_handle_missing_ids(spark):
    null_crash_id = lit(None).cast("string")
    assert_column_results(
        spark,
        lambda text: build_record_key(null_crash_id, text),
        {None: "nan_nan", "": "nan_", " 7": "nan_ 7"},
    )
    assert_column_results(
        spark,
        lambda text: build_merge_key(lit("1"), text),
        {None: "1_NULL", "\xa0": "1_NULL", " 7": "1_ 7"},
    )
    assert_column_results(
        spark, physical_vehicle, {" ab-C ": "ab-C", **expect_nulls("1", " abc ")}
    )


def test_parses_coordinate_pairs(spark):
    valid = {
        "(40.1, -74.5)": (40.1, -74.5),
        "\n40.1 ,-7e1 ": (40.1, -70),
        "(None,0)": (None, 0),
        "None,None": (None, None),
    }
    invalid = [
        "[1, 2]",
        "(1, 2, 3)",
        "(1, 2",
        "1, 2)",
        "((1, 2))",
        "('1', '2')",
        "(none, 1)",
        "(1e999, 1)",
        "At (1, 2)",
    ]
    assert_column_results(spark, parse_coordinate_pair, valid | expect_nulls(*invalid))


@pytest.mark.parametrize(
    ("a", "b"), [((0, 0), (0, 1)), ((10, 179.9), (10, -179.9)), ((30, 20), (-30, -160))]
)
def test_distance_matches_haversine(spark, a, b):
    actual = spark.range(1).select(distance_m(*map(lit, (*a, *b)))).first()[0]
    assert actual == pytest.approx(haversine_metres(a, b))
    assert haversine_metres((0, 0), (0, 1)) == pytest.approx(111_194.93)
