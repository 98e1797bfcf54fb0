import pytest
from pyspark.sql.types import StructType

from roadledger.operators.columns import (
    drop_columns,
    create_literal_df,
    move_columns_after,
    conform_to_schema,
    suffix_conflicting_columns,
    union_all,
)
from tests.support import row_multiset


@pytest.fixture
def rows(spark):
    return create_literal_df(spark, [(1, "x", None)], "a int, b string, c double")


def test_conform_to_schema_reorders_adds_and_drops_columns(rows):
    conformed_df = conform_to_schema(
        rows, StructType.fromDDL("b string, z date, a int")
    )
    assert conformed_df.dtypes == [("b", "string"), ("z", "date"), ("a", "int")]
    assert row_multiset(conformed_df) == {("x", None, 1): 1}


def test_dropping_unknown_column_raises(rows):
    assert drop_columns(rows, ["b"]).columns == ["a", "c"]
    with pytest.raises(ValueError, match="lacks: z"):
        drop_columns(rows, ["a", "z"])


def test_moves_and_renames_columns(rows):
    assert move_columns_after(rows, "b", ["c", "a"]).columns == ["b", "c", "a"]
    assert suffix_conflicting_columns(rows, ["c", "z"], "_2").columns == [
        "a",
        "b",
        "c_2",
    ]


def test_union_all_keeps_duplicates_and_fills_missing_columns(rows):
    assert row_multiset(union_all([rows, rows, rows.select("b")])) == {
        (1, "x", None): 2,
        (None, "x", None): 1,
    }
