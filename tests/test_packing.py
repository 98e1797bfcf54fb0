from itertools import product

from pyspark.sql import DataFrame

from roadledger.operators.packing import apply_with_packed_columns
from tests.support import row_multiset, table

# Synthetic strings, including the control characters used to encode a packed row.
TEXTS = [None, "", " ", "a", "\x1f", "\x1e", "a\x1fb", "\x1e\x1f", "\N{BUS}\n"]


def test_packing_round_trips_strings(spark):
    df = table(
        spark,
        "a string, n int, b string",
        [(a, 1, b) for a, b in product(TEXTS, repeat=2)] * 2,
    )
    assert row_multiset(
        apply_with_packed_columns(df, lambda packed_df: packed_df.repartition(3))
    ) == row_multiset(df)
    assert row_multiset(
        apply_with_packed_columns(df, DataFrame.distinct)
    ) == row_multiset(df.distinct())


def test_packing_round_trips_invalid_utf8(spark):
    # The malformed string is synthetic test data.
    df = spark.range(1).selectExpr("string(unhex('61E2')) AS a", "'b' AS b")
    repartitioned_df = apply_with_packed_columns(
        df, lambda packed_df: packed_df.repartition(2)
    )
    assert row_multiset(repartitioned_df.selectExpr("hex(a)", "b")) == {
        ("61E2", "b"): 1
    }
