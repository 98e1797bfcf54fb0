"""Fuzzy matching of spellings within edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    struct,
    unhex,
)

from roadledger.operators.ordering import with_row_number


def find_canonical_spellings(
    spellings_df: DataFrame, text_column: str, count_column: str
) -> DataFrame:
    """Add a ``best`` struct holding the most frequent spelling within edit distance 1, including the spelling itself.

    Each distinct spelling gets one blocking key per wildcard position, either between characters or replacing one.
    Spellings with the same prefix and suffix around the wildcard are within one edit of each other, and every such
    pair shares a key. A wildcard matches at most one character, so the alphabet size bounds each block. Ties go to the
    first spelling in code point order.
    """
    ranked_df = with_row_number(spellings_df, [desc(count_column), text_column], "rank")
    wildcards_df = (
        ranked_df.withColumn("cut", explode(sequence(lit(0), length(text_column))))
        .withColumn("width", explode(lit([0, 1])))
        .filter(col("cut") + col("width") <= length(text_column))
    )
    # Hash the key so that shuffle size stays linear in the length of a spelling.
    blocking_key = unhex(
        sha2(overlay(text_column, lit(""), col("cut") + 1, "width"), 256)
    )
    best_ranks_df = (
        wildcards_df.select(
            "rank",
            F.min("rank")
            .over(Window.partitionBy(blocking_key, "cut"))
            .alias("best_rank"),
        )
        .groupBy("rank")
        .agg(F.min("best_rank").alias("best_rank"))
    )
    canonical_df = ranked_df.select(
        col("rank").alias("best_rank"), struct(text_column, count_column).alias("best")
    )
    return (
        ranked_df.join(best_ranks_df, "rank")
        .join(canonical_df, "best_rank")
        .drop("rank", "best_rank")
    )
