"""A distributed Bloom filter stored as a DataFrame, so its size is not limited by one machine's memory.

This is a blocked Bloom filter: each value sets a few bits within a single 64-bit word (Putze, Sanders and Singler,
WEA 2007). Building the filter takes one aggregation, and probing it takes one join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    equal_null,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from roadledger.sources.files import create_overwrite_writer

# Five values per word and six bits per value give a false positive rate just under 1%.
_VALUES_PER_WORD = 5
_BITS_PER_VALUE = 6


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``n_words`` words. ``words`` holds ``word_no`` and ``bits`` for the non-zero ones."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, max_words: int | None = None
    ) -> "BloomFilter":
        """Build a filter from a column's non-null values. Capping it at ``max_words`` increases false positives."""
        values = df.select(column).dropna()
        n_words = (
            values.agg(approx_count_distinct(column)).first()[0] // _VALUES_PER_WORD + 1
        )
        n_words = min(n_words, max_words or n_words)
        words = values.groupBy(_word_index(column, n_words).alias("word_no")).agg(
            bit_or(_bit_mask(column)).alias("bits")
        )
        return cls(words, n_words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        filter_df = spark.read.schema(
            "word_no bigint, bits bigint, n_words bigint"
        ).parquet(path)
        first_row = filter_df.select("n_words").first()
        return cls(filter_df.drop("n_words"), first_row.n_words if first_row else 1)

    def save(self, path: str) -> None:
        filter_df = self.words.withColumn("n_words", lit(self.n_words).cast("bigint"))
        create_overwrite_writer(
            filter_df.sortWithinPartitions("word_no"), path
        ).parquet(path)

    def screen(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Test each distinct non-null value for membership, returning one row per value.

        ``flag_col`` is true for every value in the filter, and for occasional false positives.
        """
        probes = df.select(column).dropna().distinct()
        probes = probes.withColumns(
            {"word_no": _word_index(column, self.n_words), "mask": _bit_mask(column)}
        )
        all_bits_set = equal_null(col("bits").bitwiseAND(col("mask")), "mask")
        return probes.join(self.words, "word_no", "left").select(
            column, all_bits_set.alias(flag_col)
        )

    def mark(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add the membership flag of :meth:`screen` to every row. Broadcasts the whole filter to avoid a shuffle."""
        words = broadcast(
            self.words.select(
                col("word_no").alias("_word_no"), col("bits").alias("_bits")
            )
        )
        joined = df.join(
            words, _word_index(column, self.n_words) == col("_word_no"), "left"
        )
        all_bits_set = (
            _bit_mask(column).bitwiseAND(bitwise_not(zeroifnull("_bits"))) == 0
        )
        return joined.withColumn(flag_col, all_bits_set).drop("_word_no", "_bits")


def _word_index(column: str, n_words: int) -> Column:
    return pmod(xxhash64(column), lit(n_words))


def _bit_mask(column: str) -> Column:
    bits = (
        expr(f"shiftleft(1L, int(xxhash64({seed}, `{column}`) & 63))")
        for seed in range(_BITS_PER_VALUE)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
