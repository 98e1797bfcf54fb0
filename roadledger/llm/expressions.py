"""Text and array column expressions that use only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    element_at,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from roadledger.functions import ColumnOrName
from roadledger.functions.arrays import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PREFIX_SUM_BLOCK_SIZE = 128


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(text, lit(""))


def find_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping regex matches, from left to right. Null text is treated as empty."""
    return regexp_extract_all(text_or_empty(text), lit(pattern), group)


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words in a text, splitting on ASCII whitespace."""
    return size(find_matches(text, WORD_PATTERN)).cast("bigint")


def ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. ``translate`` is slow, so it is used only for words with non-ASCII characters."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def uniform_hash(*values: ColumnOrName) -> Column:
    """Hash the values to a pseudo-random number in [0, 1). It is deterministic, so task retries get the same result."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def array_indices(array: Column) -> Column:
    """Return the 0-based indices of an array's elements."""
    return transform(array, lambda _, index: index)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def scan(array: Column, offset: Column) -> Column:
        initial = F.array(offset).cast("array<int>")
        return aggregate(
            array, initial, lambda acc, x: concat(acc, F.array(element_at(acc, -1) + x))
        )

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array), lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(array, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(block_sums, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, size(block)),
            )
        )

    return bind_once(bind_once(numbers, split_into_blocks), scan_blocks)
