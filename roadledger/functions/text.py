"""Normalization of free text, labels and label arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    rlike,
    transform,
    upper,
    when,
)

from roadledger.functions import ColumnOrName

UNKNOWN = "UNKNOWN"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Source placeholders for a missing factor or vehicle type: case-insensitive forms, then the exact observed spellings.
PLACEHOLDERS = ("", "UNSPECIFIED", "NAN")
EXACT_PLACEHOLDERS = ("", "Unspecified", "unspecified", "nan")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex, ignoring leading and trailing ASCII spaces."""
    return rlike(text, lit(rf"\A *(?:{pattern}) *\z"))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or all whitespace. Returns null for null input."""
    # Fast path: skip the regex in the common case where the string starts with a visible ASCII character.
    return ~F.ascii(text).between(0x21, 0x7E) & rlike(
        text, lit(r"\A\p{IsWhite_Space}*+\z")
    )


def normalize_label(text: ColumnOrName) -> Column:
    """Strip and uppercase a label, returning null if it is blank."""
    return when(~is_blank(text), upper(strip(text)))


def normalize_label_or_unknown(text: ColumnOrName) -> Column:
    """Like :func:`normalize_label`, but return ``UNKNOWN`` for a missing label."""
    return coalesce(normalize_label(text), lit(UNKNOWN))


def clean_label(text: ColumnOrName) -> Column:
    """Like :func:`normalize_label`, but also convert placeholders to null."""
    cleaned = upper(strip(text))
    return when(~cleaned.isin(*PLACEHOLDERS), cleaned)


def distinct_clean_labels(columns: Sequence[str]) -> Column:
    """Return an array of the distinct normalized labels across columns, excluding nulls and placeholders."""
    return _distinct_excluding([upper(strip(name)) for name in columns], PLACEHOLDERS)


def distinct_values_array(columns: Sequence[str]) -> Column:
    """Return an array of the distinct untrimmed values in column order, excluding nulls and exact placeholders."""
    return _distinct_excluding(columns, EXACT_PLACEHOLDERS)


def concat_distinct_values(columns: Sequence[str]) -> Column:
    """Concatenate the distinct stripped values into a comma-separated string in column order, skipping placeholders."""
    placeholders = [placeholder.lower() for placeholder in PLACEHOLDERS]
    values = F.filter(
        transform(array(*columns), strip),
        lambda value: ~lower(value).isin(placeholders),
    )
    return array_join(array_distinct(values), ", ")


def street_name(text: ColumnOrName) -> Column:
    """Normalize a street name with :func:`normalize_label` and collapse internal whitespace to single spaces."""
    return regexp_replace(normalize_label(text), f"[{WHITE_SPACE}]+", " ")


def _distinct_excluding(
    values: Sequence[ColumnOrName], excluded: Sequence[str]
) -> Column:
    return array_except(array(*values), lit([None, *excluded]))
