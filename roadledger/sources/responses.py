"""Decoding of feed responses into records.

A response is valid if its status is 200 and its entire body is a JSON array of objects. Missing and null fields decode
to null, and other non-string values are serialized as compact JSON. Numbers keep their original formatting.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from roadledger.datasets import Dataset, build_string_schema
from roadledger.functions.arrays import bind_once
from roadledger.functions.text import is_blank
from roadledger.operators.columns import with_columns_no_pushdown

REJECT_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("pull_id", LongType()),
        StructField("dataset", StringType()),
        StructField("page_offset", LongType()),
        StructField("http_status", IntegerType()),
        StructField("reason", StringType()),
    ]
)

# Matches a JSON string, excluding its closing quote.
JSON_STRING_PREFIX_PATTERN = r'"(?:[^"\\]++|\\.)*+'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated so that it cannot collide with the content of a response.
_SENTINEL = f"m{uuid.uuid4().hex}"
# Group 1 captures the text before the next number that Spark's parser would reformat; group 2 captures that number.
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:{JSON_STRING_PREFIX_PATTERN}"|[^"0-9-]++|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def build_record_schema(columns: tuple[str, ...]) -> StructType:
    """Return the schema of fetched records with the given columns."""
    return StructType(
        [
            StructField("fetch_id", LongType()),
            StructField("record_pos", IntegerType()),
            *build_string_schema(columns),
        ]
    )


def decode(responses: DataFrame, record_type: StructType | MapType) -> DataFrame:
    """Replace ``body`` with a parsed ``records`` array. Invalid responses get null ``records`` and a ``reason``."""
    pages = with_columns_no_pushdown(
        responses, {"records": parse_page_records(record_type)}
    )
    return pages.withColumn("reason", when(isnull("records"), reject_reason())).drop(
        "body"
    )


def parse_page_records(record_type: StructType | MapType) -> Column:
    """Parse a response body into an array of structs or maps of strings, or null if the response is invalid."""
    # Spark's parser accepts a single object as an array and ignores trailing text. To reject both, wrap the body in an
    # outer array, append a sentinel page, and check that the sentinel is parsed as the second element.
    record_type = record_type or build_string_schema(("unused",))
    sentinel_field = (
        record_type.names[0] if isinstance(record_type, StructType) else "end"
    )
    # Quote float literals with sentinel markers, since Spark would otherwise round-trip them through a double.
    body = regexp_replace("body", _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"')
    prefix = "["
    suffix = f',[{{"{sentinel_field}":"{_SENTINEL}"}}]]'
    wrapped = when(col("http_status") == 200, concat(lit(prefix), body, lit(suffix)))

    def parse(text: Column) -> Column:
        def extract_records(pages: Column) -> Column:
            records = get(pages, 0)
            trailer = get(get(pages, 1), 0)
            is_valid = (
                (size(pages) == 2)
                & (trailer[sentinel_field] == _SENTINEL)
                & forall(records, isnotnull)
            )
            has_floats = octet_length(text) > octet_length("body") + len(
                prefix + suffix
            )
            restored = transform(
                records, lambda record: _restore_float_literals(record, record_type)
            )
            return when(is_valid, when(has_floats, restored).otherwise(records))

        return bind_once(
            from_json(text, ArrayType(ArrayType(record_type)), _STRICT_JSON_OPTIONS),
            extract_records,
        )

    return bind_once(wrapped, parse)


def _restore_float_literals(
    record: Column, record_type: StructType | MapType
) -> Column:
    def restore(value: Column) -> Column:
        return when(
            value.contains(_SENTINEL), regexp_replace(value, f'"?{_SENTINEL}"?', "")
        ).otherwise(value)

    if isinstance(record_type, MapType):
        return transform_values(record, lambda _, value: restore(value))
    values = transform(array(*(record[name] for name in record_type.names)), restore)
    return bind_once(
        values,
        lambda restored: struct(*(restored[i] for i in range(len(record_type)))).cast(
            record_type
        ),
    )


def reject_reason() -> Column:
    """Return the rejection reason for an invalid response."""
    return (
        when(isnull("http_status"), "timeout")
        .when(col("http_status") != 200, "http_error")
        .when(isnull("body") | is_blank("body"), "empty_body")
        .otherwise("not_an_array_of_objects")
    )


def decode_dataset(
    responses: DataFrame, dataset: Dataset, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Decode one dataset's responses using its pinned schema, or only the given ``columns``."""
    return decode(
        responses.filter(col("dataset") == dataset.name),
        build_string_schema(columns or dataset.columns),
    )


def explode_records(
    pages: DataFrame, keep_columns: Sequence[str] = ("fetch_id",)
) -> DataFrame:
    """Explode decoded pages into one row per record: ``keep_columns``, a zero-based ``record_pos`` and the fields."""
    exploded = pages.select(
        *keep_columns, posexplode("records").alias("record_pos", "record")
    )
    return exploded.select(*keep_columns, "record_pos", "record.*")


def get_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the invalid decoded pages with their rejection reasons."""
    return pages.filter("reason IS NOT NULL").select(*REJECT_SCHEMA.names)


def get_field_entries(record_column: str) -> Column:
    """Return the ``key``/``value`` entries of a record decoded as a map, keeping the last entry for duplicate keys."""
    keys = map_keys(record_column)
    entries = map_entries(record_column)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )
