"""Schema drift handling. Fields outside the pinned schema are stored in the ``extra_fields`` map column."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    posexplode,
    sort_array,
    transform,
    try_element_at,
)
from pyspark.sql.types import MapType, StringType, StructType

from roadledger.datasets import Dataset, build_string_schema
from roadledger.sources.files import MAX_CSV_COLUMNS, read_csv_header, read_csv
from roadledger.sources.responses import get_field_entries

EXTRA_FIELDS = "extra_fields"
MAP_RECORD_TYPE = MapType(StringType(), StringType())


def explode_map_records(
    pages: DataFrame, dataset: Dataset, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode pages decoded as :data:`MAP_RECORD_TYPE` into one row per record.

    The result has ``keep_columns``, ``record_pos``, the pinned columns and ``extra_fields``.
    """
    records = pages.select(
        *keep_columns, posexplode("records").alias("record_pos", "record")
    )
    return records.withColumn(
        "fields", map_from_entries(get_field_entries("record"))
    ).select(
        *keep_columns,
        "record_pos",
        *(col("fields")[name].alias(name) for name in dataset.columns),
        map_filter("fields", lambda name, _: ~name.isin(*dataset.columns)).alias(
            EXTRA_FIELDS
        ),
    )


def list_extra_fields(df: DataFrame) -> DataFrame:
    """Convert ``extra_fields`` to a sorted array of ``name=value`` strings, skipping null values."""
    entries = map_entries(map_filter(EXTRA_FIELDS, lambda _, value: value.isNotNull()))
    return df.withColumn(
        EXTRA_FIELDS,
        sort_array(transform(entries, lambda e: concat_ws("=", e.key, e.value))),
    )


def collect_extra_field_names(df: DataFrame) -> list[str]:
    """Return the sorted, distinct extra field names. Raise ``ValueError`` if they exceed the CSV column limit."""
    max_fields = MAX_CSV_COLUMNS - len(df.columns)
    names = df.select(explode(map_keys(EXTRA_FIELDS))).distinct().take(max_fields + 1)
    if len(names) > max_fields:
        raise ValueError(
            f"The records have more than {max_fields} unknown fields, which is too wide for a CSV file."
        )
    return sorted(name for (name,) in names)


def expand_extra_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``extra_fields`` with one column per field in ``names``.

    A field name that collides with an existing column, ignoring trailing underscores, is escaped by appending an
    underscore. This keeps column names unique and lets :func:`read_csv_with_extra_fields` recover the original names.
    """
    base_columns = df.drop(EXTRA_FIELDS).columns
    extra_columns = (
        try_element_at(EXTRA_FIELDS, lit(name)).alias(
            name + "_" * _has_name_collision(name, base_columns)
        )
        for name in names
    )
    return df.select(*base_columns, *extra_columns)


def read_csv_with_extra_fields(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a CSV whose leading columns match ``schema``, packing the remaining columns into ``extra_fields``."""
    header = read_csv_header(spark, path) or schema.names
    if header[: len(schema)] != schema.names:
        raise ValueError(
            f"{path} does not begin with the columns {', '.join(schema.names)}."
        )
    extra_columns = {f"field_{i}": name for i, name in enumerate(header[len(schema) :])}
    df = read_csv(
        spark,
        path,
        StructType([*schema, *build_string_schema(tuple(extra_columns))]),
        keep_empty_text=True,
    )
    names = [
        name.removesuffix("_" * _has_name_collision(name, schema.names))
        for name in extra_columns.values()
    ]
    extra_fields = map_from_arrays(lit(names), array(*extra_columns)).cast(
        MAP_RECORD_TYPE
    )
    return df.select(*schema.names, extra_fields.alias(EXTRA_FIELDS))


def _has_name_collision(name: str, reserved_names: Collection[str]) -> bool:
    return name.rstrip("_") in (*reserved_names, "")
