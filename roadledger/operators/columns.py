"""Operators for selecting, renaming and reordering DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in schema order, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (
                field.name
                if field.name in existing_cols
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as empty."""
    return conform_to_schema(spark.range(1).drop("id").limit(0), schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike with ``createDataFrame``, reading it starts no Python workers."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.tvf.inline(values.cast(ArrayType(row_type)))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises ``ValueError`` if a column does not exist."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"Cannot drop columns that the table lacks: {', '.join(missing)}"
        )
    return df.drop(*columns)


def move_columns_after(df: DataFrame, anchor: str, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` directly after ``anchor``, in the given order."""
    other_cols = [name for name in df.columns if name not in columns]
    insert_at = other_cols.index(anchor) + 1
    return df.select(*other_cols[:insert_at], *columns, *other_cols[insert_at:])


def suffix_conflicting_columns(
    df: DataFrame, other_cols: Sequence[str], suffix: str
) -> DataFrame:
    """Add a suffix to columns whose names conflict with ``other_cols`` from the other side of a join."""
    return df.withColumnsRenamed(
        {name: name + suffix for name in df.columns if name in other_cols}
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append or replace expensive columns, blocking predicate pushdown so that each is evaluated only once.

    With ``withColumns``, Spark would inline the expressions into every filter that references them. Wrapping them in a
    generator prevents this, because such filters cannot be pushed through it.
    """
    generator = inline(array(struct(*columns.values()))).alias(*columns)
    return df.select(*(name for name in df.columns if name not in columns), generator)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
