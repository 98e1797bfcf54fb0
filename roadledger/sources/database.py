"""Typed Spark catalog tables whose data persists across sessions."""

import hashlib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.operators.columns import create_literal_df
from roadledger.sources.files import resolve_absolute_path, glob_paths


class TableExistsError(ValueError):
    """Raised when creating a table that already exists."""


class Database:
    """A directory of Parquet tables, registered as a database in the Spark catalog.

    Existing tables are registered when the directory is opened, so no persistent metastore is required.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        # The catalog would resolve a relative path against its warehouse directory.
        location = resolve_absolute_path(spark, location)
        self.spark = spark
        self.location = location
        self.name = f"roadledger_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{escaped_location}'"
        )
        for marker in glob_paths(spark, f"{location}/*/_SUCCESS"):
            table = marker.split("/")[-2]
            if not self.has_table(table):
                spark.catalog.createTable(
                    self._qualified(table), path=f"{location}/{table}", source="parquet"
                )

    def tables(self) -> list[str]:
        catalog_tables = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(
            table.tableName for table in catalog_tables if not table.isTemporary
        )

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def create_table(
        self, table: str, schema: StructType, *, exist_ok: bool = False
    ) -> None:
        """Create an empty table."""
        if self.has_table(table):
            if exist_ok:
                return
            raise TableExistsError(f"Table {table} already exists in {self.location}.")
        path = f"{self.location}/{table}"
        empty_df = self.spark.catalog.createTable(
            self._qualified(table), path=path, source="parquet", schema=schema
        )
        # Write an empty file to persist the schema, so the table can be reopened before any data is loaded.
        self.append(table, empty_df.limit(0))

    def insert_values(self, table: str, rows: Sequence[Sequence[Any]]) -> None:
        """Insert literal rows. Values are added to the query plan as literals and are never parsed as SQL."""
        self.append(
            table, create_literal_df(self.spark, rows, self.table(table).schema)
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.select(*self.table(table).columns).write.insertInto(self._qualified(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, so that loads are idempotent."""
        df.select(*self.table(table).columns).write.insertInto(
            self._qualified(table), overwrite=True
        )

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def reopen(self) -> "Database":
        """Drop the catalog entries and re-register the tables from their files, as a new session would.

        Only external tables can be dropped without deleting their data. All tables created by this class are external.
        """
        for table in map(self._qualified, self.tables()):
            if self.spark.catalog.getTable(table).tableType == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {table}")
        return Database(self.spark, self.location)

    def _qualified(self, table: str) -> str:
        if not table.isidentifier():
            raise ValueError(f"Not a valid table name: {table!r}")
        return f"{self.name}.`{table}`"
