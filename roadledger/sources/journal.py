"""Persist responses from a slow service from within the tasks that call it.

Spark commits a job's output only after all its tasks have finished. When every call is billed, losing that output to a
failure is expensive, so tasks also write their responses to a journal, from which the next run recovers them.
"""

import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.sources.files import (
    resolve_absolute_path,
    glob_paths,
    get_task_file_system,
)

# A killed task loses at most this fraction of its rows, and no more than it received in one flush interval.
_MAX_UNFLUSHED_FRACTION = 0.01
_FLUSH_INTERVAL_SECONDS = 30


@dataclass(frozen=True)
class Journal:
    """A directory of small Parquet files, each written atomically."""

    path: str
    schema: StructType

    @classmethod
    def at(cls, spark: SparkSession, path: str, schema: StructType) -> "Journal":
        return cls(resolve_absolute_path(spark, path), schema)

    def recover(self, spark: SparkSession) -> DataFrame | None:
        """Return the journaled rows, or None if there are none. Retried tasks may have written duplicates."""
        pattern = f"{self.path}/part-*"
        return (
            spark.read.schema(self.schema).parquet(pattern)
            if glob_paths(spark, pattern)
            else None
        )

    def record(self, rows: Iterable[dict]) -> Iterator[dict]:
        """Yield the rows unchanged, periodically flushing them to the journal. Runs on executors."""
        buffer = []
        n_flushed = 0
        last_flush_time = time.monotonic()
        try:
            for row in rows:
                buffer.append(row)
                if (
                    len(buffer) > _MAX_UNFLUSHED_FRACTION * n_flushed
                    or time.monotonic() - last_flush_time > _FLUSH_INTERVAL_SECONDS
                ):
                    self._save(buffer)
                    buffer, n_flushed, last_flush_time = (
                        [],
                        n_flushed + len(buffer),
                        time.monotonic(),
                    )
                yield row
        finally:
            if buffer:
                self._save(buffer)

    def _save(self, rows: list[dict]) -> None:
        file_system, journal_dir = get_task_file_system(self.path)
        file_system.create_dir(journal_dir)
        file_name = f"part-{uuid.uuid4().hex}.parquet"
        table = pa.Table.from_pylist(rows, to_arrow_schema(self.schema))
        pq.write_table(table, f"{journal_dir}/_{file_name}", filesystem=file_system)
        file_system.move(f"{journal_dir}/_{file_name}", f"{journal_dir}/{file_name}")
