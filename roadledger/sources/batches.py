"""Parquet tables written in numbered batches.

Each batch is a ``batch=<n>`` directory and is committed once Spark writes its ``_SUCCESS`` marker. Readers therefore
never see a partial batch, an interrupted write leaves the previous state intact, and commits are idempotent.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from roadledger.operators.columns import create_empty_df
from roadledger.sources.files import glob_paths, create_overwrite_writer
from roadledger.sources.journal import Journal

BATCH_COLUMN = "batch"
ROW_IN_FILE = "row_in_file"


class BatchLog:
    """An append-only table. With ``split_by``, each batch is partitioned by that additional integer column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.split_by = split_by

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/{BATCH_COLUMN}=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        batch_dir = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        if not glob_paths(self.spark, f"{batch_dir}/_SUCCESS"):
            columns = (
                [*self.schema.names, self.split_by]
                if self.split_by
                else self.schema.names
            )
            writer = create_overwrite_writer(
                df.select(*columns), batch_dir, self.split_by
            )
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(batch_dir, compression="zstd")

    def next_journal(self) -> Journal:
        """Return the journal where tasks can persist rows of the next batch. It is ignored once that batch commits."""
        return Journal.at(
            self.spark, f"{self.path}.journal/{self.next_batch()}", self.schema
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_dirs = [
            f"{BATCH_COLUMN}={batch_id}"
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        return self._read_folders(batch_dirs).select(*self.schema.names)

    def parts(
        self, batch_ids: Collection[int], partition_ids: Collection[int] | None = None
    ) -> list[tuple[int, int]]:
        """List the (batch id, partition id) pairs in the given batches, optionally filtered to ``partition_ids``."""
        if not batch_ids or partition_ids is not None and not partition_ids:
            return []
        pattern = f"{BATCH_COLUMN}={_glob_alternation(batch_ids)}/{self.split_by}={'*' if partition_ids is None else _glob_alternation(partition_ids)}"
        matches = (
            re.search(r"=(\d+)/\w+=(\d+)$", path)
            for path in glob_paths(self.spark, f"{self.path}/{pattern}")
        )
        return sorted((int(match[1]), int(match[2])) for match in matches)

    def read_parts(self, partitions: Sequence[tuple[int, int]]) -> DataFrame:
        """Read the given partitions, including the ``batch`` and ``row_in_file`` columns."""
        return self._read_folders(
            [
                f"{BATCH_COLUMN}={batch_id}/{self.split_by}={n}"
                for batch_id, n in partitions
            ]
        ).drop(self.split_by)

    def stream(self, batch_id: int, partition_id: int) -> DataFrame:
        """Read one partition as a stream, empty if it does not exist. A query can resume with another partition."""
        pattern = f"{self.path}/{BATCH_COLUMN}={batch_id}/{self.split_by}={_glob_alternation([partition_id])}"
        return self.spark.readStream.schema(self.schema).parquet(
            pattern, recursiveFileLookup=True
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        if not folders:
            return create_empty_df(self.spark, schema.add(ROW_IN_FILE, LongType()))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.withColumn(ROW_IN_FILE, col("_metadata.row_index"))


def _glob_alternation(values: Collection[int]) -> str:
    return f"{{{','.join(map(str, values))}}}"
