"""Base class for streaming jobs, with support for backfilling from landed tables."""

import math
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from roadledger.functions.arrays import constant_array, count_bounds_below
from roadledger.operators.columns import union_all
from roadledger.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_settings,
)
from roadledger.sources.batches import BatchLog
from roadledger.workspace import run_concurrently

# Default maximum number of rows per backfill micro-batch.
ROWS_PER_BATCH = 500_000_000

_DELIVERY_COLUMN = "delivery"
# Delivery sizes have a relative error of about 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 100
# State grows with the number of distinct keys, so keep it on disk in RocksDB and upload only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under a single folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply_batch`."""
        return union_all(streams)

    @abstractmethod
    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is the trigger interval. Without it, the query processes all available data and stops.

        ``partitions`` overrides the session's number of shuffle partitions. For a stateful job, the first run fixes
        that number permanently, and each partition adds overhead to every batch regardless of its size.
        """
        writer = (
            self.plan(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        settings[SHUFFLE_PARTITIONS] = str(
            partitions or get_shuffle_partitions(self.spark)
        )
        with temporary_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def backfill(
        self,
        *tables: DataFrame,
        by: str,
        batch_rows: int = ROWS_PER_BATCH,
        min_deliveries: int = 3,
        partitions: int | None = None,
    ) -> None:
        """Stream landed tables through the job, range-partitioned on ``by`` into evenly sized, ascending deliveries.

        A delivery is one micro-batch of up to roughly ``batch_rows`` rows; rows with the same ``by`` value are never
        split. The query stops after each delivery and restarts for the next. Rerunning a backfill resumes a failed
        run and picks up any rows appended to the tables since.
        """
        inboxes = [
            BatchLog(
                self.spark,
                f"{self.folder}/inbox/{i}",
                table.schema,
                split_by=_DELIVERY_COLUMN,
            )
            for i, table in enumerate(tables)
        ]

        def process_deliveries(batch: int) -> None:
            for delivery in sorted(
                {
                    delivery_id
                    for inbox in inboxes
                    for _, delivery_id in inbox.parts([batch])
                }
            ):
                streams = (inbox.stream(batch, delivery) for inbox in inboxes)
                self.start(*streams, partitions=partitions).awaitTermination()

        batch = min(inbox.next_batch() for inbox in inboxes)
        if batch:
            process_deliveries(batch - 1)
        new_dfs = [
            _get_undelivered_rows(table, inbox, batch, by)
            for table, inbox in zip(tables, inboxes, strict=True)
        ]
        n_rows = sum(run_concurrently(self.spark, *(df.count for df in new_dfs)))
        n_deliveries = max(min_deliveries, math.ceil(n_rows / batch_rows))
        writes = (
            partial(_write_to_inbox, df, inbox, batch, by, n_deliveries)
            for df, inbox in zip(new_dfs, inboxes)
        )
        run_concurrently(self.spark, *writes)
        process_deliveries(batch)


def _get_undelivered_rows(
    table: DataFrame, inbox: BatchLog, n_batches: int, by: str
) -> DataFrame:
    """Return the rows appended to ``table`` since the inbox's first ``n_batches`` batches were written."""
    high_watermark, n_delivered = (
        inbox.read(range(n_batches)).agg(F.max(by), count("*")).first()
        if n_batches
        else (None, 0)
    )
    if high_watermark is None:
        return table
    if table.filter(col(by) <= high_watermark).count() != n_delivered:
        raise ValueError(
            f"Rows that were already delivered to {inbox.path} have changed; backfill a new folder."
        )
    return table.filter(col(by) > high_watermark)


def _write_to_inbox(
    rows: DataFrame, inbox: BatchLog, batch: int, by: str, n_deliveries: int
) -> None:
    """Write rows to the inbox in one pass, split at quantiles of ``by``. Computing those scans only that column."""
    percentiles = constant_array(
        (i / n_deliveries for i in range(1, n_deliveries + 1)), "double"
    )
    upper_bounds = (
        rows.agg(
            percentile_approx(by, percentiles, _QUANTILE_ACCURACY * n_deliveries)
        ).first()[0]
        or []
    )
    inbox.commit(
        batch,
        rows.withColumn(
            _DELIVERY_COLUMN, count_bounds_below(upper_bounds[:-1], col(by))
        ),
    )
