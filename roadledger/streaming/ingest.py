"""Streaming ingestion of landed responses into the pinned-schema tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadledger.datasets import DATASETS, PAGE_KEY
from roadledger.operators.columns import union_all
from roadledger.operators.skew import repartition_small_scan
from roadledger.plans.feeds.ingest import DecodedFeed, pack_field_values
from roadledger.sources.batches import BatchLog
from roadledger.sources.landed import read_responses
from roadledger.sources.responses import REJECT_SCHEMA, build_record_schema
from roadledger.streaming.job import StreamJob
from roadledger.workspace import resolve_output_folder, run_concurrently

# Each response holds a full page of records, so the micro-batch size is much smaller than for row-level streams.
RESPONSES_PER_BATCH = 10_000


class FeedIngest(StreamJob):
    """Decodes a response stream, appending records to their dataset's table and invalid responses to ``rejects``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = {
            dataset.name: BatchLog(
                spark, f"{folder}/{dataset.name}", build_record_schema(dataset.columns)
            )
            for dataset in DATASETS
        }
        self.rejects = BatchLog(spark, f"{folder}/rejected_responses", REJECT_SCHEMA)

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        feed = DecodedFeed(repartition_small_scan(rows, PAGE_KEY))
        run_concurrently(
            self.spark,
            lambda: self.rejects.commit(batch, feed.rejects()),
            *(
                partial(self.tables[dataset.name].commit, batch, feed.records(dataset))
                for dataset in DATASETS
            ),
        )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_rows: int = RESPONSES_PER_BATCH,
    partitions: int | None = None,
) -> DataFrame:
    """Stream the landed responses into the three dataset tables exactly once, and return the stored records."""
    job = FeedIngest(spark, f"{resolve_output_folder(spark, output_dir)}/feed_ingest")
    job.backfill(
        read_responses(spark, data_dir),
        by="fetch_id",
        batch_rows=batch_rows,
        partitions=partitions,
    )
    return union_all(
        pack_field_values(job.tables[dataset.name].read(), dataset)
        for dataset in DATASETS
    )
