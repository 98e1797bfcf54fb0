"""Streaming duplicate detection across micro-batches and restarts.

Each job keeps one value per key in Spark's state store, as a streaming aggregate. The cost of a batch is therefore
independent of how long the stream has run, and hot keys are partially aggregated before the shuffle. The state for a
batch's keys is passed to the batch function as extra rows unioned with the records.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from roadledger.datasets import CRASH_ID, CRASHES, LANDED_ARRIVAL, VEHICLES
from roadledger.operators.columns import create_empty_df, union_all
from roadledger.operators.skew import find_hot_keys, salted_join, with_group_totals
from roadledger.plans.etl.transforms import prepare_vehicle_records
from roadledger.sources.batches import BatchLog
from roadledger.sources.landed import build_landed_schema, read_dataset
from roadledger.streaming.job import ROWS_PER_BATCH, StreamJob
from roadledger.workspace import (
    checkpoint,
    resolve_output_folder,
    stage,
    run_concurrently,
)


class DuplicateAudit(StreamJob):
    """Writes crash IDs duplicated within or across pages to ``log``. Expects whole pages in ascending order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.log = BatchLog(
            spark,
            f"{folder}/log",
            "row_no bigint, page_no bigint, collision_id string, "
            "within_page boolean, seen_before boolean, first_page_no bigint",
        )

    def plan(self, crashes: DataFrame) -> DataFrame:
        first_pages = crashes.groupBy(CRASH_ID).agg(
            F.min(LANDED_ARRIVAL.page).alias("first_page_no")
        )
        return union_all(
            [
                crashes.select(*LANDED_ARRIVAL.order, LANDED_ARRIVAL.page, CRASH_ID),
                first_pages,
            ]
        )

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        rows = stage(rows)
        records = rows.filter("row_no IS NOT NULL").drop("first_page_no")
        first_pages = rows.filter("row_no IS NULL").select(CRASH_ID, "first_page_no")
        within_page = (count("*") > 1).alias("within_page")
        counted = with_group_totals(
            records,
            [CRASH_ID, LANDED_ARRIVAL.page],
            [within_page],
            spread_by=LANDED_ARRIVAL.order,
        )
        hot_keys = find_hot_keys(records, [CRASH_ID])
        joined = salted_join(
            counted,
            first_pages,
            [CRASH_ID],
            "left",
            spread_by=LANDED_ARRIVAL.order,
            hot=hot_keys,
        )
        flagged = joined.withColumn(
            "seen_before", expr("(page_no > first_page_no) IS TRUE")
        )
        self.log.commit(batch, flagged.filter("within_page OR seen_before"))


class VehicleDedup(StreamJob):
    """Deduplicates a stream of vehicles, which must be in arrival order.

    First occurrences are written to ``vehicles`` and later duplicates to ``audit``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = prepare_vehicle_records(
            create_empty_df(spark, build_landed_schema(VEHICLES))
        ).schema
        self.vehicles = BatchLog(spark, f"{folder}/vehicles", schema)
        self.audit = BatchLog(spark, f"{folder}/later_copies", schema)

    def plan(self, vehicles: DataFrame) -> DataFrame:
        records = prepare_vehicle_records(vehicles)
        first_rows = records.groupBy("merge_key_vehicle").agg(
            F.min("row_no").alias("row_no")
        )
        return union_all(
            [records, first_rows.select("row_no", lit(True).alias("is_marker"))]
        )

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        # Match first occurrences to their marker rows on row_no, which unlike the merge key cannot be skewed.
        flagged = rows.withColumn(
            "is_first", count("is_marker").over(Window.partitionBy("row_no")) > 0
        )
        records = checkpoint(flagged.filter("is_marker IS NULL"))
        run_concurrently(
            self.spark,
            lambda: self.vehicles.commit(batch, records.filter("is_first")),
            lambda: self.audit.commit(batch, records.filter("NOT is_first")),
        )


def stream_duplicate_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_rows: int = ROWS_PER_BATCH,
    partitions: int | None = None,
) -> DataFrame:
    """Stream the crashes in page order and return the log of IDs duplicated within a page or from an earlier page."""
    job = DuplicateAudit(
        spark, f"{resolve_output_folder(spark, output_dir)}/duplicate_audit"
    )
    crashes = read_dataset(spark, data_dir, CRASHES).select(
        *LANDED_ARRIVAL.order, LANDED_ARRIVAL.page, CRASH_ID
    )
    job.backfill(
        crashes, by=LANDED_ARRIVAL.page, batch_rows=batch_rows, partitions=partitions
    )
    return job.log.read()


def stream_vehicle_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_rows: int = ROWS_PER_BATCH,
    partitions: int | None = None,
) -> DataFrame:
    """Stream the vehicles, write duplicates to an audit table, and return the deduplicated records."""
    job = VehicleDedup(
        spark, f"{resolve_output_folder(spark, output_dir)}/vehicle_dedup"
    )
    job.backfill(
        read_dataset(spark, data_dir, VEHICLES),
        by="row_no",
        batch_rows=batch_rows,
        partitions=partitions,
    )
    return job.vehicles.read()
