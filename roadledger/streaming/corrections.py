"""Streaming jobs that maintain tables from the latest version of each crash, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    max_by,
    trunc,
    when,
    zeroifnull,
)

from roadledger.datasets import CRASH_ID, CRASHES
from roadledger.functions.numeric import parse_count
from roadledger.functions.temporal import (
    format_month_name,
    parse_date,
    format_year_month,
)
from roadledger.operators.columns import union_all
from roadledger.plans.entities import (
    CASUALTY_COLUMNS,
    get_latest_versions,
    with_lat_lon,
)
from roadledger.sources.batches import BatchLog
from roadledger.sources.buckets import KeyedTable
from roadledger.sources.landed import build_landed_schema, read_dataset
from roadledger.streaming.job import ROWS_PER_BATCH, StreamJob
from roadledger.workspace import (
    checkpoint,
    resolve_output_folder,
    stage,
    run_concurrently,
)


class CrashUpsert(StreamJob):
    """Upserts a stream of crashes into ``table``, keeping the version with the highest ``row_no`` per crash."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/crashes",
            build_landed_schema(CRASHES),
            [CRASH_ID],
            version="row_no",
        )

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        self.table.commit(batch, get_latest_versions(rows))


class MonthlyCounts(StreamJob):
    """Aggregates a stream of crashes into monthly totals, published after each batch.

    Totals are updated incrementally: each batch retracts the previous versions of its crashes and adds the latest
    ones, which avoids a full recomputation.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        crash_schema = (
            "collision_id string, row_no bigint, month date, n_injured bigint"
        )
        self._crashes = KeyedTable(
            spark, f"{folder}/crashes", crash_schema, [CRASH_ID], version="row_no"
        )
        self._totals = BatchLog(
            spark, f"{folder}/totals", "month date, n_crashes bigint, n_injured bigint"
        )

    def plan(self, crashes: DataFrame) -> DataFrame:
        month = trunc(parse_date("crash_date"), "month")
        injured = zeroifnull(parse_count("number_of_persons_injured"))
        return crashes.select(
            CRASH_ID, "row_no", month.alias("month"), injured.alias("n_injured")
        )

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        self._crashes.commit(batch, get_latest_versions(rows))
        changes = self._crashes.changes.read([batch])
        previous_versions = stage(self._crashes.read(batch - 1, only=changes))
        latest_versions = get_latest_versions(previous_versions.unionByName(changes))
        totals_and_deltas = [
            self._totals.read([batch - 1] if batch else []),
            previous_versions.selectExpr(
                "month", "-1 AS n_crashes", "-n_injured AS n_injured"
            ),
            latest_versions.selectExpr("month", "1 AS n_crashes", "n_injured"),
        ]
        totals = (
            union_all(totals_and_deltas)
            .groupBy("month")
            .agg(*(F.sum(name).alias(name) for name in ("n_crashes", "n_injured")))
        )
        self._totals.commit(batch, totals.filter("month IS NOT NULL AND n_crashes > 0"))

    def totals(self) -> DataFrame:
        """Return the most recently published monthly totals."""
        return self._totals.read(self._totals.batches()[-1:]).select(
            format_year_month("month").alias("crash_date_YM"),
            format_month_name("month").alias("crash_date_Month"),
            "n_crashes",
            "n_injured",
        )


class CoordinateRouting(StreamJob):
    """Routes each crash in a stream to the usable or quarantine table, based on its latest coordinates."""

    _SCHEMA = "row_no bigint, collision_id string, destination string, Lat_x double, Lon_y double, ever_bad boolean"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._tables = {
            name: KeyedTable(spark, f"{folder}/{name}", self._SCHEMA, [CRASH_ID])
            for name in ("usable", "quarantine")
        }

    def plan(self, crashes: DataFrame) -> DataFrame:
        latest = (
            with_lat_lon(crashes, check_range=False)
            .groupBy(CRASH_ID)
            .agg(
                F.max("row_no").alias("row_no"),
                max_by("lat", "row_no").alias("Lat_x"),
                max_by("lon", "row_no").alias("Lon_y"),
                bool_or(isnull("lat")).alias("ever_bad"),
                bool_or(isnotnull("lat")).alias("ever_usable"),
            )
        )
        return latest.withColumn(
            "destination", when(isnull("Lat_x"), "quarantine").otherwise("usable")
        )

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        # A rerouted crash is also written to its previous table, where the new destination acts as a tombstone.
        routed = checkpoint(rows)
        run_concurrently(
            self.spark,
            lambda: self._tables["usable"].commit(batch, routed.filter("ever_usable")),
            lambda: self._tables["quarantine"].commit(batch, routed.filter("ever_bad")),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return both tables as of the last batch committed to both, so each crash appears in exactly one."""
        batch = min(table.changes.next_batch() for table in self._tables.values()) - 1
        return {
            name: table.read(as_of=batch).filter(col("destination") == name)
            for name, table in self._tables.items()
        }


def stream_crash_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_rows: int = ROWS_PER_BATCH,
    partitions: int | None = None,
) -> DataFrame:
    """Stream the crashes through an upsert and return the latest version of each crash."""
    job = CrashUpsert(spark, f"{resolve_output_folder(spark, output_dir)}/crash_upsert")
    job.backfill(
        read_dataset(spark, data_dir, CRASHES),
        by="row_no",
        batch_rows=batch_rows,
        partitions=partitions,
    )
    return job.table.read()


def stream_monthly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_rows: int = ROWS_PER_BATCH,
    partitions: int | None = None,
) -> DataFrame:
    """Stream the crashes and return monthly crash and injury totals with corrections applied."""
    job = MonthlyCounts(
        spark, f"{resolve_output_folder(spark, output_dir)}/running_monthly_counts"
    )
    crashes = read_dataset(spark, data_dir, CRASHES).select(
        "row_no", CRASH_ID, "crash_date", CASUALTY_COLUMNS["n_injured"]
    )
    job.backfill(crashes, by="row_no", batch_rows=batch_rows, partitions=partitions)
    return job.totals()


def stream_coordinate_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_rows: int = ROWS_PER_BATCH,
    partitions: int | None = None,
) -> DataFrame:
    """Stream the crashes into the usable and quarantine tables, rerouting on corrections, and return their union."""
    job = CoordinateRouting(
        spark, f"{resolve_output_folder(spark, output_dir)}/coordinate_routing"
    )
    crashes = read_dataset(spark, data_dir, CRASHES).select(
        "row_no", CRASH_ID, "latitude", "longitude"
    )
    job.backfill(crashes, by="row_no", batch_rows=batch_rows, partitions=partitions)
    return union_all(job.tables().values())
