"""Streaming join of persons to their vehicle and crash, with the three datasets arriving in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit

from roadledger.datasets import CRASH_ID
from roadledger.functions.keys import is_valid_vehicle_id
from roadledger.operators.columns import union_all
from roadledger.operators.duplicates import keep_first, keep_last
from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.plans.entities import OCCUPANT_KEY, get_joinable_vehicles
from roadledger.sources.buckets import BucketedLog, KeyedTable
from roadledger.sources.landed import read_datasets
from roadledger.streaming.job import ROWS_PER_BATCH, StreamJob
from roadledger.workspace import resolve_output_folder, stage

_REQUIRED_COLUMNS = {
    "row_no",
    CRASH_ID,
    "borough",
    "unique_id",
    "vehicle_type",
    "vehicle_id",
    "person_type",
}


class PartyLinking(StreamJob):
    """Joins crash, vehicle and person streams, and upserts each person with a vehicle and a crash into ``linked``.

    A stream-stream join could neither update a link after a correction nor salt a hot crash key. Instead, the three
    inputs are appended to a log bucketed by crash ID, which also buffers child rows until their parents arrive. Each
    micro-batch reads only the buckets of its crashes, and links only the affected persons.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._parties = BucketedLog(
            spark,
            f"{folder}/parties",
            "arrived_in bigint, collision_id string, crash_row_no bigint, borough string, "
            "vehicle_id string, vehicle_row_no bigint, vehicle_type string, person_row_no bigint, person_type string",
            [CRASH_ID],
        )
        self.linked = KeyedTable(
            spark,
            f"{folder}/linked",
            "person_row_no bigint, vehicle_row_no bigint, crash_row_no bigint, "
            "collision_id string, borough string, vehicle_type string, person_type string",
            ["person_row_no"],
        )

    def plan(
        self, crashes: DataFrame, vehicles: DataFrame, persons: DataFrame
    ) -> DataFrame:
        party_dfs = [
            crashes.selectExpr(CRASH_ID, "row_no AS crash_row_no", "borough"),
            get_joinable_vehicles(vehicles, "row_no", "vehicle_type").withColumnRenamed(
                "row_no", "vehicle_row_no"
            ),
            persons.filter(is_valid_vehicle_id("vehicle_id")).selectExpr(
                *OCCUPANT_KEY, "row_no AS person_row_no", "person_type"
            ),
        ]
        return union_all(party_dfs).filter(isnotnull(CRASH_ID))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._parties.commit(
            batch_id, batch_df.withColumn("arrived_in", lit(batch_id).cast("bigint"))
        )
        self.linked.commit(batch_id, self._changed_links(batch_id))

    def _changed_links(self, batch_id: int) -> DataFrame:
        """Return the new and updated links: those whose crash, vehicle or person arrived in this batch."""
        affected_crash_ids = stage(
            self._parties.changes.read([batch_id]).select(CRASH_ID).distinct()
        )
        parties = stage(self._parties.read(batch_id, only=affected_crash_ids))

        def select_party(party: str, *columns: str) -> DataFrame:
            df = parties.filter(isnotnull(f"{party}_row_no"))
            return df.select(
                CRASH_ID,
                f"{party}_row_no",
                *columns,
                col("arrived_in").alias(f"{party}_batch"),
            )

        crashes = keep_last(
            select_party("crash", "borough"), [CRASH_ID], ["crash_row_no"]
        )
        vehicles = keep_first(
            select_party("vehicle", "vehicle_id", "vehicle_type"),
            OCCUPANT_KEY,
            ["vehicle_row_no"],
        )
        hot_keys = find_hot_keys(select_party("vehicle"), [CRASH_ID])
        parents = salted_join(
            vehicles, crashes, [CRASH_ID], spread_by=["vehicle_row_no"], hot=hot_keys
        )
        persons = select_party("person", "vehicle_id", "person_type")
        links = salted_join(persons, parents, OCCUPANT_KEY, spread_by=["person_row_no"])
        return links.filter(
            greatest("crash_batch", "vehicle_batch", "person_batch") == batch_id
        )


def stream_party_linking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_rows: int = ROWS_PER_BATCH,
    partitions: int | None = None,
) -> DataFrame:
    """Stream the three datasets together, and return the persons that were linked to a vehicle and a crash."""
    job = PartyLinking(
        spark, f"{resolve_output_folder(spark, output_dir)}/party_linking"
    )
    tables = (
        table.drop(*set(table.columns) - _REQUIRED_COLUMNS)
        for table in read_datasets(spark, data_dir)
    )
    job.backfill(*tables, by="row_no", batch_rows=batch_rows, partitions=partitions)
    return job.linked.read()
