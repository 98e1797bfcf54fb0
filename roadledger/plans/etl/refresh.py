"""Incrementally refresh stored tables from newly fetched pages, writing only the affected rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, struct, when
from pyspark.sql.types import LongType

from roadledger.datasets import (
    CRASH_ID,
    CRASHES,
    DATASETS,
    FETCHED_ARRIVAL,
    LANDED_ARRIVAL,
)
from roadledger.functions.keys import build_crash_group_key
from roadledger.operators.columns import conform_to_schema, union_all
from roadledger.operators.skew import join_on
from roadledger.plans.entities import get_latest_versions
from roadledger.plans.etl.wide import WideJoin
from roadledger.sources.batches import BatchLog
from roadledger.sources.buckets import BucketedLog, GroupedTable, KeyedTable
from roadledger.sources.landed import read_dataset, read_datasets, read_responses
from roadledger.sources.responses import (
    decode_dataset,
    build_record_schema,
    explode_records,
)
from roadledger.workspace import (
    checkpoint,
    resolve_output_folder,
    stage,
    run_concurrently,
)

_ALL_COLUMNS = tuple(
    dict.fromkeys(name for dataset in DATASETS for name in dataset.columns)
)


def upsert_crashes(table: KeyedTable, crashes: DataFrame) -> DataFrame:
    """Upsert deduplicated crashes into the table as one batch. Matching rows are replaced in full.

    Returns each ``collision_id`` with its ``change_kind``: inserted, updated or unchanged.
    """
    row_struct = struct(*CRASHES.columns)
    incoming = crashes.select(CRASH_ID, row_struct.alias("new"))
    existing = table.read(only=crashes).select(CRASH_ID, row_struct.alias("old"))
    joined = join_on(incoming, existing, [CRASH_ID], "left", nulls_equal=True)
    change_kind = (
        when(isnull("old"), "inserted")
        .when(equal_null("old", "new"), "unchanged")
        .otherwise("updated")
    )
    changes = checkpoint(joined.select(change_kind.alias("change_kind"), "new.*"))
    table.commit(
        table.changes.next_batch(), changes.filter("change_kind <> 'unchanged'")
    )
    return changes.select(CRASH_ID, "change_kind")


def upsert_feed_into_crashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched crash pages into the stored crash table, and return the table with each row's ``change_kind``.

    The table is initialised from the landed crashes, unless an earlier run in the same folder has already done so.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/current_crashes",
        CRASHES.schema,
        [CRASH_ID],
    )
    records = explode_records(decode_dataset(read_responses(spark, data_dir), CRASHES))
    fetched_crashes, _ = run_concurrently(
        spark,
        lambda: stage(get_latest_versions(records, FETCHED_ARRIVAL.order)),
        lambda: table.commit(
            0, get_latest_versions(read_dataset(spark, data_dir, CRASHES))
        ),
    )
    change_kinds = upsert_crashes(table, fetched_crashes)
    joined = join_on(table.read(), change_kinds, [CRASH_ID], "left", nulls_equal=True)
    return joined.select(
        coalesce("change_kind", lit("untouched")).alias("change_kind"), *CRASHES.columns
    )


class StoredWideTable:
    """A wide table built from the landed datasets and incrementally updated from feed pages.

    All source records are retained alongside the table, because a late-arriving crash can match previously orphaned
    child records. Records are bucketed by crash ID, so a small feed reads only a few buckets. Batch 0 is the initial
    load from the landed records; each later batch rebuilds the crashes that its records reference.
    """

    # Landed rows have a null fetch ID, so they sort before all fetched records.
    _ORDER = (*FETCHED_ARRIVAL.order, *LANDED_ARRIVAL.order)

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        schema = build_record_schema(("family", "dataset", *_ALL_COLUMNS)).add(
            "row_no", LongType()
        )
        self.records = BucketedLog(spark, f"{folder}/all_records", schema, ["family"])
        self.applied = BatchLog(spark, f"{folder}/applied_pages", "fetch_id bigint")
        self.table = GroupedTable(
            spark, f"{folder}/current_collisions", WideJoin().schema(spark), [CRASH_ID]
        )

    def apply(self, responses: DataFrame) -> None:
        """Complete any batches left pending by an interrupted run, then apply the unprocessed responses."""
        run_concurrently(self.spark, self._build, self._keep_landed_records)
        self._catch_up()
        new_responses = responses.join(self.applied.read(), "fetch_id", "anti")
        self._log(
            explode_records(
                decode_dataset(new_responses, dataset), ["dataset", "fetch_id"]
            )
            for dataset in DATASETS
        )
        self._catch_up()

    def read(self) -> DataFrame:
        return self.table.read()

    def _build(self) -> None:
        if not self.table.changes.batches():
            self._join(
                0, read_datasets(self.spark, self.data_dir), LANDED_ARRIVAL.order
            )

    def _join(
        self, batch_id: int, datasets: Iterable[DataFrame], order: tuple[str, ...]
    ) -> None:
        wide_join = WideJoin(order, keys_per_crash=True, buckets=self.table.n_buckets)
        self.table.commit(batch_id, wide_join.from_raw(*datasets), gathered=True)

    def _keep_landed_records(self) -> None:
        if not self.records.changes.batches():
            landed_datasets = zip(
                DATASETS, read_datasets(self.spark, self.data_dir), strict=True
            )
            self._log(
                df.withColumn("dataset", lit(dataset.name))
                for dataset, df in landed_datasets
            )

    def _log(self, tables: Iterable[DataFrame]) -> None:
        # IDs such as 1 and 1_2, or null and "nan", can produce the same vehicle key, so they are rebuilt together.
        records = union_all(tables).withColumn(
            "family", build_crash_group_key(CRASH_ID)
        )
        self.records.commit(
            self.records.changes.next_batch(),
            conform_to_schema(records, self.records.changes.schema),
        )

    def _catch_up(self) -> None:
        for batch_id in range(
            self.table.changes.next_batch(), self.records.changes.next_batch()
        ):
            new_records = self.records.changes.read([batch_id])
            self.applied.commit(batch_id, new_records.select("fetch_id").distinct())
            affected_records = stage(
                self.records.read(
                    batch_id, only=stage(new_records.select("family").distinct())
                )
            )
            datasets = (
                affected_records.filter(col("dataset") == dataset.name).select(
                    *self._ORDER, *dataset.columns
                )
                for dataset in DATASETS
            )
            self._join(batch_id, datasets, self._ORDER)


def incremental_wide_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the stored wide table if needed, apply the fetched pages to it, and return its main columns."""
    stored_table = StoredWideTable(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    stored_table.apply(read_responses(spark, data_dir))
    return stored_table.read().select(
        CRASH_ID,
        "crash_time",
        "borough",
        "latitude",
        "longitude",
        "number_of_persons_injured",
        "unique_id",
        "vehicle_type",
        "unique_id_person",
        "person_type",
        "person_age",
    )
