"""Load landed responses into tables with pinned schemas."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from roadledger.datasets import (
    CRASH_ID,
    CRASHES,
    DATASETS,
    FETCHED_ARRIVAL,
    LANDED_ARRIVAL,
    Dataset,
)
from roadledger.operators.columns import union_all, with_columns_no_pushdown
from roadledger.operators.duplicates import keep_last, find_page_duplicates
from roadledger.operators.ordering import with_row_number
from roadledger.operators.skew import salted_join, estimate_num_partitions
from roadledger.sources.batches import BATCH_COLUMN, BatchLog
from roadledger.sources.files import (
    append_csv_log,
    glob_paths,
    store_parquet,
    write_csv,
)
from roadledger.sources.landed import (
    build_landed_schema,
    read_dataset,
    read_responses,
    table_path,
)
from roadledger.sources.responses import (
    decode_dataset,
    parse_page_records,
    explode_records,
    reject_reason,
    get_rejected_pages,
)
from roadledger.workspace import (
    checkpoint,
    resolve_output_folder,
    stage,
    run_concurrently,
)

_UNKNOWN_DATASET = "unknown_dataset"


class DecodedFeed:
    """Responses for all registered datasets, parsed in a single pass and staged with one column per dataset."""

    def __init__(self, responses: DataFrame) -> None:
        dataset_names = [dataset.name for dataset in DATASETS]
        parsed_columns = {
            dataset.name: when(
                col("dataset") == dataset.name, parse_page_records(dataset.schema)
            )
            for dataset in DATASETS
        }
        pages = with_columns_no_pushdown(responses, parsed_columns).withColumn(
            "n_records", coalesce(*map(array_size, dataset_names))
        )
        reason = when(~col("dataset").isin(dataset_names), _UNKNOWN_DATASET).when(
            isnull("n_records"), reject_reason()
        )
        self.spark = responses.sparkSession
        self._pages = stage(pages.withColumn("reason", reason).drop("body"))

    def records(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's records, with ``fetch_id`` and ``record_pos`` as the leading columns."""
        return explode_records(self._pages.withColumnRenamed(dataset.name, "records"))

    def sizes(self) -> DataFrame:
        """Return each response for a registered dataset with its ``n_records``, which is null if it is invalid."""
        registered_pages = self._pages.filter(
            ~col("reason").eqNullSafe(_UNKNOWN_DATASET)
        )
        return registered_pages.drop(*(dataset.name for dataset in DATASETS))

    def rejects(self) -> DataFrame:
        """Return the rejected responses, each with its rejection reason."""
        return get_rejected_pages(self._pages)


def log_duplicates(records: DataFrame, dataset: Dataset, folder: str) -> None:
    """Append records whose key is duplicated within their page or in an earlier page to the dataset's audit log."""
    duplicates_df = find_page_duplicates(
        records, dataset.upsert_key, FETCHED_ARRIVAL.page, FETCHED_ARRIVAL.order
    )
    append_csv_log(duplicates_df, f"{folder}/fetched_duplicate_{dataset.name}")


def store_dataset(records: DataFrame, dataset: Dataset, folder: str) -> DataFrame:
    """Overwrite and return a dataset's table, keeping the latest record per upsert key if the dataset has one."""
    path = f"{folder}/{dataset.name}"
    if not dataset.upsert_key:
        return store_parquet(records, path)
    stored_df, _ = run_concurrently(
        records.sparkSession,
        lambda: store_parquet(
            keep_last(records, [dataset.upsert_key], FETCHED_ARRIVAL.order), path
        ),
        lambda: log_duplicates(records, dataset, folder),
    )
    return stored_df


def pack_field_values(
    records: DataFrame,
    dataset: Dataset,
    passthrough_columns: Sequence[str] = FETCHED_ARRIVAL.order,
) -> DataFrame:
    """Pack a dataset's pinned columns into one array so that datasets with different schemas can be unioned."""
    return records.select(
        lit(dataset.name).alias("dataset"),
        *passthrough_columns,
        array(*dataset.columns).alias("field_values"),
    )


def ingest_crash_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest version of each crash into a table, logging duplicates and rejected responses."""
    folder = resolve_output_folder(spark, output_dir)
    pages = checkpoint(decode_dataset(read_responses(spark, data_dir), CRASHES))
    stored_df, _ = run_concurrently(
        spark,
        lambda: store_dataset(explode_records(pages), CRASHES, folder),
        lambda: write_csv(get_rejected_pages(pages), f"{folder}/rejected_responses"),
    )
    return stored_df


def ingest_all_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each registered dataset into its own table and return the union of the stored records."""
    folder = resolve_output_folder(spark, output_dir)
    feed = DecodedFeed(read_responses(spark, data_dir))

    def ingest_dataset(dataset: Dataset) -> DataFrame:
        return pack_field_values(
            store_dataset(feed.records(dataset), dataset, folder), dataset
        )

    _, *tables = run_concurrently(
        spark,
        lambda: write_csv(feed.rejects(), f"{folder}/rejected_responses"),
        *(partial(ingest_dataset, dataset) for dataset in DATASETS),
    )
    return union_all(tables)


def land_feed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the responses into landed tables for downstream jobs and return the union of their rows.

    Records are not deduplicated. ``row_no`` gives the arrival order, and the page column identifies the source
    response. Reruns in the same folder are incremental: they append new responses and leave existing rows unchanged.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = {
        dataset.name: BatchLog(
            spark, table_path(folder, dataset.name), build_landed_schema(dataset)
        )
        for dataset in DATASETS
    }
    for table in tables.values():
        if glob_paths(spark, table.path) and not glob_paths(
            spark, f"{table.path}/{BATCH_COLUMN}=*"
        ):
            raise FileExistsError(
                f"{table.path} holds a table that was not landed from the feed."
            )
    high_water_marks = {
        name: table.read().agg(F.max("row_no") + 1, F.max(LANDED_ARRIVAL.page)).first()
        for name, table in tables.items()
    }

    responses = read_responses(spark, data_dir)
    for name, (_, last_page) in high_water_marks.items():
        if last_page is not None:
            responses = responses.filter(
                (col("dataset") != name) | (col(FETCHED_ARRIVAL.page) > last_page)
            )
    feed = DecodedFeed(responses)

    def append_new_records(dataset: Dataset) -> DataFrame:
        table, (next_row_no, _) = tables[dataset.name], high_water_marks[dataset.name]
        numbered_df = with_row_number(
            feed.records(dataset),
            FETCHED_ARRIVAL.order,
            "row_no",
            start=next_row_no or 0,
        )
        table.commit(
            table.next_batch(),
            numbered_df.withColumnRenamed(FETCHED_ARRIVAL.page, LANDED_ARRIVAL.page),
        )
        return pack_field_values(
            table.read(), dataset, [*LANDED_ARRIVAL.order, LANDED_ARRIVAL.page]
        )

    return union_all(
        run_concurrently(
            spark, *(partial(append_new_records, dataset) for dataset in DATASETS)
        )
    )


def read_incoming_crash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``collision_id`` of every fetched crash record without decoding any other field."""
    return explode_records(
        decode_dataset(read_responses(spark, data_dir), CRASHES, (CRASH_ID,))
    )


def incoming_crash_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each fetched crash record as already stored or new. Records with a null id always count as new."""
    incoming_ids = checkpoint(read_incoming_crash_ids(spark, data_dir))
    crashes = read_dataset(spark, data_dir, CRASHES)
    stored_ids = crashes.select(CRASH_ID).distinct().withColumn("found", lit(True))
    num_partitions = estimate_num_partitions(incoming_ids, crashes)
    flagged_df = salted_join(
        incoming_ids,
        stored_ids,
        [CRASH_ID],
        "left",
        spread_by=FETCHED_ARRIVAL.order,
        tasks=num_partitions,
    )
    return flagged_df.select(
        *FETCHED_ARRIVAL.order, CRASH_ID, isnotnull("found").alias("already_stored")
    )
