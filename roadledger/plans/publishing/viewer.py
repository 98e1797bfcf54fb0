"""Table previews, pagination and JSON documents for browsing individual crashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    lit,
    sort_array,
    struct,
)

from roadledger.datasets import (
    CRASH_ID,
    CRASHES,
    DATASETS,
    LANDED_ARRIVAL,
    PERSONS,
    VEHICLES,
)
from roadledger.functions.keys import is_valid_vehicle_id
from roadledger.functions.temporal import format_time, parse_date, parse_time
from roadledger.operators.columns import union_all
from roadledger.operators.ordering import paginate
from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.plans.entities import read_current_crashes, first_vehicles
from roadledger.sources.files import store_json
from roadledger.sources.landed import read_dataset
from roadledger.workspace import resolve_output_folder

_PREVIEW_COLUMNS = ("row_no", CRASH_ID, "unique_id", "crash_date", "crash_time")


def table_previews(spark: SparkSession, data_dir: str, *, size: int = 5) -> DataFrame:
    """Return the first rows of each raw table, in arrival order."""
    previews = []
    for dataset in DATASETS:
        raw = read_dataset(spark, data_dir, dataset)
        projected = raw.select(
            *(name for name in _PREVIEW_COLUMNS if name in raw.columns)
        )
        first_rows = paginate(projected, LANDED_ARRIVAL.order, size, "preview_pos")
        previews.append(first_rows.withColumn("table_name", lit(dataset.name)))
    return union_all(previews).select(
        "table_name", col("preview_pos").cast("int"), *_PREVIEW_COLUMNS
    )


def browse_crashes_page(
    spark: SparkSession, data_dir: str, *, skip: int = 200, size: int = 100
) -> DataFrame:
    """Return one page of the crash list, newest first. The id breaks ties, so pages never overlap or leave gaps."""
    crashes = read_current_crashes(spark, data_dir).withColumns(
        {"crash_date": parse_date("crash_date"), "crash_time": parse_time("crash_time")}
    )
    projected = crashes.select(
        CRASH_ID, "crash_date", "crash_time", "borough", "on_street_name"
    )
    order_by = [desc_nulls_last("crash_date"), desc_nulls_last("crash_time"), CRASH_ID]
    return paginate(projected, order_by, size, "list_pos", skip).withColumn(
        "crash_time", format_time("crash_time")
    )


def crash_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one JSON document per crash, with its vehicles in arrival order and their occupant counts.

    People are counted rather than nested, so the document stays small even for a crash with very many of them.
    """
    persons = read_dataset(spark, data_dir, PERSONS)
    person_counts = persons.groupBy(CRASH_ID).agg(count("*").alias("n_persons"))
    occupants = persons.filter(is_valid_vehicle_id("vehicle_id"))
    occupant_counts = occupants.groupBy(
        CRASH_ID, col("vehicle_id").alias("unique_id")
    ).agg(count("*").alias("n_persons"))

    crashes = read_current_crashes(spark, data_dir)
    vehicles = read_dataset(spark, data_dir, VEHICLES)
    vehicles_with_counts = (
        first_vehicles(vehicles)
        .join(occupant_counts, [CRASH_ID, "unique_id"], "left")
        .fillna({"n_persons": 0})
    )
    # Drop orphaned vehicles first, so that collect_list only builds arrays that appear in the output.
    hot_keys = find_hot_keys(vehicles, [CRASH_ID])
    crash_ids = read_dataset(spark, data_dir, CRASHES).select(CRASH_ID).distinct()
    matched_vehicles = salted_join(
        vehicles_with_counts,
        crash_ids,
        [CRASH_ID],
        spread_by=LANDED_ARRIVAL.order,
        hot=hot_keys,
    )
    vehicle_entry = struct(
        "row_no", struct("unique_id", "vehicle_type", "n_persons").alias("vehicle")
    )
    vehicles_by_crash = matched_vehicles.groupBy(CRASH_ID).agg(
        sort_array(collect_list(vehicle_entry)).alias("entries"),
        F.sum("n_persons").alias("n_linked"),
    )

    documents = (
        crashes.join(person_counts, CRASH_ID, "left")
        .join(vehicles_by_crash, CRASH_ID, "left")
        .selectExpr(
            CRASH_ID,
            "crash_date",
            "borough",
            "zeroifnull(n_persons) AS n_persons",
            "zeroifnull(n_persons) - zeroifnull(n_linked) AS n_unlinked",
            "coalesce(entries.vehicle, array()) AS vehicle_list",
        )
    )
    return store_json(
        documents, f"{resolve_output_folder(spark, output_dir)}/crash_documents"
    )
