"""Tables and samples for analysts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, sha2, when

from roadledger.datasets import (
    CRASH_ID,
    CRASHES,
    LANDED_ARRIVAL,
    PERSONS,
    VEHICLES,
    Dataset,
)
from roadledger.functions.keys import is_valid_vehicle_id
from roadledger.functions.temporal import parse_timestamp
from roadledger.functions.text import normalize_label_or_unknown
from roadledger.operators.duplicates import top_n_per_key
from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.plans.entities import (
    OCCUPANT_KEY,
    read_current_crashes,
    first_vehicles,
    get_joinable_vehicles,
)
from roadledger.sources.files import store_parquet, write_csv
from roadledger.sources.landed import read_dataset
from roadledger.workspace import (
    checkpoint,
    resolve_output_folder,
    stage,
    run_concurrently,
)


def person_table_with_pedestrians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every person in a known crash with crash and vehicle details, including those the wide table drops.

    ``vehicle_link`` is "none" for people without a vehicle id, and "dangling" if their crash has no matching vehicle.
    """
    persons = read_dataset(spark, data_dir, PERSONS).drop("crash_date")
    crashes = read_current_crashes(spark, data_dir).select(
        CRASH_ID, parse_timestamp("crash_date").alias("crash_date"), "borough"
    )
    vehicles = get_joinable_vehicles(
        first_vehicles(read_dataset(spark, data_dir, VEHICLES)),
        "vehicle_type",
        "vehicle_make",
    )
    hot_crashes, hot_vehicles = run_concurrently(
        spark,
        lambda: find_hot_keys(persons, [CRASH_ID]),
        lambda: find_hot_keys(persons, OCCUPANT_KEY),
    )

    crash_persons = salted_join(
        persons, crashes, [CRASH_ID], spread_by=LANDED_ARRIVAL.order, hot=hot_crashes
    )
    vehicle_lookup = vehicles.withColumn("found", lit(True))
    joined = salted_join(
        crash_persons,
        vehicle_lookup,
        OCCUPANT_KEY,
        "left",
        spread_by=LANDED_ARRIVAL.order,
        hot=hot_vehicles,
    )
    link_status = (
        when(col("found"), "linked")
        .when(is_valid_vehicle_id("vehicle_id"), "dangling")
        .otherwise("none")
    )
    person_table = joined.select(
        "row_no",
        CRASH_ID,
        "crash_date",
        "borough",
        "person_type",
        "person_age",
        "bodily_injury",
        link_status.alias("vehicle_link"),
        "vehicle_type",
        "vehicle_make",
    )
    return store_parquet(
        person_table, f"{resolve_output_folder(spark, output_dir)}/people"
    )


def stratified_crash_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    per_borough: int = 100,
) -> DataFrame:
    """Export a deterministic sample of crashes, stratified by borough, with all their vehicles and people.

    The crashes with the lowest SHA-256 hash of their id are selected, so neither row order nor partitioning matters.
    """
    folder = resolve_output_folder(spark, output_dir)
    crashes = read_current_crashes(spark, data_dir).select(
        CRASH_ID, "row_no", normalize_label_or_unknown("borough").alias("borough")
    )
    crashes = checkpoint(crashes)
    weights = crashes.groupBy("borough").agg(
        greatest(count("*") / per_borough, lit(1.0)).alias("sample_weight")
    )
    sampled_crashes = top_n_per_key(
        crashes, ["borough"], [sha2(CRASH_ID, 256)], per_borough, "draw_no"
    )
    sample = stage(sampled_crashes.join(weights, "borough"))

    def export_sample(dataset: Dataset, join_key: str) -> DataFrame:
        raw = read_dataset(spark, data_dir, dataset)
        sampled_rows = checkpoint(
            salted_join(
                raw,
                sample.select(join_key),
                [join_key],
                "semi",
                spread_by=LANDED_ARRIVAL.order,
            )
        )
        write_csv(
            sampled_rows.select(*LANDED_ARRIVAL.order, *dataset.columns),
            f"{folder}/sample_{dataset.name}",
        )
        return sampled_rows.groupBy(CRASH_ID).count()

    _, vehicle_counts, person_counts = run_concurrently(
        spark,
        partial(export_sample, CRASHES, "row_no"),
        partial(export_sample, VEHICLES, CRASH_ID),
        partial(export_sample, PERSONS, CRASH_ID),
    )
    return (
        sample.select(CRASH_ID, "borough", "sample_weight")
        .join(vehicle_counts.toDF(CRASH_ID, "n_vehicle_rows"), CRASH_ID, "left")
        .join(person_counts.toDF(CRASH_ID, "n_person_rows"), CRASH_ID, "left")
        .fillna(0, ["n_vehicle_rows", "n_person_rows"])
    )
