"""Prepare the crash, vehicle and person datasets for joining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadledger.datasets import (
    CRASH_ID,
    CRASHES,
    FACTOR_COLUMNS,
    LANDED_ARRIVAL,
    PERSONS,
    VEHICLE_TYPE_COLUMNS,
    VEHICLES,
)
from roadledger.functions.keys import build_merge_key
from roadledger.functions.temporal import parse_timestamp
from roadledger.functions.text import concat_distinct_values
from roadledger.operators.columns import drop_columns, move_columns_after
from roadledger.operators.duplicates import find_duplicates
from roadledger.plans.entities import (
    first_vehicles,
    get_latest_versions,
    with_vehicle_key,
)
from roadledger.sources.files import write_csv
from roadledger.sources.landed import read_dataset, table_path
from roadledger.workspace import checkpoint, resolve_output_folder, run_concurrently

REDUNDANT_CRASH_COLUMNS = ("location", *VEHICLE_TYPE_COLUMNS)
REDUNDANT_CHILD_COLUMNS = ("crash_date", "crash_time")


def prepare_crashes(
    crashes: DataFrame,
    order: Sequence[str] = LANDED_ARRIVAL.order,
    date_formats: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest version of each crash, parse its date and concatenate its distinct contributing factors.

    Drops the vehicle type columns, which the vehicles dataset provides, and ``location``, which duplicates the coordinates.
    """
    crash_timestamp = parse_timestamp("crash_date", date_formats)
    factors = concat_distinct_values(FACTOR_COLUMNS)
    latest_crashes = get_latest_versions(crashes, order, within)
    transformed = latest_crashes.withColumns(
        {"crash_date": crash_timestamp, "event_collision_factors": factors}
    )
    return drop_columns(transformed, [*REDUNDANT_CRASH_COLUMNS, *FACTOR_COLUMNS]).drop(
        LANDED_ARRIVAL.page
    )


def prepare_vehicle_records(vehicles: DataFrame) -> DataFrame:
    """Prepare all vehicle records for joining, adding ``merge_key_vehicle`` without deduplicating."""
    return _prepare_child_table(with_vehicle_key(vehicles), "vehicle")


def prepare_vehicles(
    vehicles: DataFrame,
    order: Sequence[str] = LANDED_ARRIVAL.order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Prepare vehicles for joining, adding ``merge_key_vehicle`` and keeping the first record for each key."""
    return _prepare_child_table(first_vehicles(vehicles, order, within), "vehicle")


def prepare_persons(persons: DataFrame) -> DataFrame:
    """Prepare all person records for joining, adding ``merge_key_person`` as the foreign key to their vehicle."""
    return _prepare_child_table(persons, "person").withColumn(
        "merge_key_person", build_merge_key(CRASH_ID, "vehicle_id")
    )


def find_duplicate_vehicles(
    vehicles: DataFrame, order: Sequence[str] = LANDED_ARRIVAL.order
) -> DataFrame:
    """Return all vehicle records with a duplicate merge key. ``kept`` flags the record used in the join."""
    duplicates = find_duplicates(
        prepare_vehicle_records(vehicles), ["merge_key_vehicle"], order
    )
    return move_columns_after(
        duplicates.withColumnRenamed("is_first", "kept"), order[-1], ["kept"]
    )


def _prepare_child_table(df: DataFrame, prefix: str) -> DataFrame:
    """Drop the redundant crash date and time columns, and add ``prefix`` to the contributing factor column names."""
    factor_renames = {
        name: f"{prefix}_{name}"
        for name in ("contributing_factor_1", "contributing_factor_2")
    }
    return (
        drop_columns(df, REDUNDANT_CHILD_COLUMNS)
        .drop(LANDED_ARRIVAL.page)
        .withColumnsRenamed(factor_renames)
    )


def transform_crashes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Publish the latest version of each crash, with its date parsed and its contributing factors concatenated.

    ``date_formats`` are Spark datetime patterns, tried in order on non-ISO dates.
    """
    # Read with the stored schema, since the pinned schema would mask a missing column.
    raw_crashes = spark.read.parquet(table_path(data_dir, CRASHES.name))
    crashes = checkpoint(prepare_crashes(raw_crashes, date_formats=date_formats))
    write_csv(
        crashes.drop(*LANDED_ARRIVAL.order),
        f"{resolve_output_folder(spark, output_dir)}/transformed_crashes",
    )
    return crashes


def transform_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the first record of each vehicle with its merge key, and write an audit of duplicate keys."""
    folder = resolve_output_folder(spark, output_dir)
    raw_vehicles = read_dataset(spark, data_dir, VEHICLES)

    def publish_vehicles() -> DataFrame:
        vehicles = checkpoint(prepare_vehicles(raw_vehicles))
        write_csv(
            vehicles.drop(*LANDED_ARRIVAL.order), f"{folder}/transformed_vehicles"
        )
        return vehicles

    published, _ = run_concurrently(
        spark,
        publish_vehicles,
        lambda: write_csv(
            find_duplicate_vehicles(raw_vehicles), f"{folder}/vehicle_duplicates"
        ),
    )
    return published


def transform_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all person records with a merge key, which ends in ``NULL`` for persons without a vehicle."""
    persons = prepare_persons(read_dataset(spark, data_dir, PERSONS))
    write_csv(
        persons.drop(*LANDED_ARRIVAL.order),
        f"{resolve_output_folder(spark, output_dir)}/transformed_persons",
    )
    return persons


def vehicle_duplicate_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all vehicle records with a duplicate merge key, flagging the record kept by deduplication."""
    duplicates = checkpoint(
        find_duplicate_vehicles(read_dataset(spark, data_dir, VEHICLES))
    )
    write_csv(
        duplicates, f"{resolve_output_folder(spark, output_dir)}/vehicle_duplicates"
    )
    return duplicates
