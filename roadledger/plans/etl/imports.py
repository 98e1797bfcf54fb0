"""Split a wide table export into normalised tables that support lookups by crash ID."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from roadledger.datasets import CRASH_ID, CRASHES, PERSONS, VEHICLES
from roadledger.operators.columns import create_empty_df, union_all
from roadledger.operators.duplicates import keep_first
from roadledger.operators.packing import apply_with_packed_columns
from roadledger.plans.etl.wide import WideJoin, load_wide_export
from roadledger.sources.files import store_parquet
from roadledger.workspace import resolve_output_folder, stage, run_concurrently


def split_export(wide_table: DataFrame) -> dict[str, DataFrame]:
    """Split the wide table into distinct crashes, distinct vehicles and all persons, with their exported columns."""
    columns = wide_table.columns
    vehicle_start = columns.index("unique_id")
    person_start = columns.index("merge_key_vehicle") + 1
    crash_columns = columns[:vehicle_start]
    vehicle_columns = columns[vehicle_start:person_start]

    # Empty and null IDs are indistinguishable in an export, but their merge keys have different prefixes.
    crash_key = [CRASH_ID, col("merge_key_vehicle").startswith("_")]
    has_vehicle = coalesce(
        *(name for name in vehicle_columns if name != "merge_key_vehicle")
    ).isNotNull()
    persons = wide_table.filter("merge_key_person IS NOT NULL").select(
        *columns[person_start:]
    )
    crashes = apply_with_packed_columns(
        wide_table.select(*crash_columns, "merge_key_vehicle"),
        lambda df: keep_first(df, crash_key, ["merge_key_vehicle"]),
        keep=[CRASH_ID, "merge_key_vehicle"],
    )
    return {
        CRASHES.name: crashes.select(*crash_columns),
        VEHICLES.name: apply_with_packed_columns(
            wide_table.filter(has_vehicle).select(CRASH_ID, *vehicle_columns),
            DataFrame.distinct,
        ),
        PERSONS.name: persons.withColumnsRenamed(
            {f"{name}_person": name for name in PERSONS.columns}
        ),
    }


def import_collision_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: str | None = None,
) -> DataFrame:
    """Import a wide CSV ``export`` into crash, vehicle and person Parquet tables, and return their main columns.

    The export is not modified. If none is given, one is first generated from the landed tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = split_export(stage(load_wide_export(spark, data_dir, folder, export)))

    def write_table(name: str) -> DataFrame:
        # Sorting each file lets a lookup by ID skip nearly all Parquet pages.
        stored = store_parquet(
            tables[name].sortWithinPartitions(CRASH_ID), f"{folder}/imported_{name}"
        )
        return stored.withColumn("table_name", lit(name))

    return union_all(
        run_concurrently(spark, *(partial(write_table, name) for name in tables))
    ).select(
        *("table_name", CRASH_ID, "unique_id", "vehicle_id"),
        *("borough", "zip_code", "cross_street_name", "number_of_persons_injured"),
        *(
            "vehicle_type",
            "public_property_damage_type",
            "person_type",
            "person_age",
            "safety_equipment",
        ),
    )


def look_up_imported_collision(
    spark: SparkSession, output_dir: str, collision_id: str
) -> dict[str, DataFrame]:
    """Return a crash's rows from each table written by :func:`import_collision_export`, by exact string match on ID."""
    matches_id = col(CRASH_ID) == collision_id
    empty_tables = split_export(create_empty_df(spark, WideJoin().schema(spark)))
    return {
        name: spark.read.schema(df.schema)
        .parquet(f"{output_dir}/imported_{name}")
        .filter(matches_id)
        for name, df in empty_tables.items()
    }
