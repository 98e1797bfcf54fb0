"""Loading of typed tables that persist across sessions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
)

from roadledger.datasets import (
    CRASH_ID,
    CRASHES,
    DATASETS,
    LANDED_ARRIVAL,
    PERSONS,
    VEHICLES,
    Dataset,
)
from roadledger.functions import ColumnOrName
from roadledger.functions.conversion import parse_as_type
from roadledger.operators.columns import union_all
from roadledger.operators.ordering import with_row_number, paginate
from roadledger.plans.entities import first_vehicles, get_latest_versions
from roadledger.sources.database import Database
from roadledger.sources.landed import read_dataset, read_movies
from roadledger.workspace import resolve_output_folder, run_concurrently

# Seed rows for a new movie table.
SEED_MOVIES = (("The Kettle's Errand", 1968, 6.5), ("A Detour, Twice", 1994, 7.1))


def cast_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast ids, numbers and dates; unparseable or out-of-range values become null. Times of day stay strings."""
    target_types = {
        name: dtype
        for name, dtype in dataset.value_types.items()
        if name in df.columns and dtype != "time"
    }
    return df.withColumns(
        {name: parse_as_type(name, dtype) for name, dtype in target_types.items()}
    )


def load_collisions(
    database: Database, crashes: DataFrame, vehicles: DataFrame, persons: DataFrame
) -> None:
    """Deduplicate the raw crashes and vehicles, then overwrite the three typed tables, creating them if needed."""

    def load_table(dataset: Dataset, df: DataFrame) -> None:
        typed = cast_columns(df.drop(LANDED_ARRIVAL.page), dataset)
        database.create_table(dataset.name, typed.schema, exist_ok=True)
        database.replace(dataset.name, typed)

    run_concurrently(
        database.spark,
        partial(load_table, CRASHES, get_latest_versions(crashes)),
        partial(
            load_table,
            VEHICLES,
            first_vehicles(vehicles).drop(
                "crash_date", "crash_time", "merge_key_vehicle"
            ),
        ),
        partial(load_table, PERSONS, persons.drop("crash_date", "crash_time")),
    )


def load_collision_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load crashes, vehicles and persons into typed tables, reopen them, and return the typed values of every row."""
    database = Database(spark, f"{resolve_output_folder(spark, output_dir)}/database")
    load_collisions(
        database, *(read_dataset(spark, data_dir, dataset) for dataset in DATASETS)
    )
    database = database.reopen()
    tables = {dataset.name: database.table(dataset.name) for dataset in DATASETS}
    tables[PERSONS.name] = tables[PERSONS.name].withColumnRenamed(
        "vehicle_id", "person_vehicle_id"
    )
    return union_all(
        table.withColumn("table_name", lit(name)) for name, table in tables.items()
    ).select(
        "table_name",
        "row_no",
        CRASH_ID,
        "unique_id",
        "person_vehicle_id",
        "crash_date",
        "latitude",
        "longitude",
        "number_of_persons_injured",
        "vehicle_year",
        "vehicle_occupants",
        "person_age",
    )


def movie_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_rows: Sequence[tuple] = SEED_MOVIES,
) -> DataFrame:
    """Create the movie table, insert the seed rows, append the landed movies, then reopen it and scan it in order.

    Fails if the output folder already contains a movie table.
    """
    movies = read_movies(spark, data_dir)
    database = Database(
        spark, f"{resolve_output_folder(spark, output_dir)}/movie_database"
    )
    database.create_table("movie", movies.schema)
    if "movie" not in database.tables() or database.has_table("no_such_table"):
        raise RuntimeError(
            f"The catalog does not list the tables of {database.location} as they were created."
        )
    database.insert_values("movie", first_rows)
    database.append("movie", movies)
    return _add_row_numbers(
        database.reopen().table("movie"), ["year", "title", "score"]
    )


def _add_row_numbers(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Number the rows of a table without a key. A unique tiebreaker lets the sort spread duplicates across tasks."""
    with_tiebreaker = df.withColumn("serial", monotonically_increasing_id())
    return with_row_number(with_tiebreaker, [*order_by, "serial"], "sort_pos").drop(
        "serial"
    )


def _year_desc_order() -> list[Column]:
    return [desc_nulls_last("year"), asc_nulls_last("title")]


def newest_movies(
    spark: SparkSession, data_dir: str, *, size: int = 2, skip: int = 0
) -> DataFrame:
    """Return one page of movies, newest first. Titles break ties, and null years and titles sort last."""
    page = paginate(
        read_movies(spark, data_dir).select("title", "year"),
        _year_desc_order(),
        size,
        "fetch_no",
        skip,
    )
    return page.withColumn("fetch_no", col("fetch_no").cast("int"))


def movies_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movies with a row number, ordered from newest to oldest."""
    return _add_row_numbers(
        read_movies(spark, data_dir).select("title", "year"), _year_desc_order()
    )
