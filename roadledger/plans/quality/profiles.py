"""Profiling reports for raw columns and keys."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    element_at,
    expr,
    get,
    isnotnull,
    lit,
    when,
)

from roadledger.datasets import CRASH_ID, CRASHES, DATASETS, PERSONS, VEHICLES, Dataset
from roadledger.functions.conversion import parse_as_type
from roadledger.functions.numeric import parse_decimal, parse_integer
from roadledger.functions.text import is_blank
from roadledger.operators.bloom import BloomFilter
from roadledger.operators.columns import union_all
from roadledger.operators.profiling import (
    count_invalid,
    count_matching_values,
    estimate_distinct,
    find_frequent_values,
    profile_key_uniqueness,
    profile_columns,
)
from roadledger.plans.etl.wide import load_wide_export
from roadledger.plans.feeds.ingest import read_incoming_crash_ids
from roadledger.sources.files import read_csv, write_csv
from roadledger.sources.landed import read_dataset
from roadledger.workspace import resolve_output_folder, run_concurrently

CANDIDATE_KEYS = {
    CRASHES.name: [[CRASH_ID]],
    VEHICLES.name: [["unique_id"], ["vehicle_id"], [CRASH_ID, "unique_id"]],
    PERSONS.name: [["unique_id"], ["person_id"]],
}
# Strings treated as null when a CSV file is read without a schema.
CSV_NULL_TOKENS = ("NULL", "null", "NaN", "nan", "NA", "N/A", "n/a", "None")
# Inferable CSV column types, from narrowest to widest. Each can represent all values of the preceding types.
CSV_TYPES = ["integer", "decimal", "text"]


def run_report_per_table(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Dataset], DataFrame],
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Run a report on each raw table and union the results, adding a ``table_name`` column."""

    def run_report(dataset: Dataset) -> DataFrame:
        df = read_dataset(spark, data_dir, dataset)
        return report_fn(df, dataset).select(lit(dataset.name).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, *(partial(run_report, dataset) for dataset in datasets))
    )


def _value_at_column_pos(values: list) -> Column:
    """Return the element of ``values`` at each row's 1-based ``column_pos``."""
    return element_at(lit(values), col("column_pos"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: data type, row, non-null and blank counts, and whether it contains nulls."""

    def build_report(df: DataFrame, dataset: Dataset) -> DataFrame:
        profile = count_matching_values(df, dataset.columns, n_blank=is_blank)
        data_type = _value_at_column_pos(
            [field.dataType.simpleString() for field in dataset.schema]
        ).alias("data_type")
        return profile.select(
            "column_name", "column_pos", data_type, "n_rows", "n_non_null", "n_blank"
        )

    profile = run_report_per_table(spark, data_dir, build_report).withColumn(
        "has_nulls", expr("n_non_null < n_rows")
    )
    return profile.withColumn(
        "table_has_nulls", bool_or("has_nulls").over(Window.partitionBy("table_name"))
    )


def key_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total and distinct counts of each candidate key to show which keys are unique."""

    def build_report(df: DataFrame, dataset: Dataset) -> DataFrame:
        return union_all(
            profile_key_uniqueness(df, key) for key in CANDIDATE_KEYS[dataset.name]
        )

    return run_report_per_table(spark, data_dir, build_report)


def type_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all values in each date, time and numeric column parse, and report the first invalid value."""

    def build_report(df: DataFrame, dataset: Dataset) -> DataFrame:
        # Any integer that fits in 64 bits is valid, even if the column's storage type is narrower.
        expected_types = [
            "bigint" if dtype == "int" else dtype
            for dtype in dataset.value_types.values()
        ]
        parse_checks = (
            when(
                _value_at_column_pos(
                    [expected == dtype for expected in expected_types]
                ),
                isnotnull(parse_as_type("value", dtype)),
            )
            for dtype in dict.fromkeys(expected_types)
        )
        return count_invalid(
            df, list(dataset.value_types), coalesce(*parse_checks), "row_no"
        ).select(
            "column_name",
            _value_at_column_pos(
                ["integer" if dtype == "bigint" else dtype for dtype in expected_types]
            ).alias("expected_type"),
            "n_non_null",
            "n_invalid",
            (col("n_invalid") == 0).alias("conforms"),
            "first_invalid",
        )

    return run_report_per_table(spark, data_dir, build_report)


def infer_csv_types(spark: SparkSession, path: str) -> DataFrame:
    """Return each CSV column's name, counts and narrowest inferred type. One nonconforming value widens the type."""
    df = read_csv(spark, path)
    value = col("value")
    is_present = ~value.isin(*CSV_NULL_TOKENS)
    # Strings that sort after all digits cannot be numeric, so most values are classified without parsing.
    type_index = (
        when(value >= ":", 2)
        .when(isnotnull(parse_integer(value)), 0)
        .when(isnotnull(parse_decimal(value)), 1)
        .otherwise(2)
    )
    inferred_type = coalesce(
        get(lit(CSV_TYPES), F.max(when(is_present, type_index))), lit("text")
    )
    profile = profile_columns(
        df,
        df.columns,
        inferred_type.alias("inferred_type"),
        count_if(is_present).alias("n_present"),
    )
    return profile.selectExpr(
        "column_name", "inferred_type", "n_rows", "n_present AS n_non_null"
    )


def csv_type_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw tables as CSV and report the type inferred for each column when read without a schema."""
    folder = resolve_output_folder(spark, output_dir)

    def build_report(df: DataFrame, dataset: Dataset) -> DataFrame:
        write_csv(df.select(*dataset.columns), f"{folder}/exported_{dataset.name}")
        return infer_csv_types(spark, f"{folder}/exported_{dataset.name}")

    return run_report_per_table(spark, data_dir, build_report)


def collision_export_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: str | None = None,
) -> DataFrame:
    """Report the inferred type and counts of each column in a wide CSV ``export``, writing one if none is given."""
    folder = resolve_output_folder(spark, output_dir)
    load_wide_export(spark, data_dir, folder, export)
    return infer_csv_types(spark, export or f"{folder}/collisions")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column, in one pass and without shuffling values."""

    def build_report(df: DataFrame, dataset: Dataset) -> DataFrame:
        return profile_columns(
            df, dataset.columns, estimate_distinct("value").alias("approx_distinct")
        )

    return run_report_per_table(spark, data_dir, build_report).drop(
        "column_pos", "n_rows"
    )


def approx_hot_join_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Detect placeholder ids that account for a large share of vehicles or persons and would skew joins and counts."""

    def build_report(df: DataFrame, dataset: Dataset) -> DataFrame:
        id_columns = [name for name in dataset.columns if name.endswith("_id")]
        return find_frequent_values(df, id_columns, min_share).toDF(
            "column_name", "id_value", "approx_rows"
        )

    return run_report_per_table(spark, data_dir, build_report, [VEHICLES, PERSONS])


def approx_known_crash_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check incoming crash ids against a saved Bloom filter of the stored ids, so that few need an exact lookup."""
    path = f"{resolve_output_folder(spark, output_dir)}/known_crash_filter"
    BloomFilter.of(read_dataset(spark, data_dir, CRASHES), CRASH_ID).save(path)
    return BloomFilter.load(spark, path).screen(
        read_incoming_crash_ids(spark, data_dir), CRASH_ID, "maybe_stored"
    )
