"""Consistency checks across the crash, vehicle and person datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    from_json,
    isnull,
    sort_array,
    when,
    zeroifnull,
)

from roadledger.datasets import (
    CRASH_ID,
    LANDED_ARRIVAL,
    PERSONS,
    VEHICLE_TYPE_COLUMNS,
    VEHICLES,
)
from roadledger.functions.numeric import parse_count, parse_decimal
from roadledger.functions.temporal import format_time, parse_date, parse_time
from roadledger.functions.text import clean_label, distinct_clean_labels
from roadledger.operators.columns import union_all, with_columns_no_pushdown
from roadledger.operators.skew import salted_join
from roadledger.plans.entities import read_current_crashes, first_vehicles
from roadledger.sources.landed import read_dataset
from roadledger.workspace import checkpoint

_ROLES = ("pedestrians", "cyclist", "motorist")


def child_time_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles and persons whose denormalized crash date or time differs from the parent crash record."""
    children = union_all(
        read_dataset(spark, data_dir, dataset).selectExpr(
            f"'{dataset.name}' AS table_name",
            "row_no",
            CRASH_ID,
            "crash_date AS child_date",
            "crash_time AS child_time",
        )
        for dataset in (VEHICLES, PERSONS)
    )
    crashes = read_current_crashes(spark, data_dir).select(
        CRASH_ID, "crash_date", "crash_time"
    )
    joined = salted_join(children, crashes, [CRASH_ID], spread_by=LANDED_ARRIVAL.order)
    # Identical strings parse to the same value, so comparing them first skips parsing for nearly all rows.
    candidates = joined.filter("child_date <> crash_date OR child_time <> crash_time")
    date_columns = {name: parse_date(name) for name in ("child_date", "crash_date")}
    time_columns = {
        name: format_time(parse_time(name), "HH:mm")
        for name in ("child_time", "crash_time")
    }
    compared = with_columns_no_pushdown(
        candidates, date_columns | time_columns
    ).selectExpr(
        "table_name",
        "row_no",
        CRASH_ID,
        *date_columns,
        *time_columns,
        "(child_date <> crash_date) IS TRUE AS date_differs",
        "(child_time <> crash_time) IS TRUE AS time_differs",
    )
    return compared.filter("date_differs OR time_differs")


def location_redundancy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often ``location``, which the ETL drops as redundant, actually matches a crash's coordinates."""
    parsed_location = from_json("location", "latitude string, longitude string")
    crashes = read_current_crashes(spark, data_dir).withColumn(
        "location", parsed_location
    )

    def parse_lat_lon(prefix: str) -> Column:
        lat = parse_decimal(f"{prefix}latitude")
        lon = parse_decimal(f"{prefix}longitude")
        return when(lat.isNotNull() & lon.isNotNull(), array(lat, lon))

    agreement = (
        when(isnull("in_columns") & isnull("in_location"), "neither")
        .when(isnull("in_location"), "only_in_columns")
        .when(isnull("in_columns"), "only_in_location")
        .when(col("in_columns") == col("in_location"), "same")
        .otherwise("different")
    )
    with_coordinates = crashes.withColumns(
        {"in_columns": parse_lat_lon(""), "in_location": parse_lat_lon("location.")}
    )
    return with_coordinates.groupBy(agreement.alias("agreement")).agg(
        count("*").alias("n_crashes"), F.min(CRASH_ID).alias("example_collision_id")
    )


def vehicle_type_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes whose vehicle type columns differ from the types in their vehicle records."""
    vehicles = first_vehicles(read_dataset(spark, data_dir, VEHICLES))
    crash_types = read_current_crashes(spark, data_dir).select(
        CRASH_ID, distinct_clean_labels(VEHICLE_TYPE_COLUMNS).alias("listed")
    )
    crash_types = checkpoint(crash_types)
    type_counts = checkpoint(
        vehicles.groupBy(CRASH_ID, clean_label("vehicle_type").alias("type")).count()
    )
    # Collect only the distinct types of known crashes. All but at most five per crash appear in the output anyway.
    matched_counts = salted_join(
        type_counts,
        crash_types.select(CRASH_ID),
        [CRASH_ID],
        "semi",
        spread_by=["type"],
    )
    vehicle_summary = matched_counts.groupBy(CRASH_ID).agg(
        F.sum("count").alias("n_vehicles"), collect_list("type").alias("recorded")
    )
    recorded_types = coalesce("recorded", array())
    differences = crash_types.join(vehicle_summary, CRASH_ID, "left").select(
        CRASH_ID,
        zeroifnull("n_vehicles").alias("n_vehicles"),
        sort_array(array_except("listed", recorded_types)).alias("only_in_crash"),
        sort_array(array_except(recorded_types, "listed")).alias("only_in_vehicles"),
    )
    return differences.filter("size(only_in_crash) > 0 OR size(only_in_vehicles) > 0")


def casualty_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes whose injury and death totals differ from their per-role sums, or exceed the distinct person count."""
    totals, role_sums = {}, {}
    for severity in ("injured", "killed"):
        totals[severity] = parse_count(f"number_of_persons_{severity}")
        role_sums[f"{severity}_by_role"] = sum(
            parse_count(f"number_of_{role}_{severity}") for role in _ROLES
        )
    casualty_counts = (
        read_current_crashes(spark, data_dir)
        .withColumns(totals | role_sums)
        .select(CRASH_ID, *totals, *role_sums)
    )
    person_counts = (
        read_dataset(spark, data_dir, PERSONS)
        .groupBy(CRASH_ID)
        .agg(count_distinct("unique_id").alias("n_people"))
    )

    checks = {
        "injured_sum": "injured <> injured_by_role",
        "killed_sum": "killed <> killed_by_role",
        "too_few_people": "injured + killed > n_people",
    }
    failed_checks = array_compact(
        array(*(when(expr(condition), name) for name, condition in checks.items()))
    )
    joined = casualty_counts.join(person_counts, CRASH_ID, "left").fillna(
        {"n_people": 0}
    )
    return joined.filter(" OR ".join(checks.values())).withColumn(
        "problems", failed_checks
    )
