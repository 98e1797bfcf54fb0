"""Data quality checks for rows that the two wide-table joins would reject or drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, lit, when, zeroifnull

from roadledger.datasets import (
    CRASH_ID,
    CRASHES,
    DATASETS,
    LANDED_ARRIVAL,
    PERSONS,
    VEHICLES,
)
from roadledger.functions.keys import (
    NULL_VEHICLE_ID,
    format_id,
    normalize_vehicle_id,
    build_merge_key,
    build_record_key,
)
from roadledger.operators.columns import union_all
from roadledger.operators.duplicates import DuplicateKeyError
from roadledger.operators.skew import (
    HotKeys,
    find_hot_keys,
    reduce_in_partitions,
    salted_join,
    estimate_num_partitions,
)
from roadledger.plans.entities import first_vehicles
from roadledger.sources.landed import read_datasets
from roadledger.workspace import checkpoint, run_concurrently


def join_cardinality_violations(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find raw join keys that violate the one-to-many assumption, and report whether they survive deduplication.

    With ``strict``, any violation raises :class:`DuplicateKeyError` instead.
    """

    def find_duplicate_keys(
        table_name: str, df: DataFrame, join_key: Column, dedup_key: Column
    ) -> DataFrame:
        record_counts = df.groupBy(join_key.alias("join_key"), dedup_key).agg(
            count("*").alias("n_rows"), F.min("row_no").alias("first_row_no")
        )
        key_counts = record_counts.groupBy("join_key").agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_row_no").alias("first_row_no"),
            count("*").alias("n_after_dedup"),
        )
        return key_counts.filter("n_rows > 1").select(
            lit(table_name).alias("table_name"), "*"
        )

    crashes, vehicles, _ = read_datasets(spark, data_dir)
    violations = union_all(
        [
            find_duplicate_keys(
                CRASHES.name, crashes, format_id(CRASH_ID), col(CRASH_ID)
            ),
            find_duplicate_keys(
                VEHICLES.name,
                vehicles,
                build_merge_key(CRASH_ID, "unique_id"),
                build_record_key(CRASH_ID, "unique_id"),
            ),
        ]
    ).withColumn("survives_dedup", col("n_after_dedup") > 1)

    top_violation = (
        violations.orderBy(desc("n_after_dedup"), "table_name", "join_key").first()
        if strict
        else None
    )
    if top_violation:
        raise DuplicateKeyError(
            f"The join key {top_violation.join_key!r} is held by {top_violation.n_rows} rows of {top_violation.table_name}."
        )
    return violations


def find_unmatched(
    crashes: DataFrame, vehicles: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return the deduplicated vehicles and the persons with no match in the wide-table joins, each with a reason."""
    record_columns = [*LANDED_ARRIVAL.order, CRASH_ID, "unique_id", "vehicle_id"]
    person_join_keys = [CRASH_ID, "link"]
    persons = persons.select(
        *record_columns, normalize_vehicle_id("vehicle_id").alias("link")
    )
    crash_ids = crashes.select(CRASH_ID).dropna()
    vehicle_key = build_record_key(CRASH_ID, "unique_id")
    num_partitions = estimate_num_partitions(crashes, vehicles, persons)
    (
        distinct_crash_ids,
        deduped_vehicles,
        vehicle_hot_keys,
        person_hot_keys,
        link_hot_keys,
    ) = run_concurrently(
        crashes.sparkSession,
        lambda: checkpoint(
            reduce_in_partitions(
                crash_ids, col(CRASH_ID), DataFrame.distinct, num_partitions
            )
        ),
        lambda: checkpoint(
            reduce_in_partitions(
                vehicles, vehicle_key, first_vehicles, num_partitions
            ).select(*record_columns)
        ),
        lambda: find_hot_keys(vehicles, [CRASH_ID]),
        lambda: find_hot_keys(persons, [CRASH_ID]),
        lambda: find_hot_keys(persons, person_join_keys),
    )

    def join(
        left: DataFrame, right: DataFrame, keys: list[str], how: str, hot_keys: HotKeys
    ) -> DataFrame:
        return salted_join(
            left,
            right,
            keys,
            how,
            spread_by=LANDED_ARRIVAL.order,
            hot=hot_keys,
            tasks=num_partitions,
        )

    unmatched_vehicles = join(
        deduped_vehicles, distinct_crash_ids, [CRASH_ID], "anti", vehicle_hot_keys
    )
    # The right join keeps crashes with no vehicles, so that they can match persons with no vehicle id.
    crash_vehicles = join(
        deduped_vehicles, distinct_crash_ids, [CRASH_ID], "right", vehicle_hot_keys
    )
    vehicle_links = crash_vehicles.select(
        CRASH_ID, normalize_vehicle_id("unique_id").alias("link")
    )
    unmatched_persons = join(
        persons, vehicle_links, person_join_keys, "anti", link_hot_keys
    )
    crash_flags = distinct_crash_ids.withColumn("crash_known", lit(True))
    flagged_persons = join(
        unmatched_persons, crash_flags, [CRASH_ID], "left", person_hot_keys
    )

    reason = (
        when(isnull("crash_known"), "no_crash")
        .when(col("link") == NULL_VEHICLE_ID, "no_vehicle_id")
        .otherwise("unknown_vehicle")
    )
    unmatched_df = unmatched_vehicles.select(
        lit(VEHICLES.name), *record_columns, lit("no_crash")
    ).union(flagged_persons.select(lit(PERSONS.name), *record_columns, reason))
    return unmatched_df.toDF("table_name", *record_columns, "reason")


def unmatched_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles and persons dropped by the wide-table joins, with the reason for each."""
    return find_unmatched(*read_datasets(spark, data_dir))


def etl_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts: each row is a dropped duplicate, unmatched in a join, or present in the wide table."""
    crashes, vehicles, persons = read_datasets(spark, data_dir)

    def count_duplicates(
        table_name: str, df: DataFrame, dedup_key: Column
    ) -> DataFrame:
        key_counts = reduce_in_partitions(
            df,
            dedup_key,
            lambda part: part.groupBy(dedup_key).count(),
            estimate_num_partitions(df),
        )
        return key_counts.select(lit(table_name), "count", col("count") - 1).toDF(
            "table_name", "n_raw", "n_duplicates"
        )

    row_counts = union_all(
        [
            count_duplicates(CRASHES.name, crashes, col(CRASH_ID)),
            count_duplicates(
                VEHICLES.name, vehicles, build_record_key(CRASH_ID, "unique_id")
            ),
            persons.select(
                lit(PERSONS.name).alias("table_name"), lit(1).alias("n_raw")
            ),
            find_unmatched(crashes, vehicles, persons).select(
                "table_name", lit(1).alias("n_unmatched")
            ),
            spark.tvf.explode(lit([dataset.name for dataset in DATASETS])).toDF(
                "table_name"
            ),
        ]
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_raw", "n_duplicates", "n_unmatched")
    )
    return (
        row_counts.groupBy("table_name")
        .agg(*totals)
        .withColumn("n_used", expr("n_raw - n_duplicates - n_unmatched"))
    )
