"""Recover crash dates and times that cleaning would otherwise set to null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, when

from roadledger.datasets import CRASH_ID, PERSONS, VEHICLES
from roadledger.functions.temporal import format_time, parse_date, parse_time
from roadledger.operators.columns import union_all, with_columns_no_pushdown
from roadledger.operators.duplicates import keep_first
from roadledger.operators.skew import broadcast_if_small
from roadledger.plans.entities import read_current_crashes
from roadledger.sources.landed import read_dataset
from roadledger.workspace import stage


def recover_crash_dates(
    spark: SparkSession, data_dir: str, *, date_formats: Sequence[str] = ("MM/dd/yyyy",)
) -> DataFrame:
    """Resolve each crash's date and time from its own record, falling back to its vehicle and person records.

    Non-ISO dates are parsed with ``date_formats``, tried in order. The fallback is the most frequent valid value in
    the child records, with ties broken by the earliest value. The source of each value is returned alongside it.
    """
    parsed_date = parse_date("crash_date", date_formats)
    parsed_time = format_time(parse_time("crash_time"), "HH:mm")
    parsed_columns = {"crash_date": parsed_date, "crash_time": parsed_time}
    iso_date_flag = {"is_usual": parse_date("crash_date").isNotNull()}
    crashes = stage(
        with_columns_no_pushdown(
            read_current_crashes(spark, data_dir).select(CRASH_ID, *parsed_columns),
            parsed_columns | iso_date_flag,
        )
    )

    incomplete_ids = crashes.filter("crash_date IS NULL OR crash_time IS NULL").select(
        CRASH_ID
    )
    child_records = union_all(
        read_dataset(spark, data_dir, dataset) for dataset in (VEHICLES, PERSONS)
    )
    # Pre-aggregate to limit skew: a crash with many child records contributes only a few rows to the join.
    raw_counts = (
        child_records.groupBy(CRASH_ID, *parsed_columns)
        .count()
        .join(broadcast_if_small(incomplete_ids), CRASH_ID)
    )
    parsed_counts = stage(with_columns_no_pushdown(raw_counts, parsed_columns))

    recovered = crashes
    for column in parsed_columns:
        value_counts = (
            parsed_counts.dropna(subset=column)
            .groupBy(CRASH_ID, column)
            .agg(F.sum("count").alias("n_votes"))
        )
        most_frequent = keep_first(value_counts, [CRASH_ID], [desc("n_votes"), column])
        recovered = recovered.join(
            most_frequent.select(CRASH_ID, col(column).alias(f"voted_{column}")),
            CRASH_ID,
            "left",
        )

    def get_source_label(column: str, primary_label: Column | str) -> Column:
        fallback_label = when(isnotnull(f"voted_{column}"), "children").otherwise(
            "none"
        )
        return when(isnotnull(column), primary_label).otherwise(fallback_label)

    return recovered.select(
        CRASH_ID,
        coalesce("crash_date", "voted_crash_date").alias("crash_date"),
        get_source_label(
            "crash_date", when(col("is_usual"), "own").otherwise("other_format")
        ).alias("date_source"),
        coalesce("crash_time", "voted_crash_time").alias("crash_time"),
        get_source_label("crash_time", "own").alias("time_source"),
    )
