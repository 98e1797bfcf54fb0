"""Reports on crash and casualty trends over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    lag,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    trunc,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from roadledger.functions.temporal import (
    DAY_PARTS,
    DayParts,
    get_day_part,
    parse_time,
    format_year_month,
)
from roadledger.operators.columns import union_all
from roadledger.plans.entities import (
    CASUALTY_COLUMNS,
    sum_casualties,
    read_current_crashes,
    filter_valid_dates,
    with_casualties,
)
from roadledger.workspace import checkpoint


def count_by_borough_month(crashes_df: DataFrame) -> DataFrame:
    """Return ``n_crashes`` for each borough and ``month`` with crashes. ``month`` is the first day of the month."""
    return (
        filter_valid_dates(crashes_df)
        .groupBy("borough", trunc("day", "month").alias("month"))
        .agg(count("*").alias("n_crashes"))
    )


def casualties_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes, injuries and deaths by borough and month, with subtotals and a grand total."""
    casualty_columns = {
        **CASUALTY_COLUMNS,
        "n_pedestrians_injured": "number_of_pedestrians_injured",
        "n_cyclists_injured": "number_of_cyclist_injured",
    }
    crashes_df = with_casualties(
        filter_valid_dates(read_current_crashes(spark, data_dir)), casualty_columns
    )
    # Pre-aggregate, because the cube replicates each input row across four grouping sets.
    monthly_df = crashes_df.groupBy(
        "borough", trunc("day", "month").alias("month")
    ).agg(*sum_casualties(casualty_columns))
    cube_df = monthly_df.cube("borough", "month").agg(
        grouping_id().cast("int").alias("level"), *sum_casualties(casualty_columns)
    )
    return cube_df.select(
        get(lit(["borough_month", "borough", "month", "all"]), "level").alias(
            "total_level"
        ),
        coalesce("borough", lit("ALL")).alias("borough"),
        coalesce(format_year_month("month"), lit("ALL")).alias("crash_month"),
        "n_crashes",
        *casualty_columns,
    )


def crashes_by_weekday_and_day_part(
    spark: SparkSession, data_dir: str, *, day_parts: DayParts = DAY_PARTS
) -> DataFrame:
    """Aggregate crashes and casualties for every combination of weekday (1 is Monday) and day part."""
    crashes_df = with_casualties(
        filter_valid_dates(read_current_crashes(spark, data_dir))
    ).withColumns(
        {
            "day_of_week": weekday("day") + 1,
            "hour_classification": get_day_part(parse_time("crash_time"), day_parts),
        }
    )
    slot_columns = ["day_of_week", "hour_classification"]
    weekdays_df = spark.tvf.explode(sequence(lit(1), lit(7)))
    slots_df = weekdays_df.select("*", explode(lit(list(day_parts)))).toDF(
        *slot_columns
    )
    totals_df = checkpoint(
        crashes_df.groupBy(*slot_columns).agg(*sum_casualties())
    ).dropna()
    share = col("n_crashes") / totals_df.agg(F.sum("n_crashes")).scalar()
    return (
        slots_df.join(totals_df, slot_columns, "left")
        .fillna(0)
        .withColumn("crash_share", share)
    )


def monthly_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per borough, with a rolling 12-month total and a year-over-year ratio."""
    counts_df = checkpoint(
        count_by_borough_month(read_current_crashes(spark, data_dir))
    )
    month_range = counts_df.agg(
        expr("sequence(min(month), max(month), INTERVAL 1 MONTH)")
    ).scalar()
    month_spine_df = (
        counts_df.select("borough")
        .distinct()
        .withColumn("month", month_range)
        .withColumn("month", explode("month"))
    )
    series_df = (
        union_all([counts_df, month_spine_df])
        .groupBy("borough", "month")
        .agg(zeroifnull(F.sum("n_crashes")).alias("n_crashes"))
    )

    month_window = Window.partitionBy("borough").orderBy("month")
    rolling_total = F.sum("n_crashes").over(month_window.rowsBetween(-11, 0))
    return series_df.select(
        "borough",
        format_year_month("month").alias("crash_month"),
        "n_crashes",
        when(row_number().over(month_window) >= 12, rolling_total).alias("n_last_12"),
        lag("n_crashes", 12).over(month_window).alias("n_year_before"),
    ).withColumn("year_ratio", try_divide("n_crashes", "n_year_before"))


def unusual_crash_days(
    spark: SparkSession, data_dir: str, *, margin: float = 3
) -> DataFrame:
    """Flag days with anomalous crash counts, which indicate surges or gaps in reporting.

    Returns one row per day from the first crash date to the last. The baseline is the median for the same weekday over
    the previous eight weeks, so the first eight weeks are unrated. A day is a surge or a drop if it deviates by more
    than ``margin`` times the square root of the baseline, which is the standard deviation of a Poisson count.
    """
    counts_df = checkpoint(
        filter_valid_dates(read_current_crashes(spark, data_dir)).groupBy("day").count()
    )
    date_spine_df = counts_df.agg(expr("sequence(min(day), max(day)) AS days")).select(
        explode("days").alias("day")
    )
    series_df = (
        union_all([counts_df, date_spine_df])
        .groupBy("day")
        .agg(zeroifnull(F.sum("count")).alias("n_crashes"))
    )

    lookback_window = (
        Window.partitionBy(weekday("day")).orderBy("day").rowsBetween(-8, -1)
    )
    history_df = series_df.withColumn(
        "history", sort_array(collect_list("n_crashes").over(lookback_window))
    )
    baseline = when(size("history") == 8, expr("(history[3] + history[4]) / 2"))
    deviation = col("n_crashes") - baseline
    threshold = margin * sqrt(greatest(baseline, lit(1)))
    label = (
        when(baseline.isNull(), "unrated")
        .when(deviation > threshold, "surge")
        .when(-deviation > threshold, "drop")
    )
    return history_df.select(
        "day", "n_crashes", baseline, label.otherwise("usual")
    ).toDF("crash_day", "n_crashes", "n_usual", "day_kind")
