"""Reports on crash contributing factors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    lit,
    year,
    zeroifnull,
)

from roadledger.datasets import FACTOR_COLUMNS, VEHICLE_TYPE_COLUMNS
from roadledger.functions.text import distinct_clean_labels
from roadledger.operators.columns import with_columns_no_pushdown
from roadledger.operators.skew import salted_join
from roadledger.plans.entities import (
    CASUALTY_COLUMNS,
    sum_casualties,
    read_current_crashes,
    filter_valid_dates,
    with_casualties,
)
from roadledger.workspace import checkpoint


def _explode_with_total(df: DataFrame, column: str) -> DataFrame:
    """Explode an array of labels, adding one null label per input row to serve as the grouping key for the total."""
    return df.withColumn(
        column, explode(array_append(column, lit(None).cast("string")))
    )


def contributing_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's contributing factors by crash count, with injury and death totals."""
    crashes_df = with_casualties(
        filter_valid_dates(read_current_crashes(spark, data_dir))
    ).withColumns(
        {"crash_year": year("day"), "factor": distinct_clean_labels(FACTOR_COLUMNS)}
    )
    totals_df = checkpoint(
        _explode_with_total(crashes_df, "factor")
        .groupBy("crash_year", "factor")
        .agg(*sum_casualties())
    )
    year_totals_df = totals_df.filter("factor IS NULL").selectExpr(
        "crash_year", "n_crashes AS n_in_year"
    )
    factors_df = totals_df.filter("factor IS NOT NULL")

    # Factors are free text with unbounded cardinality, so rank each year's few distinct crash counts instead.
    tie_counts_df = factors_df.groupBy("crash_year", "n_crashes").count()
    preceding_window = (
        Window.partitionBy("crash_year")
        .orderBy(desc("n_crashes"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = tie_counts_df.withColumn(
        "factor_rank",
        (zeroifnull(F.sum("count").over(preceding_window)) + 1).cast("int"),
    )
    ranked_df = salted_join(
        factors_df,
        ranks_df.join(year_totals_df, "crash_year"),
        ["crash_year", "n_crashes"],
        spread_by=["factor"],
    )
    return ranked_df.selectExpr(
        "crash_year",
        "factor",
        "n_crashes",
        *CASUALTY_COLUMNS,
        "n_crashes / n_in_year AS crash_share",
        "factor_rank"
    )


def factor_vehicle_type_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each factor and vehicle type pair. Above 1, they co-occur more often than by chance."""
    label_columns = {
        "factor": distinct_clean_labels(FACTOR_COLUMNS),
        "vehicle_type": distinct_clean_labels(VEHICLE_TYPE_COLUMNS),
    }
    crashes_df = with_columns_no_pushdown(
        read_current_crashes(spark, data_dir), label_columns
    ).filter("size(factor) > 0 AND size(vehicle_type) > 0")
    # A crash has at most five of each, so one aggregation computes the pair counts, both marginals and the total.
    counts_df = checkpoint(
        _explode_with_total(_explode_with_total(crashes_df, "factor"), "vehicle_type")
        .groupBy(*label_columns)
        .count()
    )

    pair_counts_df = counts_df.dropna().withColumnRenamed("count", "n_both")
    factor_counts_df = counts_df.filter("vehicle_type IS NULL").selectExpr(
        "factor", "count AS n_factor"
    )
    type_counts_df = counts_df.filter("factor IS NULL").selectExpr(
        "vehicle_type", "count AS n_type"
    )
    n_crashes = counts_df.agg(F.max("count")).scalar()
    lift = (
        col("n_both").cast("double")
        * n_crashes
        / (col("n_factor").cast("double") * col("n_type"))
    )
    joined_df = salted_join(
        pair_counts_df, factor_counts_df, ["factor"], spread_by=["vehicle_type"]
    )
    joined_df = salted_join(
        joined_df, type_counts_df, ["vehicle_type"], spread_by=["factor"]
    )
    return joined_df.select(
        *label_columns, "n_both", "n_factor", "n_type", lift.alias("lift")
    )
