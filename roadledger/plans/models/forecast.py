"""Top-down forecast of monthly crash counts.

Borough-level series are too noisy to estimate seasonality, so the citywide total is forecast with a level for each
calendar month and a single growth rate. The total is then allocated to boroughs by their recency-weighted share.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, month, posexplode, zeroifnull

from roadledger.functions.temporal import format_year_month
from roadledger.plans.analysis.trends import count_by_borough_month
from roadledger.plans.entities import read_current_crashes
from roadledger.workspace import checkpoint

# Exponential decay factor applied to a month's weight for each year of age.
_YEARLY_DISCOUNT = 0.8
# Strength of the zero-growth prior (a ridge penalty), roughly a standard deviation of 10% a year.
_GROWTH_PRIOR = 100.0


def forecast_months(history: DataFrame, year: int) -> DataFrame:
    """Compute ``n_forecast`` for each borough and ``month`` of a year from historical monthly ``n_crashes``.

    A month with no crashes citywide is treated as missing data and excluded from the fit.
    """
    latest_year = history.agg(F.max(F.year("month"))).scalar()
    history = history.withColumn(
        "weight",
        col("n_crashes") * F.pow(_YEARLY_DISCOUNT, latest_year - F.year("month")),
    )
    city_totals = _forecast_city_totals(history, year).scalar()
    share = col("weight") / history.agg(F.sum("weight")).scalar()
    borough_shares = (
        history.groupBy("borough")
        .agg(F.sum("weight").alias("weight"))
        .select("borough", share, city_totals)
    )
    borough_months = borough_shares.toDF("borough", "share", "city").select(
        "borough", "share", posexplode("city").alias("n", "total")
    )
    return borough_months.selectExpr(
        "borough",
        f"make_date({year:d}, n + 1, 1) AS month",
        "share * total AS n_forecast",
    )


def _forecast_city_totals(history: DataFrame, year: int) -> DataFrame:
    """Return one row with an array of twelve monthly totals.

    Uses a weighted regression of log counts on year, with a shared slope and an intercept per calendar month.
    """
    series = history.groupBy("month").agg(
        log(F.sum("n_crashes")).alias("y"), F.sum("weight").alias("w")
    )
    seasonal_stats = (
        series.filter("w > 0")
        .withColumn("x", F.year("month") - year)
        .groupBy(month("month").alias("season"))
        .agg(
            expr("sum(w * x) / sum(w) AS mean_x"),
            expr("sum(w * y) / sum(w) AS mean_y"),
            expr("sum(w * x * y) - sum(w * x) * sum(w * y) / sum(w) AS xy"),
            expr("sum(w * x * x) - sum(w * x) * sum(w * x) / sum(w) AS xx"),
        )
    )
    fitted = seasonal_stats.agg(
        (F.sum("xy") / (F.sum("xx") + _GROWTH_PRIOR)).alias("growth"),
        expr("map_from_entries(collect_list((season, (mean_x, mean_y)))) AS means"),
        expr("(avg(mean_x) AS mean_x, avg(mean_y) AS mean_y) AS usual"),
    )
    seasonal_means_sql = (
        "transform(sequence(1, 12), season -> coalesce(means[season], usual))"
    )
    return fitted.selectExpr(
        f"transform({seasonal_means_sql}, season -> exp(season.mean_y - growth * season.mean_x))"
    )


def monthly_crash_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Forecast each borough's monthly crashes for a year from earlier years, and join the actual counts."""
    monthly_counts = checkpoint(
        count_by_borough_month(read_current_crashes(spark, data_dir))
    )
    forecast = forecast_months(monthly_counts.filter(F.year("month") < year), year)
    return forecast.join(monthly_counts, ["borough", "month"], "left").select(
        "borough",
        format_year_month("month").alias("crash_month"),
        zeroifnull("n_crashes").alias("n_actual"),
        "n_forecast",
    )
