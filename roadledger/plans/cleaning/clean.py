"""Clean crash records for analysis."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, to_date, trunc

from roadledger.datasets import (
    CRASH_ID,
    CRASHES,
    FACTOR_COLUMNS,
    LANDED_ARRIVAL,
    VEHICLE_TYPE_COLUMNS,
)
from roadledger.functions.temporal import (
    DAY_PARTS,
    DayParts,
    get_day_part,
    format_time,
    format_month_name,
    parse_date,
    parse_time,
    parse_timestamp,
    format_year_month,
)
from roadledger.functions.text import distinct_values_array
from roadledger.operators.columns import drop_columns, move_columns_after
from roadledger.operators.profiling import profile_key_uniqueness
from roadledger.plans.cleaning.audits import (
    crash_duplicates_extract,
    raw_crash_csv_export,
)
from roadledger.plans.entities import get_first_versions, has_coordinates, with_lat_lon
from roadledger.sources.files import write_csv, write_csv_if_nonempty
from roadledger.sources.landed import read_dataset
from roadledger.workspace import checkpoint, resolve_output_folder, run_concurrently

MISSING_COORDINATES_FLAG = "flag_orig_latlong_missing"


def with_time_fields(
    crashes: DataFrame,
    day_parts: DayParts = DAY_PARTS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse the crash date and time, and derive the month, 12-hour time and day part columns."""
    crash_timestamp = parse_timestamp("crash_date", date_formats)
    parsed = crashes.withColumns(
        {"crash_date": crash_timestamp, "crash_time": parse_time("crash_time")}
    )
    crash_date = to_date("crash_date")
    derived_columns = {
        "crash_date_YM": format_year_month(crash_date),
        "crash_date_Month": format_month_name(crash_date),
        "crash_time_fmat_12hr": format_time("crash_time", "hh:mm a"),
        "hour_classification": get_day_part("crash_time", day_parts),
    }
    return move_columns_after(
        parsed.withColumns(
            {**derived_columns, "crash_time": format_time("crash_time")}
        ),
        "crash_date",
        list(derived_columns),
    )


def with_validated_coordinates(crashes: DataFrame) -> DataFrame:
    """Replace the raw coordinates with ``Lat_x``, ``Lon_y`` and a missing flag. If either is invalid, both are null."""
    validated = with_lat_lon(crashes, check_range=False).withColumns(
        {
            MISSING_COORDINATES_FLAG: isnull("lat"),
            "Lat_x": col("lat"),
            "Lon_y": col("lon"),
        }
    )
    return drop_columns(validated, ["latitude", "longitude", "lat", "lon"])


def with_list_columns(crashes: DataFrame) -> DataFrame:
    """Collapse the five factor columns and the five vehicle type columns into one array of distinct values each."""
    combined = crashes.withColumns(
        {
            "combined_contributing_factors": distinct_values_array(FACTOR_COLUMNS),
            "combined_vehicle_types": distinct_values_array(VEHICLE_TYPE_COLUMNS),
        }
    )
    return drop_columns(combined, [*FACTOR_COLUMNS, *VEHICLE_TYPE_COLUMNS])


def count_by_month(crashes: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Count crashes per month, omitting months with no crashes and crashes without a valid date."""
    monthly_counts = (
        crashes.groupBy(
            trunc(parse_date("crash_date", date_formats), "month").alias("month")
        )
        .count()
        .dropna()
    )
    return monthly_counts.select(
        format_year_month("month"), format_month_name("month"), "count"
    ).toDF("crash_date_YM", "crash_date_Month", "n_crashes")


def summarise_coordinates(crashes: DataFrame) -> DataFrame:
    """Return a single-row summary of whether the raw coordinates contain nulls and how many crashes have valid ones."""
    counts = crashes.agg(
        count("*").alias("n_total"),
        count_if(has_coordinates()).alias("n_usable"),
        count("latitude").alias("n_latitudes"),
        count("longitude").alias("n_longitudes"),
    )
    return counts.selectExpr(
        "n_latitudes < n_total AS latitude_has_nulls",
        "n_longitudes < n_total AS longitude_has_nulls",
        "least(n_latitudes, n_longitudes) < n_total AS any_nulls",
        "n_total",
        "n_total - n_usable AS n_bad",
        "n_usable",
    )


def _read_deduplicated_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_first_versions(read_dataset(spark, data_dir, CRASHES)).drop(
        LANDED_ARRIVAL.page
    )


@dataclass(frozen=True)
class CleaningPipeline:
    """Cleaning steps applied after deduplication. ``date_formats`` are fallback patterns for non-ISO dates."""

    day_parts: DayParts
    date_formats: Sequence[str]

    def usable(self, crashes: DataFrame) -> DataFrame:
        """Return crashes with valid coordinates, with derived time fields and array columns added."""
        return with_list_columns(self._derive(crashes.filter(has_coordinates())))

    def unusable(self, crashes: DataFrame) -> DataFrame:
        """Return crashes with missing or invalid coordinates, with derived time fields added."""
        return self._derive(crashes.filter(~has_coordinates()))

    def publish_monthly_counts(self, crashes: DataFrame, folder: str) -> DataFrame:
        # There is one row per calendar month, so a single sorted file is always small.
        counts = count_by_month(crashes, self.date_formats)
        counts = checkpoint(counts.repartition(1).sortWithinPartitions("crash_date_YM"))
        write_csv(counts, f"{folder}/monthly_counts")
        return counts

    def publish_quarantine(self, crashes: DataFrame, folder: str) -> DataFrame:
        quarantined = checkpoint(self.unusable(crashes))
        write_csv_if_nonempty(quarantined, f"{folder}/bad_coordinates")
        return quarantined

    def publish_usable(self, crashes: DataFrame, folder: str) -> DataFrame:
        cleaned = self.usable(crashes)
        write_csv(cleaned.drop(*LANDED_ARRIVAL.order), f"{folder}/clean_crashes")
        return cleaned

    def _derive(self, crashes: DataFrame) -> DataFrame:
        return with_validated_coordinates(
            with_time_fields(crashes, self.day_parts, self.date_formats)
        )


def monthly_crash_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Count distinct crashes per calendar month, using the date from the first version of each crash."""
    pipeline = CleaningPipeline(DAY_PARTS, date_formats)
    return pipeline.publish_monthly_counts(
        _read_deduplicated_crashes(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )


def coordinate_usability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether coordinates are missing and how many distinct crashes are usable for spatial analysis."""
    return summarise_coordinates(_read_deduplicated_crashes(spark, data_dir))


def bad_coordinate_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day_parts: DayParts = DAY_PARTS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Quarantine the distinct crashes excluded from analysis because a coordinate is missing, zero or non-numeric."""
    pipeline = CleaningPipeline(day_parts, date_formats)
    return pipeline.publish_quarantine(
        _read_deduplicated_crashes(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )


def clean_crashes_for_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day_parts: DayParts = DAY_PARTS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Publish the first version of each crash with valid coordinates, adding derived time fields and array columns.

    Also writes the raw archive, duplicate records, quarantined records, monthly counts of all distinct crashes, and
    the key uniqueness and coordinate reports.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_crashes = read_dataset(spark, data_dir, CRASHES)
    pipeline = CleaningPipeline(day_parts, date_formats)

    def clean_and_publish() -> DataFrame:
        crashes = checkpoint(_read_deduplicated_crashes(spark, data_dir))
        valid_crashes, *_ = run_concurrently(
            spark,
            lambda: pipeline.publish_usable(crashes, folder),
            lambda: pipeline.publish_quarantine(crashes, folder),
            lambda: pipeline.publish_monthly_counts(crashes, folder),
            lambda: write_csv(
                summarise_coordinates(crashes), f"{folder}/coordinate_report"
            ),
        )
        return valid_crashes

    cleaned, *_ = run_concurrently(
        spark,
        clean_and_publish,
        lambda: raw_crash_csv_export(spark, data_dir, folder),
        lambda: crash_duplicates_extract(spark, data_dir, folder),
        lambda: write_csv(
            profile_key_uniqueness(raw_crashes, [CRASH_ID]), f"{folder}/key_report"
        ),
    )
    return cleaned
