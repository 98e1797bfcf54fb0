"""Clean the raw crash feed, preserving fields that are not in the pinned schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from roadledger.datasets import CRASH_ID, CRASHES, FETCHED_ARRIVAL, STREET_COLUMNS
from roadledger.functions.temporal import DAY_PARTS, DayParts
from roadledger.operators.duplicates import find_duplicates, keep_first
from roadledger.plans.cleaning.clean import CleaningPipeline
from roadledger.plans.entities import CASUALTY_COLUMNS
from roadledger.sources.files import write_csv, write_csv_if_nonempty
from roadledger.sources.landed import read_responses
from roadledger.sources.open_schema import (
    MAP_RECORD_TYPE,
    EXTRA_FIELDS,
    collect_extra_field_names,
    list_extra_fields,
    explode_map_records,
    read_csv_with_extra_fields,
    expand_extra_fields,
)
from roadledger.sources.responses import decode, build_record_schema
from roadledger.workspace import resolve_output_folder, stage, run_concurrently


def clean_feed_with_open_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    snapshot: str | None = None,
    day_parts: DayParts = DAY_PARTS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Build a cleaned table from all crash feed pages, preserving fields that are not in the pinned schema.

    Raw records are saved to ``raw_snapshot``, identified by ``fetch_id`` and ``record_pos``. If ``snapshot`` is the
    path of such a snapshot, it is read instead of the feed. Duplicates, monthly counts, quarantined records and
    cleaned crashes are written as CSV. Returns the main columns of the cleaned crashes.
    """
    folder = resolve_output_folder(spark, output_dir)
    if snapshot:
        raw_crashes = stage(
            read_csv_with_extra_fields(
                spark, snapshot, build_record_schema(CRASHES.columns)
            )
        )
    else:
        pages = decode(
            read_responses(spark, data_dir).filter(col("dataset") == CRASHES.name),
            MAP_RECORD_TYPE,
        )
        raw_crashes = stage(explode_map_records(pages, CRASHES, [FETCHED_ARRIVAL.page]))
    extra_field_names, crashes = run_concurrently(
        spark,
        lambda: collect_extra_field_names(raw_crashes),
        lambda: stage(keep_first(raw_crashes, [CRASH_ID], FETCHED_ARRIVAL.order)),
    )

    def write_snapshot() -> None:
        if not snapshot:
            write_csv(
                expand_extra_fields(raw_crashes, extra_field_names),
                f"{folder}/raw_snapshot",
                keep_empty_text=True,
            )

    def write_duplicates() -> None:
        duplicates = find_duplicates(
            raw_crashes, [CRASH_ID], FETCHED_ARRIVAL.order
        ).drop("is_first")
        sorted_duplicates = duplicates.orderBy(
            asc_nulls_last(CRASH_ID), *FETCHED_ARRIVAL.order
        )
        write_csv_if_nonempty(
            expand_extra_fields(sorted_duplicates, extra_field_names),
            f"{folder}/duplicate_crashes",
        )

    pipeline = CleaningPipeline(day_parts, date_formats)
    cleaned = pipeline.usable(crashes)
    run_concurrently(
        spark,
        write_snapshot,
        write_duplicates,
        lambda: pipeline.publish_monthly_counts(crashes, folder),
        lambda: write_csv_if_nonempty(
            expand_extra_fields(pipeline.unusable(crashes), extra_field_names),
            f"{folder}/bad_coordinates",
        ),
        lambda: write_csv(
            expand_extra_fields(
                cleaned.drop(*FETCHED_ARRIVAL.order), extra_field_names
            ),
            f"{folder}/clean_crashes",
        ),
    )
    return list_extra_fields(cleaned).select(
        *FETCHED_ARRIVAL.order,
        *(
            CRASH_ID,
            "crash_date",
            "crash_time",
            "borough",
            "zip_code",
            *STREET_COLUMNS,
            *CASUALTY_COLUMNS.values(),
        ),
        *(
            "Lat_x",
            "Lon_y",
            "combined_contributing_factors",
            "combined_vehicle_types",
            EXTRA_FIELDS,
        ),
    )
