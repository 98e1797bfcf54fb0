"""Raw CSV export and duplicate audits for the crashes dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    col,
    equal_null,
    expr,
    inline,
    isnotnull,
    lit,
)

from roadledger.datasets import CRASH_ID, CRASHES, LANDED_ARRIVAL
from roadledger.operators.duplicates import (
    find_duplicates,
    find_page_duplicates,
    count_keys_per_page,
)
from roadledger.operators.ordering import with_row_number, with_previous_row
from roadledger.sources.files import (
    append_csv_log,
    read_csv,
    write_csv,
    write_csv_if_nonempty,
)
from roadledger.sources.landed import read_dataset
from roadledger.workspace import checkpoint, resolve_output_folder


def raw_crash_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all raw crashes to CSV with a zero-based row index in arrival order, and return the re-read export."""
    path = f"{resolve_output_folder(spark, output_dir)}/raw_crashes"
    numbered = with_row_number(
        read_dataset(spark, data_dir, CRASHES),
        LANDED_ARRIVAL.order,
        "row_index",
        start=0,
    )
    archive = numbered.drop(LANDED_ARRIVAL.page, *LANDED_ARRIVAL.order)
    write_csv(archive, path)
    return read_csv(spark, path, archive.schema)


def crash_duplicates_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all records with a duplicate crash ID, ranked lexicographically by ID and then by arrival order."""
    duplicates = find_duplicates(
        read_dataset(spark, data_dir, CRASHES), [CRASH_ID], LANDED_ARRIVAL.order
    )
    duplicates = checkpoint(duplicates.select(*LANDED_ARRIVAL.order, *CRASHES.columns))
    extract = with_row_number(
        duplicates, [asc_nulls_last(CRASH_ID), *LANDED_ARRIVAL.order], "sort_pos"
    )
    write_csv_if_nonempty(
        extract, f"{resolve_output_folder(spark, output_dir)}/crash_duplicates"
    )
    return extract


def crash_duplicate_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log crash records whose ID is duplicated within a page or seen in an earlier page. Returns this run's entries."""
    duplicates = find_page_duplicates(
        read_dataset(spark, data_dir, CRASHES),
        CRASH_ID,
        LANDED_ARRIVAL.page,
        LANDED_ARRIVAL.order,
    )
    log_entries = checkpoint(
        duplicates.select(
            *LANDED_ARRIVAL.order,
            LANDED_ARRIVAL.page,
            "within_page",
            "seen_before",
            *CRASHES.columns,
        )
    )
    append_csv_log(
        log_entries, f"{resolve_output_folder(spark, output_dir)}/crash_duplicate_log"
    )
    return log_entries


def page_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates per page, distinguishing within-page duplicates from overlap with earlier pages."""
    key_counts = count_keys_per_page(
        read_dataset(spark, data_dir, CRASHES), CRASH_ID, LANDED_ARRIVAL.page
    )
    count_conditions = {
        "n_rows": "true",
        "n_any": "within_page OR seen_before",
        "n_within": "within_page",
        "n_overlap": "seen_before",
    }
    return key_counts.groupBy(LANDED_ARRIVAL.page).agg(
        *(
            expr(f"sum(if({condition}, n_rows, 0)) AS {name}")
            for name, condition in count_conditions.items()
        )
    )


def crash_amendment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each version of a crash against the previous version, returning one row per changed column."""
    crashes = read_dataset(spark, data_dir, CRASHES).filter(isnotnull(CRASH_ID))
    value_columns = [name for name in CRASHES.columns if name != CRASH_ID]
    versions = crashes.select(CRASH_ID, "row_no", array(*value_columns).alias("values"))
    amendments = with_previous_row(
        versions, [CRASH_ID], LANDED_ARRIVAL.order, "version_no"
    )
    zipped_values = arrays_zip(
        lit(value_columns), col("previous.values").alias("old"), "values"
    )
    return amendments.select(
        CRASH_ID,
        "version_no",
        "row_no",
        col("previous.row_no").alias("previous_row_no"),
        inline(zipped_values).alias("column_name", "old_value", "new_value"),
    ).filter(~equal_null("old_value", "new_value"))
