"""Snapshot an offset range of the crash feed, including fields outside the pinned schema."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from roadledger.datasets import CRASHES
from roadledger.operators.duplicates import keep_first
from roadledger.plans.feeds.download import create_pull
from roadledger.sources.files import write_csv
from roadledger.sources.landed import read_responses
from roadledger.sources.open_schema import (
    MAP_RECORD_TYPE,
    EXTRA_FIELDS,
    collect_extra_field_names,
    list_extra_fields,
    explode_map_records,
    expand_extra_fields,
)
from roadledger.sources.paging import fetch_window
from roadledger.sources.responses import decode
from roadledger.sources.transports import FetchPolicy, Transport
from roadledger.workspace import checkpoint, resolve_output_folder


def feed_window_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: int = 0,
    length: int = 500,
    transport: Transport | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Snapshot a window of offsets from each pull of the crash feed, keeping fields outside the pinned schema.

    With a ``transport``, the window is fetched in pages of ``page_size`` instead of read from landed responses.
    """
    if transport:
        feeds = create_pull(spark, 0, [CRASHES.name], page_size)
        responses = fetch_window(feeds, transport, FetchPolicy(), start, length)
        order_column = "attempt"
    else:
        in_window = (col("dataset") == CRASHES.name) & col("page_offset").between(
            start, start + length - 1
        )
        responses = read_responses(spark, data_dir).filter(in_window)
        order_column = "fetch_id"

    snapshot_df = checkpoint(_extract_numbered_records(responses, order_column))
    expanded_df = expand_extra_fields(
        snapshot_df, collect_extra_field_names(snapshot_df)
    )
    write_csv(expanded_df, f"{resolve_output_folder(spark, output_dir)}/feed_snapshot")
    return list_extra_fields(snapshot_df)


def _extract_numbered_records(responses: DataFrame, order_column: str) -> DataFrame:
    """Return the records of the first valid page at each offset, numbered per pull, with an ``extra_fields`` map."""
    valid_pages = decode(responses, MAP_RECORD_TYPE).filter("reason IS NULL")
    # Deduplication leaves at most one page per offset, which bounds the size of each pull's window partition.
    pages = keep_first(valid_pages, ["pull_id", "page_offset"], [order_column])
    n_preceding_records = F.sum(size("records")).over(
        Window.partitionBy("pull_id").orderBy("page_offset")
    ) - size("records")
    records = explode_map_records(
        pages.withColumn("n_before", n_preceding_records),
        CRASHES,
        ["pull_id", "n_before"],
    )
    return records.selectExpr(
        "pull_id", "n_before + record_pos AS row_index", *CRASHES.columns, EXTRA_FIELDS
    )
