"""Data quality checks for feed responses: completeness, rejections and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    posexplode_outer,
    regexp_replace,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from roadledger.datasets import DATASETS, FEED_KEY, PAGE_KEY
from roadledger.operators.columns import create_literal_df
from roadledger.operators.duplicates import keep_first
from roadledger.operators.skew import salted_join
from roadledger.sources.landed import read_responses
from roadledger.sources.open_schema import MAP_RECORD_TYPE
from roadledger.sources.paging import find_stop_offsets
from roadledger.sources.responses import (
    JSON_STRING_PREFIX_PATTERN,
    decode,
    get_field_entries,
    get_rejected_pages,
)
from roadledger.workspace import checkpoint


def summarise_completeness(response_sizes: DataFrame) -> DataFrame:
    """Summarise each feed's completeness from its responses. ``n_records`` is null for invalid responses.

    The first valid response at each offset is used. ``resume_offset`` is where an incomplete download should resume.
    """
    feeds = response_sizes.groupBy(*FEED_KEY).agg(
        count("*").alias("n_responses"),
        count_if(isnull("n_records")).alias("n_failed"),
        min_by("page_limit", "fetch_id").alias("page_limit"),
    )
    pages = keep_first(
        response_sizes.filter("n_records IS NOT NULL"), PAGE_KEY, ["fetch_id"]
    )
    page_stats = pages.groupBy(*FEED_KEY).agg(
        F.sum("n_records").alias("n_records"),
        count_if(expr("n_records > 0 AND n_records < page_limit")).alias(
            "n_short_pages"
        ),
        F.min(when(col("n_records") == 0, col("page_offset"))).alias("end_offset"),
    )
    stop_offsets = find_stop_offsets(feeds, pages.select(*PAGE_KEY, "n_records"))
    return (
        feeds.join(page_stats, list(FEED_KEY), "left")
        .join(stop_offsets, list(FEED_KEY))
        .fillna(0, ["n_records", "n_short_pages"])
        .withColumn("resume_offset", when(~col("complete"), col("stop_offset")))
        .drop("page_limit", "stop_offset")
    )


def feed_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download reached the end of its feed without gaps."""
    pages = decode(read_responses(spark, data_dir), StructType())
    response_sizes = pages.select(
        "fetch_id", *PAGE_KEY, "page_limit", array_size("records").alias("n_records")
    )
    return summarise_completeness(checkpoint(response_sizes))


def rejected_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected responses with their reason and whether another attempt at the same page succeeded."""
    pages = checkpoint(
        decode(read_responses(spark, data_dir), StructType()).drop("records")
    )
    valid_page_keys = (
        pages.filter("reason IS NULL")
        .select(*PAGE_KEY, lit(True).alias("recovered"))
        .distinct()
    )
    rejected_df = get_rejected_pages(pages)
    flagged_df = salted_join(
        rejected_df, valid_page_keys, PAGE_KEY, "left", spread_by=["fetch_id"]
    )
    return flagged_df.select(*rejected_df.columns, "recovered").fillna(
        {"recovered": False}
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields outside the pinned schemas, pinned fields missing from the feed, and non-string values."""
    responses = read_responses(spark, data_dir).filter(
        col("dataset").isin(*(dataset.name for dataset in DATASETS))
    )
    # Decoding casts every value to string, so first tag all JSON strings, including keys, with a trailing apostrophe.
    tagged_body = regexp_replace("body", f'({JSON_STRING_PREFIX_PATTERN})"', "$1'\"")
    pages = decode(responses.withColumn("body", tagged_body), MAP_RECORD_TYPE)
    records = pages.select("dataset", "fetch_id", explode("records").alias("record"))
    field_entries = records.select(
        "dataset",
        "fetch_id",
        posexplode_outer(get_field_entries("record")).alias("field_pos", "entry"),
    )

    populated_fetch_id = when(isnotnull("entry.value"), col("fetch_id"))
    field_stats = checkpoint(
        field_entries.groupBy(
            "dataset", left("entry.key", length("entry.key") - 1).alias("field")
        ).agg(
            # Count each record once: under its first field, or under a null field if the record is empty.
            count_if(zeroifnull("field_pos") == 0).alias("n_led"),
            count("entry.value").alias("n_filled"),
            count_if(~col("entry.value").endswith("'")).alias("n_non_string"),
            F.min(populated_fetch_id).alias("first_fetch_id"),
            F.max(populated_fetch_id).alias("last_fetch_id"),
        )
    )
    record_counts = field_stats.groupBy("dataset").agg(
        F.sum("n_led").alias("n_records")
    )
    pinned_fields = [
        (dataset.name, name, True) for dataset in DATASETS for name in dataset.columns
    ]
    pinned_df = create_literal_df(
        spark, pinned_fields, "dataset string, field string, pinned boolean"
    )
    count_columns = ["n_records", "n_filled", "n_non_string"]
    return (
        field_stats.filter("field IS NOT NULL")
        .join(pinned_df, ["dataset", "field"], "full")
        .join(broadcast(record_counts), "dataset", "left")
        .fillna({"pinned": False, **dict.fromkeys(count_columns, 0)})
        .select(
            "dataset",
            "field",
            "pinned",
            *count_columns,
            "first_fetch_id",
            "last_fetch_id",
        )
    )
