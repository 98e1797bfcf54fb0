"""Download paginated feeds from live endpoints or replay them from recorded responses."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by
from pyspark.sql.types import StructType

from roadledger.datasets import (
    CRASH_ID,
    DATASETS,
    FEED_KEY,
    PAGE_KEY,
    build_string_schema,
)
from roadledger.operators.columns import create_literal_df
from roadledger.operators.ordering import with_row_number
from roadledger.sources.batches import BatchLog
from roadledger.sources.files import write_csv
from roadledger.sources.landed import RESPONSE_SCHEMA, read_responses
from roadledger.sources.paging import scan_feeds
from roadledger.sources.responses import explode_records
from roadledger.sources.transports import (
    FetchPolicy,
    LiveTransport,
    RecordedTransport,
    ResumingTransport,
    Transport,
    WebFeed,
)
from roadledger.workspace import resolve_output_folder, run_concurrently

DEFAULT_PAGE_SIZE = 50_000
# Number of pages per feed that a live download requests initially.
_INITIAL_WAVE_SIZE = 4

log = logging.getLogger(__name__)


def get_recorded_feeds(responses: DataFrame) -> DataFrame:
    """Return one row per feed in the recorded responses. A feed's page size is the limit of its first request."""
    return responses.groupBy(*FEED_KEY).agg(
        min_by("page_limit", "fetch_id").alias("page_limit"),
        (count("*") + 1).alias("n_pages"),
    )


def create_pull(
    spark: SparkSession,
    pull_id: int,
    datasets: list[str],
    page_size: int,
    n_pages: int = 1,
) -> DataFrame:
    """Create one feed row per dataset for a new pull, with ``n_pages`` as the estimated page count."""
    feeds = [(pull_id, dataset, page_size, n_pages) for dataset in datasets]
    return create_literal_df(
        spark, feeds, "pull_id bigint, dataset string, page_limit int, n_pages bigint"
    )


def paged_feed_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    transport: Transport | None = None,
    feeds: DataFrame | None = None,
    page_size: int | None = None,
    pause_seconds: float = FetchPolicy.pause_seconds,
) -> DataFrame:
    """Return the records of every feed that can be read completely, and report where the other feeds failed.

    ``feeds`` and ``transport`` default to replaying the recorded responses.
    """
    feeds = (
        get_recorded_feeds(read_responses(spark, data_dir)) if feeds is None else feeds
    )
    if page_size is not None:
        feeds = feeds.withColumn("page_limit", lit(page_size))
    transport = transport or RecordedTransport(read_responses(spark, data_dir))
    record_schema = build_string_schema((CRASH_ID, "unique_id", "crash_date"))
    scan = scan_feeds(
        feeds, transport, FetchPolicy(pause_seconds=pause_seconds), record_schema
    )
    write_csv(scan.failures, f"{resolve_output_folder(spark, output_dir)}/failed_feeds")
    return explode_records(scan.pages, PAGE_KEY)


def plan_pull(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None,
    page_size: int,
    pull_id: int = 1,
    datasets: list[str] | None = None,
) -> tuple[DataFrame, Transport]:
    """Return the feeds and transport for a pull, replaying the recorded responses if no transport is given."""
    if transport:
        return (
            create_pull(
                spark,
                pull_id,
                datasets or [dataset.name for dataset in DATASETS],
                page_size,
                _INITIAL_WAVE_SIZE,
            ),
            transport,
        )
    log.warning(
        "No address is given, so nothing is fetched. The responses recorded in %s are replayed.",
        data_dir,
    )
    recorded_responses = read_responses(spark, data_dir)
    return get_recorded_feeds(recorded_responses), RecordedTransport(recorded_responses)


def fetch_responses(
    feeds: DataFrame,
    transport: Transport,
    policy: FetchPolicy,
    progress_path: str,
    report_path: str,
) -> DataFrame:
    """Fetch the feeds and return every response up to each feed's stop offset, numbered from 1 in page order.

    Responses are persisted under ``progress_path`` as they arrive, and valid pages found there are not requested
    again. Incomplete feeds are written to a CSV report.
    """
    spark = feeds.sparkSession
    resuming_transport = ResumingTransport(spark, transport, progress_path)
    scan = scan_feeds(
        feeds,
        resuming_transport,
        policy,
        build_string_schema((CRASH_ID,)),
        keep_bodies=True,
    )
    responses = scan.attempts.drop("records").withColumnRenamed("raw_body", "body")
    numbered_df, _ = run_concurrently(
        spark,
        lambda: with_row_number(responses, [*PAGE_KEY, "attempt"], "fetch_id"),
        lambda: write_csv(scan.failures, report_path),
    )
    return numbered_df.select(*StructType.fromDDL(RESPONSE_SCHEMA).names)


def download(
    feeds: DataFrame,
    transport: Transport,
    policy: FetchPolicy,
    landing_log: BatchLog,
    report_path: str,
) -> DataFrame:
    """Fetch the feeds, commit all responses (including failures) as one new batch, and return that batch.

    Fetch ids continue from the highest one already landed. An interrupted download resumes where it left off.
    """
    batch_id = landing_log.next_batch()
    responses = fetch_responses(
        feeds, transport, policy, f"{landing_log.path}.progress/{batch_id}", report_path
    )
    landing_log.commit(
        batch_id,
        responses.withColumn(
            "fetch_id", col("fetch_id") + _next_id(landing_log, "fetch_id") - 1
        ),
    )
    return landing_log.read([batch_id])


def _next_id(landing_log: BatchLog, id_column: str) -> int:
    return landing_log.read().agg(coalesce(F.max(id_column), lit(0))).first()[0] + 1


def live_feed_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    urls: Mapping[str, str] | None = None,
    url_parameters: Mapping[str, str] | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    connections: int = LiveTransport.connections,
    pause_seconds: float = FetchPolicy.pause_seconds,
) -> DataFrame:
    """Download the datasets page by page, with throttling and bounded retries, and land the responses.

    ``urls`` maps each dataset to its endpoint. A run resumes an interrupted pull if there is one, and otherwise
    starts a new one. Without ``urls`` nothing is fetched: the job replays the recorded responses instead.
    """
    folder = resolve_output_folder(spark, output_dir)
    landing_log = BatchLog(spark, f"{folder}/feed_pages.parquet", RESPONSE_SCHEMA)
    live_transport = (
        LiveTransport(WebFeed(urls, url_parameters or {}), connections)
        if urls
        else None
    )
    feeds, transport = plan_pull(
        spark,
        data_dir,
        live_transport,
        page_size,
        _next_id(landing_log, "pull_id"),
        list(urls or ()),
    )
    return download(
        feeds,
        transport,
        FetchPolicy(pause_seconds=pause_seconds),
        landing_log,
        f"{folder}/failed_feeds",
    )
