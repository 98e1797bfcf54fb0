"""End-to-end ETL jobs that start from raw feed responses or feed URLs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadledger.datasets import CRASH_ID, CRASHES, FETCHED_ARRIVAL, PERSONS, VEHICLES
from roadledger.plans.etl.transforms import (
    prepare_crashes,
    prepare_persons,
    prepare_vehicles,
    find_duplicate_vehicles,
)
from roadledger.plans.etl.wide import WideJoin
from roadledger.plans.feeds.checks import summarise_completeness
from roadledger.plans.feeds.download import (
    DEFAULT_PAGE_SIZE,
    fetch_responses,
    plan_pull,
)
from roadledger.plans.feeds.ingest import DecodedFeed, log_duplicates
from roadledger.sources.files import write_csv
from roadledger.sources.landed import read_responses
from roadledger.sources.transports import FetchPolicy, LiveTransport, Transport, WebFeed
from roadledger.sources.web import HttpSender, send
from roadledger.workspace import checkpoint, resolve_output_folder, run_concurrently


def collision_etl_from_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    transport: Transport | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    pause_seconds: float = FetchPolicy.pause_seconds,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Build the wide table from raw feed responses, writing all intermediate tables and audits to one output folder.

    If ``transport`` is given, the responses are downloaded first, as in :func:`download_to_wide_table`.
    """
    folder = resolve_output_folder(spark, output_dir)
    if transport:
        responses = _download_feed(
            spark, data_dir, folder, transport, page_size, pause_seconds
        )
    else:
        responses = read_responses(spark, data_dir)
    return _run_etl(DecodedFeed(responses), folder, date_formats)


def download_to_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    urls: Mapping[str, str] | None = None,
    send: HttpSender = send,
    page_size: int = DEFAULT_PAGE_SIZE,
    pause_seconds: float = FetchPolicy.pause_seconds,
    connections: int = LiveTransport.connections,
) -> DataFrame:
    """Download the datasets from ``urls``, publish the wide table, and return its main columns.

    ``send`` makes one HTTP request. Pages are persisted as they arrive, so a rerun in the same folder requests only
    the missing pages. If pagination stops before reaching an empty page, the pages before the gap are used and the feed
    is listed in ``failed_feeds`` with its resume offset. Without ``urls``, the recorded responses are replayed.
    """
    folder = resolve_output_folder(spark, output_dir)
    transport = LiveTransport(WebFeed(urls, send=send), connections) if urls else None
    responses = _download_feed(
        spark, data_dir, folder, transport, page_size, pause_seconds
    )
    return _run_etl(DecodedFeed(responses), folder, ()).select(
        *(
            CRASH_ID,
            "crash_time",
            "borough",
            "latitude",
            "longitude",
            "on_street_name",
            "number_of_persons_injured",
        ),
        *("unique_id", "vehicle_type", "vehicle_damage"),
        *("unique_id_person", "person_type", "person_age", "bodily_injury"),
    )


def _download_feed(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    transport: Transport | None,
    page_size: int,
    pause_seconds: float,
) -> DataFrame:
    feeds, transport = plan_pull(spark, data_dir, transport, page_size)
    policy = FetchPolicy(pause_seconds=pause_seconds)
    return fetch_responses(
        feeds, transport, policy, f"{folder}/downloaded_pages", f"{folder}/failed_feeds"
    )


def _run_etl(feed: DecodedFeed, folder: str, date_formats: Sequence[str]) -> DataFrame:
    wide_table, *_ = run_concurrently(
        feed.spark,
        lambda: _publish_tables(feed, folder, date_formats),
        lambda: log_duplicates(feed.records(CRASHES), CRASHES, folder),
        lambda: write_csv(
            find_duplicate_vehicles(feed.records(VEHICLES), FETCHED_ARRIVAL.order),
            f"{folder}/vehicle_duplicates",
        ),
        lambda: write_csv(feed.rejects(), f"{folder}/rejected_responses"),
        lambda: write_csv(
            summarise_completeness(feed.sizes()).filter("NOT complete"),
            f"{folder}/incomplete_pulls",
        ),
    )
    return wide_table


def _publish_tables(
    feed: DecodedFeed, folder: str, date_formats: Sequence[str]
) -> DataFrame:
    """Write the transformed and joined tables. No table is overwritten until both joins have passed validation."""
    spark, order = feed.spark, FETCHED_ARRIVAL.order
    crashes, vehicles = run_concurrently(
        spark,
        lambda: checkpoint(prepare_crashes(feed.records(CRASHES), order, date_formats)),
        lambda: checkpoint(prepare_vehicles(feed.records(VEHICLES), order)),
    )
    persons = prepare_persons(feed.records(PERSONS))
    wide_join = WideJoin(order)
    crash_vehicles = wide_join.add_vehicles(crashes, vehicles)
    wide_table = wide_join.add_persons(crash_vehicles, persons, checkpoint)
    tables = {
        "transformed_crashes": crashes,
        "transformed_vehicles": vehicles,
        "transformed_persons": persons,
        "crash_vehicles": crash_vehicles,
        "collisions": wide_table,
    }
    run_concurrently(
        spark,
        *(
            partial(write_csv, df.drop(*order), f"{folder}/{name}")
            for name, df in tables.items()
        ),
    )
    return wide_table
