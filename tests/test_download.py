"""Tests for paginated downloads from a live feed. The service and its URLs are fake."""

import io
import json
import re
import time
import uuid
from collections import Counter
from urllib.error import HTTPError
from urllib.request import Request

import pytest
from pyspark.errors import PythonException

from roadledger import jobs
from roadledger.datasets import CRASHES
from roadledger.plans.feeds.download import download, create_pull
from roadledger.sources import web
from roadledger.sources.batches import BatchLog
from roadledger.sources.landed import RESPONSE_SCHEMA, read_dataset
from roadledger.sources.transports import FetchPolicy, LiveTransport, WebFeed
from tests.support import row_multiset, read_csv_rows

# Record count per dataset, and the failures that some pages produce before succeeding.
FEED_LENGTHS = {"crashes": 23, "vehicles": 12, "persons": 0}
FAILURES = {
    ("crashes", 5): [(429, "slow down"), (200, '[{"collision_id": ')],
    ("crashes", 15): [TimeoutError],
    ("vehicles", 10): [(500, "down")] * 3,
}


@pytest.fixture
def calls(tmp_path_factory):
    """Return a directory that holds one marker file per service call, so calls can be counted across workers."""
    return tmp_path_factory.mktemp("calls")


@pytest.fixture
def transport(calls):
    def fetch(dataset, offset, limit):
        failures = FAILURES.get((dataset, offset), [])[
            len(list(calls.glob(f"{dataset}-{offset}.*"))) :
        ]
        (calls / f"{dataset}-{offset}.{uuid.uuid4().hex}").touch()
        if failures and failures[0] is TimeoutError:
            raise TimeoutError
        records = [
            {"collision_id": n}
            for n in range(FEED_LENGTHS[dataset])[offset : offset + limit]
        ]
        return failures[0] if failures else (200, json.dumps(records))

    return LiveTransport(fetch, connections=2)


def test_scan_retries_continues_past_short_pages_and_excludes_incomplete_feeds(
    spark, transport, calls, tmp_path
):
    feeds = create_pull(spark, 1, list(FEED_LENGTHS), page_size=99, n_pages=2)
    records_df = jobs.paged_feed_scan(
        spark,
        "unused",
        tmp_path,
        transport=transport,
        feeds=feeds,
        page_size=5,
        pause_seconds=0,
    )

    expected = {("crashes", n // 5 * 5, n % 5, str(n)): 1 for n in range(23)}
    assert (
        row_multiset(records_df, "dataset", "page_offset", "record_pos", "collision_id")
        == expected
    )
    assert read_csv_rows(tmp_path / "failed_feeds") == [
        {"pull_id": "1", "dataset": "vehicles", "failed_offset": "10"}
    ]
    attempts = Counter(call.stem for call in calls.iterdir())
    assert {page: n for page, n in attempts.items() if n > 1} == {
        "crashes-5": 3,
        "crashes-15": 2,
        "vehicles-10": 3,
    }


def test_live_snapshot_requests_only_pages_in_window(spark, transport, calls):
    snapshot_df = jobs.feed_window_snapshot(
        spark, "unused", start=5, length=10, transport=transport, page_size=5
    )
    assert row_multiset(snapshot_df, "row_index", "collision_id") == {
        (n, str(n + 5)): 1 for n in range(10)
    }
    assert Counter(call.stem for call in calls.iterdir()) == {
        "crashes-5": 3,
        "crashes-10": 1,
    }


def test_download_lands_every_response_for_downstream_jobs(spark, transport, tmp_path):
    landing_log = BatchLog(spark, f"{tmp_path}/feed_pages.parquet", RESPONSE_SCHEMA)
    for pull_id in (1, 2):
        feeds = create_pull(spark, pull_id, ["vehicles"], page_size=5, n_pages=8)
        download(
            feeds,
            transport,
            FetchPolicy(pause_seconds=0),
            landing_log,
            f"{tmp_path}/failed",
        )

    responses = landing_log.read().orderBy("fetch_id").collect()
    assert [row.fetch_id for row in responses] == list(range(1, 10))
    assert [(row.page_offset, row.http_status) for row in responses[:5]] == [
        (0, 200),
        (5, 200),
        *[(10, 500)] * 3,
    ]
    completeness = row_multiset(
        jobs.feed_completeness_check(spark, str(tmp_path)),
        "pull_id",
        "n_records",
        "complete",
        "resume_offset",
    )
    assert completeness == {(1, 10, False, 10): 1, (2, 12, True, None): 1}


def test_download_can_be_landed_and_analysed(spark, transport, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "roadledger.plans.feeds.download.WebFeed", lambda *_: transport.fetch
    )
    urls = {"crashes": "https://feed.example/crashes.json"}
    jobs.live_feed_download(
        spark, "unused", tmp_path, urls=urls, page_size=10, pause_seconds=0
    )
    jobs.land_feed_records(spark, str(tmp_path), tmp_path)
    assert sorted(
        row_multiset(
            jobs.page_duplicate_counts(spark, str(tmp_path)), "n_rows"
        ).elements()
    ) == [(3,), (10,), (10,)]

    rows_before = row_multiset(read_dataset(spark, str(tmp_path), CRASHES))
    jobs.live_feed_download(
        spark, "unused", tmp_path, urls=urls, page_size=30, pause_seconds=0
    )
    assert row_multiset(
        jobs.land_feed_records(spark, str(tmp_path), tmp_path), "row_no"
    ) == {(n,): 1 for n in range(46)}
    assert rows_before < row_multiset(read_dataset(spark, str(tmp_path), CRASHES))


def test_appending_to_externally_written_tables_raises(spark, land):
    data_dir = land()
    with pytest.raises(FileExistsError):
        jobs.land_feed_records(spark, data_dir, data_dir)


def test_interrupted_download_resumes_without_refetching_landed_pages(
    spark, transport, calls, tmp_path
):
    def run_download(fail_after_calls=None):
        def send(request):
            dataset, limit, offset = re.search(
                r"/(\w+)\?\$limit=(\d+)&\$offset=(\d+)", request.full_url
            ).groups()
            if len(list(calls.iterdir())) == fail_after_calls:
                raise web.ConfigurationError("power cut")
            return transport.fetch(dataset, int(offset), int(limit))

        urls = {dataset: f"https://feed.example/{dataset}" for dataset in FEED_LENGTHS}
        options = {
            "urls": urls,
            "send": send,
            "page_size": 5,
            "pause_seconds": 0,
            "connections": 1,
        }
        return row_multiset(
            jobs.download_to_wide_table(spark, "unused", tmp_path, **options)
        )

    with pytest.raises(PythonException, match="power cut"):
        run_download(fail_after_calls=11)
    assert len(run_download()) == 23
    attempts = Counter(call.stem for call in calls.iterdir())
    assert {page for page, n in attempts.items() if n > 1} == {
        "crashes-5",
        "crashes-15",
        "vehicles-10",
    }
    assert (attempts["crashes-5"], attempts["crashes-15"]) == (3, 2)


def test_incomplete_feed_is_reported_and_resumed_from_missing_offset(
    spark, transport, calls, tmp_path
):
    def run_etl():
        jobs.collision_etl_from_feed(
            spark,
            "unused",
            tmp_path,
            transport=transport,
            page_size=10,
            pause_seconds=0,
        )
        resume_offsets = [
            (row["dataset"], row["resume_offset"])
            for row in read_csv_rows(tmp_path / "incomplete_pulls")
        ]
        return resume_offsets, len(read_csv_rows(tmp_path / "transformed_vehicles"))

    assert run_etl() == ([("vehicles", "10")], 10)
    attempts_before = Counter(call.stem for call in calls.iterdir())
    assert run_etl() == ([], 12)
    assert Counter(call.stem for call in calls.iterdir()) - attempts_before == {
        "vehicles-10": 1
    }


def test_scan_of_replayed_download_matches_original(spark, sample_dir, tmp_path):
    jobs.live_feed_download(spark, sample_dir, tmp_path)
    assert row_multiset(jobs.paged_feed_scan(spark, str(tmp_path))) == row_multiset(
        jobs.paged_feed_scan(spark, sample_dir)
    )


def test_connection_pauses_between_requests(spark):
    requests_df = spark.range(3).selectExpr(
        "1L AS pull_id", "'crashes' AS dataset", "id AS page_offset", "1 AS page_limit"
    )
    timed_transport = LiveTransport(
        lambda *_: (200, json.dumps([{"at": time.time()}])), connections=1
    )
    timestamps = sorted(
        json.loads(row.body)[0]["at"]
        for row in timed_transport(
            requests_df, FetchPolicy(pause_seconds=0.2)
        ).collect()
    )
    assert timestamps[2] - timestamps[0] >= 0.4


def test_web_feed_paginates_with_limit_and_offset():
    feed = WebFeed(
        {"crashes": "https://feed.example/c.json"},
        {"$order": "a b"},
        send=lambda request: (200, request.full_url),
    )
    assert feed("crashes", 50, 25) == (
        200,
        "https://feed.example/c.json?$limit=25&$offset=50&$order=a+b",
    )


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {},
            io.BytesIO("später".encode()),
        )

    monkeypatch.setattr(web, "urlopen", raise_http_error)
    assert web.send(Request("https://feed.example")) == (429, "später")
