"""Transports for fetching feed pages.

A transport takes a DataFrame of requests (``pull_id``, ``dataset``, ``page_offset``, ``page_limit``) and returns one
row per request attempt, adding ``attempt``, ``fetched_at``, ``http_status`` and ``body``.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from urllib.parse import urlencode
from urllib.request import Request

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.datasets import PAGE_KEY
from roadledger.operators.duplicates import top_n_per_key, keep_first
from roadledger.sources.batches import BatchLog
from roadledger.sources.journal import Journal
from roadledger.sources.responses import parse_page_records
from roadledger.sources.web import (
    HttpResponse,
    ConfigurationError,
    HttpSender,
    try_call,
    send,
)
from roadledger.workspace import stage

REQUEST_COLUMNS = (*PAGE_KEY, "page_limit")

_ATTEMPT_SCHEMA = (
    "pull_id bigint, dataset string, page_offset bigint, page_limit int, "
    "attempt int, fetched_at timestamp_ntz, http_status int, body string"
)


@dataclass(frozen=True)
class FetchPolicy:
    """Fetch settings: attempts per page, per-connection delay after each request, and an optional response journal."""

    max_attempts: int = 3
    pause_seconds: float = 0.5
    journal: Journal | None = None


Transport = Callable[[DataFrame, FetchPolicy], DataFrame]


@dataclass(frozen=True)
class RecordedTransport:
    """Replays landed responses without delay, treating those for the same feed and offset as successive attempts."""

    responses: DataFrame

    def __call__(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        attempts = top_n_per_key(
            self.responses, PAGE_KEY, ["fetch_id"], policy.max_attempts, "attempt"
        )
        responses = attempts.select(
            *PAGE_KEY, "attempt", "fetched_at", "http_status", "body"
        )
        # Bodies are far larger than their compressed file size suggests, so they must not be broadcast.
        return responses.join(requests.hint("shuffle_hash"), list(PAGE_KEY))


@dataclass(frozen=True)
class LiveTransport:
    """Calls ``fetch(dataset, offset, limit)`` on the executors, with at most ``connections`` concurrent tasks."""

    fetch: Callable[[str, int, int], HttpResponse]
    connections: int = 4

    def __call__(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            page_requests = (
                request for batch in batches for request in batch.to_dict("records")
            )
            responses = (
                response
                for request in page_requests
                for response in self._attempts(request, policy)
            )
            for response in (
                policy.journal.record(responses) if policy.journal else responses
            ):
                yield pd.DataFrame([response]).astype({"http_status": "Int32"})

        repartitioned = requests.select(*REQUEST_COLUMNS).repartition(
            self.connections, *PAGE_KEY
        )
        return repartitioned.mapInPandas(fetch_partition, _ATTEMPT_SCHEMA)

    def _attempts(self, request: dict, policy: FetchPolicy) -> Iterator[dict]:
        for attempt in range(1, policy.max_attempts + 1):
            now = datetime.now(UTC).replace(tzinfo=None)
            status, body = try_call(
                self.fetch,
                request["dataset"],
                request["page_offset"],
                request["page_limit"],
            )
            yield {
                **request,
                "attempt": attempt,
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }
            time.sleep(policy.pause_seconds)
            if status == 200 and is_array_of_objects(body):
                return


class ResumingTransport:
    """Wraps a transport, persisting its responses under ``path`` and reusing valid pages from previous runs."""

    def __init__(self, spark: SparkSession, transport: Transport, path: str) -> None:
        self._transport = transport
        self._landed = BatchLog(spark, path, _ATTEMPT_SCHEMA)
        if (uncommitted := self._landed.next_journal().recover(spark)) is not None:
            self._landed.commit(self._landed.next_batch(), uncommitted)
        self._earlier = self._landed.read()
        if self._landed.batches():
            valid_pages = self._earlier.where(
                parse_page_records(StructType()).isNotNull()
            )
            self._earlier = stage(
                keep_first(valid_pages, REQUEST_COLUMNS, ["attempt", "fetched_at"])
            )

    def __call__(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        batch = self._landed.next_batch()
        policy = replace(policy, journal=self._landed.next_journal())
        join_keys = list(REQUEST_COLUMNS)
        self._landed.commit(
            batch,
            self._transport(requests.join(self._earlier, join_keys, "anti"), policy),
        )
        return self._landed.read([batch]).unionByName(
            self._earlier.join(requests, join_keys, "semi")
        )


@dataclass(frozen=True)
class WebFeed:
    """Fetches ``<url>?$limit=<limit>&$offset=<offset>``, with one URL per dataset.

    Pages can overlap unless the request specifies a sort order, which can be passed in ``parameters``.
    """

    urls: Mapping[str, str]
    parameters: Mapping[str, str] = field(default_factory=dict)
    send: HttpSender = send

    def __call__(self, dataset: str, offset: int, limit: int) -> HttpResponse:
        if dataset not in self.urls:
            raise ConfigurationError(f"No address is given for the dataset {dataset}.")
        query = urlencode(
            {"$limit": limit, "$offset": offset, **self.parameters}, safe="$"
        )
        return self.send(
            Request(
                f"{self.urls[dataset]}?{query}", headers={"Accept": "application/json"}
            )
        )


def is_array_of_objects(body: str | None) -> bool:
    """Check that a body is a JSON array of objects. Mirrors the decoder so clients can make retry decisions locally."""
    try:
        # ``int`` rejects NaN and Infinity, which are not valid JSON.
        records = json.loads(body or "", parse_constant=int)
    except ValueError:
        return False
    return isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
