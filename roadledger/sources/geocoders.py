"""Resolvers that geocode addresses to coordinates.

A resolver takes a DataFrame of distinct requests (``request_key``, ``request_text``) and returns one row per attempted
request: ``request_key``, ``attempts``, ``last_status`` and, if the status is 200, ``reply_text``.
"""

import json
import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.request import Request

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, to_json, when

from roadledger.datasets import STREET_COLUMNS
from roadledger.operators.duplicates import top_n_per_key
from roadledger.sources.journal import Journal
from roadledger.sources.web import (
    HttpResponse,
    ConfigurationError,
    HttpSender,
    try_call,
    send,
)

REQUEST_FIELDS = ("latitude", "longitude", "borough", "zip_code", *STREET_COLUMNS)
REPLY_SCHEMA = "request_key string, attempts int, last_status int, reply_text string"

HTTP_OK = 200
HTTP_RATE_LIMITED = 429
# Status codes that indicate a rejected API key or an unknown endpoint or model.
_FATAL_STATUS_CODES = (401, 403, 404)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry only rate-limited requests, after a fixed backoff. Tasks persist responses to ``journal``."""

    max_attempts: int = 3
    wait_seconds: float = 60
    journal: Journal | None = None


Resolver = Callable[[DataFrame, RetryPolicy], DataFrame]


def build_request_key() -> Column:
    """Build a null-safe string key that is equal for two requests exactly when all their fields are equal."""
    return to_json(array(*REQUEST_FIELDS))


def replay_calls(calls: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Apply the retry policy to recorded calls. Return the resolver columns and each request's ``first_call_id``."""
    keyed_calls = calls.select(
        build_request_key().alias("request_key"), "call_id", "http_status", "reply_text"
    )
    allowed_attempts = top_n_per_key(
        keyed_calls, ["request_key"], ["call_id"], policy.max_attempts, "attempt"
    )
    terminal_attempt = when(
        ~col("http_status").eqNullSafe(HTTP_RATE_LIMITED), col("attempt")
    )
    request_window = Window.partitionBy("request_key")
    attempts_df = allowed_attempts.withColumns(
        {
            "first_call_id": F.min("call_id").over(request_window),
            "attempts": coalesce(
                F.min(terminal_attempt).over(request_window),
                F.max("attempt").over(request_window),
            ),
        }
    )
    return attempts_df.where("attempt = attempts").select(
        "request_key",
        "first_call_id",
        "attempts",
        col("http_status").alias("last_status"),
        when(col("http_status") == HTTP_OK, col("reply_text")).alias("reply_text"),
    )


@dataclass(frozen=True)
class RecordedResolver:
    """Replays recorded calls with no backoff. Calls that match a request's fields are its successive attempts."""

    calls: DataFrame

    def __call__(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        return (
            replay_calls(self.calls, policy)
            .join(requests, "request_key", "semi")
            .drop("first_call_id")
        )


@dataclass(frozen=True)
class LiveResolver:
    """Calls ``ask(request_text)`` on the executors.

    At most ``connections`` tasks run concurrently, with a combined rate limit of ``calls_per_minute``.
    """

    ask: Callable[[str], HttpResponse]
    connections: int = 4
    calls_per_minute: float = 60

    def __call__(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        def resolve_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            responses = self._replies(
                (row for batch in batches for row in batch.itertuples(index=False)),
                policy,
            )
            for response in (
                policy.journal.record(responses) if policy.journal else responses
            ):
                yield pd.DataFrame([response]).astype({"last_status": "Int32"})

        partitioned_df = requests.select("request_key", "request_text").repartition(
            self.connections, "request_key"
        )
        return partitioned_df.mapInPandas(resolve_partition, REPLY_SCHEMA)

    def _replies(
        self, requests: Iterator[tuple[str, str]], policy: RetryPolicy
    ) -> Iterator[dict]:
        """Yield the final result of each request before the rate-limit delay that follows it."""
        for key, text in requests:
            for attempt in range(1, policy.max_attempts + 1):
                status, body = try_call(self.ask, text)
                if status != HTTP_RATE_LIMITED or attempt == policy.max_attempts:
                    body = body if status == HTTP_OK else None
                    yield {
                        "request_key": key,
                        "attempts": attempt,
                        "last_status": status,
                        "reply_text": body,
                    }
                time.sleep(60 * self.connections / self.calls_per_minute)
                if status != HTTP_RATE_LIMITED:
                    break
                time.sleep(policy.wait_seconds)


@dataclass(frozen=True)
class HostedModel:
    """A client for a language model served by a chat-completions endpoint.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it never
    appears in a query plan or log. A missing or rejected key fails the job.
    """

    endpoint: str
    model: str
    key_variable: str | None = None
    send: HttpSender = send

    def __call__(self, text: str) -> HttpResponse:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            if not os.environ.get(self.key_variable):
                raise ConfigurationError(
                    f"The executors have no access key in {self.key_variable}."
                )
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        payload = {
            "model": self.model,
            "temperature": 0,
            "messages": [{"role": "user", "content": text}],
        }
        status, body = self.send(
            Request(self.endpoint, json.dumps(payload).encode(), headers)
        )
        if status in _FATAL_STATUS_CODES:
            raise ConfigurationError(
                f"{self.endpoint} refused the request with status {status}."
            )
        return status, (
            json.loads(body)["choices"][0]["message"]["content"]
            if status == HTTP_OK
            else body
        )
