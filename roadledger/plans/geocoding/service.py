"""Geocoding of crashes with missing or invalid coordinates through an external service."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from roadledger.datasets import CRASH_ID, CRASHES, LANDED_ARRIVAL
from roadledger.functions.geo import parse_coordinate_pair
from roadledger.operators.columns import union_all
from roadledger.operators.duplicates import keep_last
from roadledger.operators.ordering import with_row_number, paginate
from roadledger.operators.skew import salted_join
from roadledger.plans.cleaning.clean import MISSING_COORDINATES_FLAG
from roadledger.plans.entities import get_first_versions, has_coordinates
from roadledger.sources.buckets import KeyedTable
from roadledger.sources.geocoders import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    REPLY_SCHEMA,
    REQUEST_FIELDS,
    HostedModel,
    LiveResolver,
    RecordedResolver,
    Resolver,
    RetryPolicy,
    replay_calls,
    build_request_key,
)
from roadledger.sources.landed import read_dataset, read_geocoder_calls
from roadledger.sources.web import ConfigurationError
from roadledger.workspace import checkpoint, resolve_output_folder

DAILY_QUOTA = 250
INSTRUCTION = "Give one coordinate pair."
MODEL_INSTRUCTION = (
    "The fields below say where a road crash happened. Its coordinates are missing or unusable, so work them out from "
    "the address. Answer with decimal degrees in the form (latitude, longitude) and no other text. If the address is "
    "not enough to place the crash, answer (None, None)."
)

log = logging.getLogger(__name__)


def flag_unusable_coordinates(crashes: DataFrame) -> DataFrame:
    """Return the first version of each crash with its request fields and a flag for unusable coordinates."""
    return get_first_versions(crashes).select(
        *LANDED_ARRIVAL.order,
        CRASH_ID,
        *REQUEST_FIELDS,
        (~has_coordinates()).alias(MISSING_COORDINATES_FLAG),
    )


def build_distinct_requests(
    flagged: DataFrame, instruction: str = INSTRUCTION
) -> DataFrame:
    """Build one request per distinct address of the flagged crashes, to avoid paying for duplicate calls."""
    by_address = flagged.filter(MISSING_COORDINATES_FLAG).groupBy(*REQUEST_FIELDS)
    template = "%s\nInput:\n" + "".join(f"{name}: %s\n" for name in REQUEST_FIELDS)
    text = format_string(
        template,
        lit(instruction),
        *(coalesce(name, lit("None")) for name in REQUEST_FIELDS),
    )
    return by_address.agg(
        F.min("row_no").alias("first_row_no"), count("*").alias("n_crashes")
    ).select(
        build_request_key().alias("request_key"),
        "first_row_no",
        "n_crashes",
        text.alias("request_text"),
    )


class ReplyStore:
    """Persistent cache of request outcomes, so that a restarted job does not repeat paid calls."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, REPLY_SCHEMA, ["request_key"])
        if (
            uncommitted := self.table.changes.next_journal().recover(spark)
        ) is not None:
            self._save(keep_last(uncommitted, ["request_key"], ["reply_text"]))

    def pending(self, requests: DataFrame, *, retry_failed: bool = False) -> DataFrame:
        """Return the unsent requests, plus the failed ones if ``retry_failed`` is set."""
        replies = self.table.read()
        return requests.join(
            replies.filter(col("last_status") == HTTP_OK) if retry_failed else replies,
            "request_key",
            "anti",
        )

    def ask(
        self,
        requests: DataFrame,
        resolver: Resolver,
        policy: RetryPolicy,
        quota: int | None = None,
    ) -> None:
        """Send the requests in a single Spark job, whose tasks journal each outcome as it arrives.

        With a ``quota``, only that many of the oldest requests are sent, and the others stay pending for a later run.
        """
        batch = (
            requests
            if quota is None
            else paginate(requests, ["first_row_no"], quota, "queue_pos")
        )
        self._save(
            resolver(batch, replace(policy, journal=self.table.changes.next_journal()))
        )

    def _save(self, replies: DataFrame) -> None:
        self.table.commit(self.table.changes.next_batch(), replies)

    def attach(self, flagged: DataFrame) -> DataFrame:
        """Join the geocoded coordinates to the flagged crashes as ``Lat_x_AI`` and ``Lon_y_AI``, keeping the originals."""
        parsed = self.table.read().select(
            "request_key", parse_coordinate_pair("reply_text").alias("pair")
        )
        coordinates = parsed.selectExpr(
            "request_key", "pair.lat AS Lat_x_AI", "pair.lon AS Lon_y_AI"
        )
        to_geocode = flagged.filter(MISSING_COORDINATES_FLAG).withColumn(
            "request_key", build_request_key()
        )
        geocoded = salted_join(
            to_geocode,
            coordinates,
            ["request_key"],
            "left",
            spread_by=LANDED_ARRIVAL.order,
        )
        return union_all(
            [geocoded, flagged.filter(~col(MISSING_COORDINATES_FLAG))]
        ).select(
            *LANDED_ARRIVAL.order,
            CRASH_ID,
            "latitude",
            "longitude",
            MISSING_COORDINATES_FLAG,
            "Lat_x_AI",
            "Lon_y_AI",
        )


def fill_missing_coordinates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    resolver: Resolver | None = None,
    instruction: str = INSTRUCTION,
    wait_seconds: float = RetryPolicy.wait_seconds,
    retry_failed: bool = False,
) -> DataFrame:
    """Geocode crashes without usable coordinates, and add the results alongside the original columns.

    The default resolver replays the recorded calls. A failed request yields nulls and does not fail the job. A rerun
    in the same folder, even after an interruption, sends only the requests that have no stored outcome. With
    ``retry_failed`` it also resends the failed ones.
    """
    resolver = resolver or RecordedResolver(read_geocoder_calls(spark, data_dir))
    store = ReplyStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/geocoder_replies"
    )
    flagged = checkpoint(
        flag_unusable_coordinates(read_dataset(spark, data_dir, CRASHES))
    )
    pending = store.pending(
        build_distinct_requests(flagged, instruction), retry_failed=retry_failed
    )
    store.ask(pending, resolver, RetryPolicy(wait_seconds=wait_seconds))
    return store.attach(flagged)


def hosted_model_geocoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    endpoint: str | None = None,
    model: str = "",
    key_variable: str | None = None,
    calls_per_minute: float = LiveResolver.calls_per_minute,
    wait_seconds: float = RetryPolicy.wait_seconds,
    quota: int | None = None,
) -> DataFrame:
    """Infer missing coordinates from addresses with a hosted language model, within its rate limit and quota.

    Returns the crashes without usable coordinates, with any results obtained so far. Each run in the same folder
    sends up to ``quota`` of the unsent or failed requests. Without an ``endpoint`` no model is called: the job does
    a dry run against the recorded calls instead.
    """
    if endpoint:
        resolver = LiveResolver(
            HostedModel(endpoint, model, key_variable),
            calls_per_minute=calls_per_minute,
        )
    elif model or key_variable:
        raise ConfigurationError("A model or a key is named, but no endpoint.")
    else:
        log.warning(
            "No endpoint is given, so no model is called. The calls recorded in %s are replayed.",
            data_dir,
        )
        resolver = RecordedResolver(read_geocoder_calls(spark, data_dir))
    store = ReplyStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/model_replies"
    )
    flagged = checkpoint(
        flag_unusable_coordinates(read_dataset(spark, data_dir, CRASHES)).filter(
            MISSING_COORDINATES_FLAG
        )
    )
    pending = store.pending(
        build_distinct_requests(flagged, MODEL_INSTRUCTION), retry_failed=True
    )
    store.ask(pending, resolver, RetryPolicy(wait_seconds=wait_seconds), quota)
    return store.attach(flagged).drop(MISSING_COORDINATES_FLAG)


def geocoding_requests(
    spark: SparkSession, data_dir: str, *, instruction: str = INSTRUCTION
) -> DataFrame:
    """Render one request text for each distinct address that lacks usable coordinates."""
    return build_distinct_requests(
        flag_unusable_coordinates(read_dataset(spark, data_dir, CRASHES)), instruction
    ).drop("request_key")


def geocoding_backlog_schedule(
    spark: SparkSession, data_dir: str, *, daily_quota: int = DAILY_QUOTA
) -> DataFrame:
    """Schedule the requests with no successful recorded call into batches of ``daily_quota`` per day, oldest first."""
    requests = build_distinct_requests(
        flag_unusable_coordinates(read_dataset(spark, data_dir, CRASHES))
    )
    calls_by_key = read_geocoder_calls(spark, data_dir).groupBy(
        build_request_key().alias("request_key")
    )
    history = calls_by_key.agg(
        count("*").alias("n_calls"),
        bool_or(col("http_status") == HTTP_OK).alias("answered"),
    )
    pending = requests.join(history, "request_key", "left").filter(
        "answered IS NOT TRUE"
    )
    backlog = pending.select(
        "first_row_no", "n_crashes", zeroifnull("n_calls").alias("n_failed_calls")
    )
    return with_row_number(backlog, ["first_row_no"], "queue_pos").select(
        *backlog.columns,
        "queue_pos",
        ceil(col("queue_pos") / daily_quota).alias("quota_day"),
    )


def parse_answered_calls(calls: DataFrame) -> DataFrame:
    """Filter to successful calls and parse each reply into a coordinate ``pair``, which is null if malformed."""
    return calls.filter(col("http_status") == HTTP_OK).withColumn(
        "pair", parse_coordinate_pair("reply_text")
    )


def parse_geocoder_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text replies of successful calls into coordinates, and flag the malformed ones."""
    outcome = (
        when(isnull("pair"), "malformed")
        .when(isnotnull("pair.lat") & isnotnull("pair.lon"), "both")
        .when(isnotnull("pair.lat") | isnotnull("pair.lon"), "one")
        .otherwise("neither")
    )
    parsed = parse_answered_calls(read_geocoder_calls(spark, data_dir))
    return parsed.select("call_id", "pair.lat", "pair.lon", outcome.alias("outcome"))


def geocoder_retry_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_attempts: int = RetryPolicy.max_attempts,
    wait_seconds: float = RetryPolicy.wait_seconds,
) -> DataFrame:
    """Apply the retry policy to each recorded request, and report its attempts, wait time and outcome."""
    policy = RetryPolicy(max_attempts, wait_seconds)
    status = col("last_status")
    outcome = (
        when(status == HTTP_OK, "answered")
        .when(status == HTTP_RATE_LIMITED, "rate_limited")
        .otherwise("error")
    )
    n_waits = when(status == HTTP_RATE_LIMITED, col("attempts")).otherwise(
        col("attempts") - 1
    )
    return replay_calls(read_geocoder_calls(spark, data_dir), policy).select(
        "first_call_id",
        "attempts",
        "last_status",
        outcome.alias("outcome"),
        (n_waits * policy.wait_seconds).cast("int").alias("wait_seconds"),
        "reply_text",
    )
