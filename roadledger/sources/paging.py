"""Parallel reads of paginated feeds of unknown length.

A feed is one dataset within one pull. Pages are requested at multiples of the page size, starting at offset 0. An empty
page marks the end of the feed, but a short page does not. A page that cannot be fetched leaves the feed incomplete.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from roadledger.datasets import FEED_KEY, PAGE_KEY
from roadledger.operators.columns import union_all
from roadledger.operators.skew import salted_join
from roadledger.sources.responses import decode
from roadledger.sources.transports import REQUEST_COLUMNS, FetchPolicy, Transport
from roadledger.workspace import checkpoint, stage

# Long feeds are split into runs of this many pages so that offset generation is distributed across tasks.
_PAGES_PER_RUN = 10_000


@dataclass(frozen=True)
class FeedScan:
    """The result of scanning a set of feeds.

    ``outcomes`` has one row per feed, as returned by :func:`find_stop_offsets`. ``attempts`` has the decoded responses
    up to each feed's stop offset and each page's first valid response, flagged with whether the feed is ``complete``.
    """

    outcomes: DataFrame
    attempts: DataFrame

    @property
    def pages(self) -> DataFrame:
        """The valid pages of complete feeds. Incomplete feeds are excluded entirely."""
        return self.attempts.filter("complete AND reason IS NULL")

    @property
    def failures(self) -> DataFrame:
        """The incomplete feeds, each with the offset at which it failed."""
        return self.outcomes.filter("NOT complete").select(
            *FEED_KEY, col("stop_offset").alias("failed_offset")
        )


def scan_feeds(
    feeds: DataFrame,
    transport: Transport,
    policy: FetchPolicy,
    record_type: StructType,
    *,
    keep_bodies: bool = False,
) -> FeedScan:
    """Read every feed until it ends or fails.

    ``feeds`` has the feed key, ``page_limit`` and ``n_pages``, an estimated page count. The first round requests that
    many pages in parallel, and the count doubles each round until the feed stops. Responses are staged as they arrive,
    so downstream steps never refetch a page. With ``keep_bodies``, the response text is retained in ``raw_body``.
    """
    feeds = checkpoint(feeds)
    pending = feeds.withColumns(
        {"first_page": lit(0), "n_pages": greatest("n_pages", lit(1))}
    )
    attempts_by_round = []
    while True:
        responses = transport(_build_page_requests(pending), policy).filter(
            col("attempt") <= policy.max_attempts
        )
        if keep_bodies:
            responses = responses.withColumn("raw_body", col("body"))
        attempts_by_round.append(
            stage(_drop_attempts_after_success(decode(responses, record_type)))
        )
        attempts = union_all(attempts_by_round)
        outcomes = stage(
            find_stop_offsets(
                feeds, attempts.filter("reason IS NULL").select(*PAGE_KEY, "n_records")
            )
        )
        pending = (
            pending.join(outcomes, list(FEED_KEY))
            .filter("page_limit > 0 AND stop_offset = n_pages * page_limit")
            .selectExpr(
                *FEED_KEY,
                "page_limit",
                "n_pages AS first_page",
                "2 * n_pages AS n_pages",
            )
        )
        if pending.isEmpty():
            attempts_with_outcomes = salted_join(
                attempts, outcomes, FEED_KEY, spread_by=["page_offset"]
            )
            return FeedScan(
                outcomes, attempts_with_outcomes.filter("page_offset <= stop_offset")
            )


def fetch_window(
    feeds: DataFrame, transport: Transport, policy: FetchPolicy, start: int, length: int
) -> DataFrame:
    """Fetch each feed's pages with offsets in ``[start, start + length)`` and return all attempts."""
    bounds = {
        "first_page": ceil(try_divide(lit(max(start, 0)), "page_limit")),
        "n_pages": ceil(try_divide(lit(start + length), "page_limit")),
    }
    return stage(
        transport(
            _build_page_requests(
                feeds.withColumns(bounds).filter("first_page < n_pages")
            ),
            policy,
        )
    )


def _drop_attempts_after_success(attempts: DataFrame) -> DataFrame:
    """Drop the attempts after each page's first valid response, and add ``n_records``."""
    first_success = F.min(when(isnull("reason"), col("attempt"))).over(
        Window.partitionBy(*PAGE_KEY)
    )
    annotated = attempts.withColumns(
        {"first_good": first_success, "n_records": array_size("records")}
    )
    return annotated.filter("attempt <= coalesce(first_good, attempt)").drop(
        "first_good"
    )


def find_stop_offsets(feeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each feed's ``stop_offset`` (its first empty or missing page) and whether the feed is ``complete``.

    ``feeds`` provides each feed's ``page_limit``, and ``pages`` provides ``n_records`` for each fetched offset. To
    avoid a sequential scan, every non-empty page generates the next offset as a candidate, alongside offset 0. The
    stop offset is the lowest candidate with no records.
    """
    pages_with_limit = salted_join(
        pages,
        feeds.select(*FEED_KEY, "page_limit"),
        FEED_KEY,
        spread_by=["page_offset"],
    )
    aligned = pages_with_limit.filter(
        "page_limit > 0 AND page_offset >= 0 AND try_mod(page_offset, page_limit) = 0"
    )
    offsets = union_all(
        [
            aligned.select(*PAGE_KEY, "n_records"),
            aligned.filter("n_records > 0").selectExpr(
                *FEED_KEY, "try_add(page_offset, page_limit) AS page_offset"
            ),
            feeds.selectExpr(*FEED_KEY, "0L AS page_offset"),
        ]
    )
    return (
        offsets.groupBy(*PAGE_KEY)
        .agg(F.max("n_records").alias("n_records"))
        .filter("coalesce(n_records, 0) = 0")
        .groupBy(*FEED_KEY)
        .agg(
            F.min("page_offset").alias("stop_offset"),
            min_by(isnotnull("n_records"), "page_offset").alias("complete"),
        )
    )


def _build_page_requests(pending: DataFrame) -> DataFrame:
    """Build one request per page from ``first_page`` (inclusive) to ``n_pages`` (exclusive)."""
    last_page = col("n_pages") - 1
    runs = pending.filter("page_limit > 0").withColumn(
        "run", explode(sequence("first_page", last_page, lit(_PAGES_PER_RUN)))
    )
    pages = runs.repartition(*FEED_KEY, "run").withColumn(
        "page",
        explode(sequence("run", least(col("run") + _PAGES_PER_RUN - 1, last_page))),
    )
    return pages.withColumn(
        "page_offset", col("page").cast("bigint") * col("page_limit")
    ).select(*REQUEST_COLUMNS)
