"""Write web pages as WARC 1.1 archives, and read archives in parallel by verifying record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore emits
the *candidate* records in its split, along with the offset at which each one's successor would start. Only candidates
reachable from the start of the file are real records. Reachability is computed by pointer jumping: first within each
split, then across splits using joins. The number of iterations is logarithmic in the number of splits per file.
"""

import math
from collections.abc import Iterator
from datetime import UTC, datetime
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    equal_null,
    explode,
    floor,
    least,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sequence,
    substring,
    translate,
    when,
)

from roadledger.functions import ColumnOrName
from roadledger.functions.arrays import bind_once
from roadledger.llm.expressions import text_or_empty
from roadledger.llm.tables import materialize
from roadledger.llm.warc_file import DOUBLE_CRLF, ArchiveFile, WarcRecord
from roadledger.operators.columns import with_columns_no_pushdown
from roadledger.operators.skew import broadcast_if_small

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINKS_SCHEMA = "path string, offset bigint, successor bigint, exit bigint"
_RECORDS_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORDS_DDL = "path string, offset bigint, headers map<string, string>, http_headers string, payload binary"
_BATCH_BYTES = 4 << 20
_SPLITS_PER_TASK = 16


class CorruptArchiveError(ValueError):
    """Raised when there is no valid record at an offset where one is expected."""


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the payload's SHA-1 in Base32, as used in WARC headers. Every 10 hex digits map to 8 Base32 digits."""

    def hex_to_base32(sha1: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
                for start in range(1, 40, 10)
            )
        )

    return translate(
        bind_once(F.sha1(payload), hex_to_base32),
        (digits + ascii_uppercase)[:32],
        f"{ascii_uppercase}234567",
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory of uncompressed archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a ``response``
    and the rest become ``revisit`` records that refer to it. Smaller payloads are always written as responses.

    Null HTML is written as an empty payload, a missing URL as ``about:blank``, and whitespace and control characters
    in a URL as ``%20``. Null ids sort lowest. Duplicate rows produce duplicate records, an empty DataFrame produces
    an archive with no records, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    pages = with_columns_no_pushdown(
        pages, {"digest": payload_digest(col("html").cast("binary"))}
    )
    eligible = pages.filter(octet_length("html") >= min_revisit_bytes)
    originals = eligible.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("n_pages")
    )
    duplicate_digests = materialize(originals.filter("n_pages > 1").drop("n_pages"))
    pages = pages.join(broadcast_if_small(duplicate_digests), "digest", "left")
    # Records end with a double CRLF, so we can reuse Spark's text writer and its commit protocol.
    pages.select(_format_record(date or datetime.now(UTC))).write.text(
        path, "none", DOUBLE_CRLF.decode()
    )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read the records of all archives under ``path``. Archives may be uncompressed or gzipped per record.

    Returns each record's ``path``, ``offset``, ``headers`` (keyed by lower-case name), ``http_headers`` (for HTTP
    messages only) and ``payload``. Empty files yield no records. Reading a truncated or corrupt file raises
    :class:`CorruptArchiveError`, so records are never silently dropped. Tasks open the files with PyArrow.
    """
    files = materialize(
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select("path", "length")
    )
    n_splits = ceil(col("length") / split_bytes)
    total_splits, max_file_splits = (
        n or 1 for n in files.agg(F.sum(n_splits), F.max(n_splits)).first()
    )
    n_tasks = max(
        math.ceil(total_splits / _SPLITS_PER_TASK),
        min(total_splits, 2 * spark.sparkContext.defaultParallelism),
    )

    def to_byte_ranges(offsets: DataFrame) -> DataFrame:
        stop = least((floor(col("offset") / split_bytes) + 1) * split_bytes, "length")
        return (
            offsets.filter("offset < length")
            .select("path", "offset", stop.alias("stop"))
            .repartition(n_tasks)
        )

    splits = files.withColumn(
        "offset", explode(sequence(lit(0), "length", lit(split_bytes)))
    )
    links = materialize(
        to_byte_ranges(splits).mapInArrow(_link_candidates, _LINKS_SCHEMA)
    )
    entries = _find_reachable_offsets(
        files.select("path", lit(0).cast("bigint").alias("offset")),
        links,
        max_file_splits - 1,
    )
    return to_byte_ranges(entries.join(files, "path")).mapInArrow(
        _read_split_records, _RECORDS_DDL
    )


def _format_record(date: datetime) -> Column:
    """Serialise a page as a WARC record, without the trailing double CRLF."""

    def build_record_id(id_col: str) -> Column:
        return concat(lit("<urn:page:"), concat_ws(":", id_col, "digest"), lit(">"))

    is_revisit = col("original").isNotNull() & ~equal_null("page_id", "original")
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    body = when(is_revisit, "").otherwise(col("html"))
    block = concat(lit(http_headers), octet_length("html"), lit("\r\n\r\n"), body)
    target_uri = regexp_replace(nullif("url", lit("")), r"[\x00-\x20\x7F]", "%20")
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(target_uri, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    header_lines = (
        concat(lit(f"{name}: "), value) for name, value in warc_headers.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), block)


def _link_candidates(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its ``successor`` and the ``exit`` offset where its chain ends or leaves the split."""
    for archive, start, stop in _open_ranges(splits):
        candidates = [
            (offset, record.end)
            for offset in archive.magic(start, stop)
            if (record := archive.record_at(offset))
        ]
        offset, successor = np.array(candidates, np.int64).reshape(-1, 2).T
        pointer = np.where(
            np.isin(successor, offset),
            np.searchsorted(offset, successor),
            np.arange(len(offset)),
        )
        while (pointer != pointer[pointer]).any():
            pointer = pointer[pointer]
        paths = pa.array([archive.path] * len(offset), pa.string())
        yield pa.record_batch(
            [paths, offset, successor, successor[pointer]],
            ["path", "offset", "successor", "exit"],
        )


def _find_reachable_offsets(
    reachable: DataFrame, links: DataFrame, max_hops: int
) -> DataFrame:
    """Find the offsets at which each file's record chain enters a split. Each iteration doubles the jump distance."""
    join_keys = ["path", "offset"]
    targets = (
        links.select("path", col("exit").alias("offset")).union(reachable).distinct()
    )
    jumps = links.select(*join_keys, "exit").join(targets, join_keys, "semi")
    for _ in range(max_hops.bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(reachable.join(jumps, join_keys).select("path", "exit"))
        )
        jumps = (
            jumps.toDF("path", "offset", "via")
            .join(jumps.toDF("path", "via", "exit"), ["path", "via"])
            .drop("via")
        )
    return reachable


def _read_split_records(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records from each verified offset to the end of its split."""
    for archive, offset, stop in _open_ranges(entries):
        rows, n_bytes = [], 0
        while offset < stop:
            record = archive.record_at(offset)
            if record is None:
                raise CorruptArchiveError(
                    f"No record starts at byte {offset} of {archive.path}."
                )
            http_headers, payload = _split_http_message(record)
            rows.append((archive.path, offset, record.headers, http_headers, payload))
            offset = record.end
            n_bytes = n_bytes + len(payload)
            if n_bytes >= _BATCH_BYTES or offset >= stop:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows, strict=True)],
                    _RECORDS_ARROW_SCHEMA,
                )
                rows, n_bytes = [], 0


def _split_http_message(record: WarcRecord) -> tuple[str | None, bytes]:
    block = record.read_block()
    if not record.headers.get("content-type", "").startswith("application/http"):
        return None, block
    header_bytes, _, payload = block.partition(DOUBLE_CRLF)
    return header_bytes.decode("latin-1"), payload


def _open_ranges(
    ranges: Iterator[pa.RecordBatch],
) -> Iterator[tuple[ArchiveFile, int, int]]:
    for batch in ranges:
        for row in batch.to_pylist():
            with ArchiveFile(row["path"]) as archive:
                yield archive, row["offset"], row["stop"]
