"""Tests for reading and writing WARC archives. All pages and corrupt files are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PythonException
from roadledger.llm.warc import read_archives, write_archives
from tests.support import row_multiset, table


def record(block, extra=b""):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (extra, len(block), block)
    )


def make_nested_archive_blocks():
    """Build payloads containing whole archives, or nested records that end exactly where the outer record does."""
    rng = random.Random(0)
    nested = record(b"inner") * 3
    edge_cases = [
        b"",
        nested,
        b"x" + nested[:-4],
        record(record(nested)),
        gzip.compress(record(b"inner")),
        nested[:50],
    ]
    return [
        rng.randbytes(rng.choice([0, 0, 700])) + rng.choice(edge_cases)
        for _ in range(60)
    ]


@pytest.mark.parametrize("split_bytes", [211, 1 << 20])
def test_reads_only_top_level_records(spark, tmp_path, split_bytes):
    blocks = make_nested_archive_blocks()
    (tmp_path / "plain 100%.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    rows = (
        read_archives(spark, str(tmp_path), split_bytes)
        .select("path", "offset", "payload")
        .collect()
    )
    assert [row.payload for row in sorted(rows)] == blocks * 2


def test_parses_long_and_folded_headers(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        record(b"x", b"Note: one\r\n\ttwo\r\nLong:" + b"y" * 9000 + b"\r\n")
    )
    headers = read_archives(spark, str(tmp_path)).first().headers
    assert (headers["note"], len(headers["long"])) == ("one two", 9000)


@pytest.mark.parametrize("damage", [lambda data: data[:-1], lambda data: b"x" + data])
def test_corrupt_archive_raises(spark, tmp_path, damage):
    (tmp_path / "a.warc").write_bytes(damage(record(b"page") * 3))
    with pytest.raises(PythonException, match="No record starts at byte"):
        read_archives(spark, str(tmp_path), split_bytes=100).collect()


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    rows = [
        (n, None, html, "extra") for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages_df = table(
        spark, "page_id bigint, url string, html string, digest string", rows
    )
    write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    records_df = read_archives(spark, f"{tmp_path}/out").selectExpr(
        "headers['warc-type']", "string(payload)"
    )
    assert row_multiset(records_df) == {
        ("response", "ab"): 2,
        ("response", "abc"): 1,
        ("revisit", ""): 1,
    }
