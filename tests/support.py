"""Test helpers for building small input tables and reading results for comparison."""

import csv
import json
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from roadledger.datasets import DATASETS
from roadledger.session import BROADCAST_MAX_ROWS, POINTS_PER_CELL, HOT_KEY_MIN_ROWS
from roadledger.sources.geocoders import REQUEST_FIELDS

SCHEMAS = {
    **{
        dataset.name: {
            "row_no": pa.int64(),
            "page_no": pa.int64(),
            **dict.fromkeys(dataset.columns, pa.string()),
        }
        for dataset in DATASETS
    },
    "feed_pages": {
        "fetch_id": pa.int64(),
        "pull_id": pa.int64(),
        "dataset": pa.string(),
        "page_offset": pa.int64(),
        "page_limit": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    },
    "geocoder_calls": {
        "call_id": pa.int64(),
        "called_at": pa.timestamp("us"),
        **dict.fromkeys(REQUEST_FIELDS, pa.string()),
        "http_status": pa.int32(),
        "reply_text": pa.string(),
    },
    "movies": {"title": pa.string(), "year": pa.int32(), "score": pa.float64()},
}


def small_limits_session(spark):
    session = spark.newSession()
    for setting, value in {
        HOT_KEY_MIN_ROWS: 5,
        BROADCAST_MAX_ROWS: 2,
        POINTS_PER_CELL: 3,
    }.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


def write_tables(data_dir, **tables):
    """Write every landed table as Parquet. Rows are dicts in ingestion order; omitted tables are written empty."""
    default_ts = datetime(2025, 1, 1, 12)
    for name, schema in SCHEMAS.items():
        rows = [
            {
                "row_no": n,
                "page_no": 0,
                "fetch_id": n,
                "call_id": n,
                "fetched_at": default_ts,
                "called_at": default_ts,
                **row,
            }
            for n, row in enumerate(tables.get(name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], pa.schema(schema)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def make_response(body, *, dataset="crashes", offset=0, limit=2, status=200, pull=1):
    """Build a feed response row. A list body is serialized as JSON; any other body is used as is."""
    text = json.dumps(body) if isinstance(body, list) else body
    request = {
        "pull_id": pull,
        "dataset": dataset,
        "page_offset": offset,
        "page_limit": limit,
    }
    return {**request, "http_status": status, "body": text}


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and a list of tuples."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = {name: [row[n] for row in rows] for n, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def row_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def read_csv_rows(output_dir):
    """Read the rows of a CSV output directory in file order, using Python's csv module."""
    assert Path(output_dir).is_dir()
    rows = []
    for part in sorted(Path(output_dir).rglob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each landed table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def haversine_metres(a, b):
    dlat = math.radians(b[0] - a[0])
    dlon = math.radians(b[1] - a[1])
    cos_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return (
        2
        * 6_371_000
        * math.asin(
            math.sqrt(
                min(1, math.sin(dlat / 2) ** 2 + cos_product * math.sin(dlon / 2) ** 2)
            )
        )
    )


def brute_force_components(edges):
    """Compute the connected components of a graph by merging node sets one edge at a time."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
