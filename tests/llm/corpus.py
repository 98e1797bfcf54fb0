"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import table

VOCABULARY = [
    f"{first}{second}{third}"
    for first in "bdfgklmnprst"
    for second in "aeiouéß"
    for third in "lmnrstxz"
]
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "\N{BUS} é\xa0x\x00y",
    "\x0bfour\x0cwords\rat\tmost ",
]
# Names that the operators use for their own intermediate and output columns.
COLLIDING_COLUMNS = [
    *(
        "block",
        "code",
        "component",
        "count",
        "digest",
        "doc_key",
        "first",
        "label",
        "node",
        "place",
        "position",
    ),
    *(
        "redacted",
        "score",
        "share",
        "shared",
        "size",
        "term",
        "terms",
        "verdict",
        "_verdict",
        "whole",
        "a.b",
    ),
]


def generate_text(n_words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def apply_random_edits(text, n_edits, seed):
    """Return ``text`` with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.choice([0, 1, 1])] = rng.choices(
            VOCABULARY[:8], k=rng.choice([0, 1, 1])
        )
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra columns that expose column name collisions."""
    rows = table(spark, "doc_id bigint, text string", list(rows)).repartition(3)
    return rows.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})


def extra_columns_unchanged(rows):
    return all(row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS)


def read_stored_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(folder, **tables):
    """Write every corpus table as Parquet. Rows are dicts, and omitted tables are written empty."""
    long_type, string_type = pa.int64(), pa.string()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": string_type,
            "lang": string_type,
            "source": string_type,
            "n_chars": long_type,
        },
        "labels": {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        "benchmark": {"item_id": long_type, "text": string_type},
        "pages": {"page_id": long_type, "url": string_type, "html": string_type},
    }
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            f"{folder}/{name}.parquet",
        )
    return str(folder)
