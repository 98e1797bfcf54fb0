"""Tests for the corpus jobs and the pipeline, on sample and empty tables. The credential is fake."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from roadledger.llm.fingerprints import fingerprint
from roadledger.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    extra_columns_unchanged,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_stored_rows(sample_dir, "documents")
        )
    )


def test_each_stage_applies_and_preserves_clean_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    benchmark_items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(sample_dir, "benchmark")
    ]
    high_quality_texts = [
        texts[row["doc_id"]]
        for row in read_stored_rows(sample_dir, "labels")
        if row["quality"]
    ]
    contamination = brute_force.measure_contamination(
        high_quality_texts, benchmark_items, 10
    )
    clean_texts = [
        text
        for text, stats in zip(high_quality_texts, contamination)
        if stats[0] > 200 and not stats[1] and not brute_force.find_rule_spans(text)
    ]
    rows = [
        *[
            (101, clean_texts[0]),
            (101, clean_texts[0]),
            (None, clean_texts[1]),
            (102, clean_texts[2].upper().replace(" ", "!! ")),
        ],
        *[
            (103, f"{clean_texts[0]} more"),
            (104, f"{clean_texts[3]} {benchmark_items[0][1]}"),
            (105, f"{clean_texts[4]} password=madeup123"),
        ],
    ]
    docs_df = make_documents_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)]).withColumn(
        "source", lit(None).cast("string")
    )

    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, sample_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        output_rows = docs_df.collect()
        assert extra_columns_unchanged(output_rows) and docs_df.columns[
            : len(COLLIDING_COLUMNS) + 3
        ] == ["doc_id", "text", *COLLIDING_COLUMNS, "source"]
        id_counts_by_stage.append(
            Counter(row.doc_id for row in output_rows if row.doc_id not in range(100))
        )
    assert id_counts_by_stage[0] == {101: 2, None: 1, 103: 1, 104: 1, 105: 1}
    assert id_counts_by_stage[1] == {101: 1, None: 1, 104: 1, 105: 1}
    assert id_counts_by_stage[2] == id_counts_by_stage[3] == {101: 1, None: 1, 105: 1}
    assert id_counts_by_stage[4].keys() == id_counts_by_stage[3].keys() and set(
        id_counts_by_stage[4].values()
    ) <= {1, 2}
    assert {row.text for row in output_rows if row.doc_id == 105} == {
        f"{clean_texts[4]} password=<secret>"
    }
