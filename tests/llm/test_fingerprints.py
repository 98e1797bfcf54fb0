import math
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, xxhash64

from roadledger.llm.fingerprints import (
    build_lexicon,
    fingerprint,
    fingerprint_similarity,
)
from roadledger.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import table


@pytest.fixture(scope="module")
def lexicon(spark, sample_dir):
    return build_lexicon(read_table(spark, sample_dir, "documents"))


def test_signatures_match_iff_subset_terms_match(any_spark):
    texts = [generate_text(60, seed) for seed in range(80)]
    texts += [
        f"{text.upper()}, {generate_text(2, seed)} once{seed}"
        for seed, text in enumerate(texts, 100)
    ]
    docs_df = make_documents_df(any_spark, enumerate(texts))
    lexicon = build_lexicon(docs_df, min_idf=math.log(9), max_idf=math.log(30))

    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_frequencies = Counter(term for doc_terms in term_sets for term in doc_terms)
    terms_in_idf_range = [
        (term,)
        for term, count in doc_frequencies.items()
        if 9 <= len(texts) / count <= 30
    ]
    lexicon_words_df = table(any_spark, "word string", terms_in_idf_range).join(
        lexicon, xxhash64("word") == col("term")
    )
    subset_by_term = {row.word: str(row.subset) for row in lexicon_words_df.collect()}
    assert len(subset_by_term) == len(terms_in_idf_range) == lexicon.count()

    signature_term_pairs = set()
    for doc_id, doc_fingerprint in fingerprint(docs_df, lexicon).collect():
        terms_by_subset = defaultdict(set)
        for term in term_sets[doc_id] & subset_by_term.keys():
            terms_by_subset[subset_by_term[term]].add(term)
        full_signature, *signatures = doc_fingerprint.split()
        assert {signature.split(":")[0] for signature in signatures} == set(
            terms_by_subset
        )
        signature_term_pairs.add(
            (
                full_signature,
                ("whole", frozenset(term_sets[doc_id] & subset_by_term.keys())),
            )
        )
        signature_term_pairs.update(
            (signature, frozenset(terms_by_subset[signature.split(":")[0]]))
            for signature in signatures
        )
    assert (
        len(signature_term_pairs)
        == len(dict(signature_term_pairs))
        == len(set(dict(signature_term_pairs).values()))
    )


def test_similarity_decreases_with_edit_size(spark, sample_dir, lexicon):
    texts = [
        row["text"]
        for row in read_stored_rows(sample_dir, "documents")
        if row["n_chars"] > 1000
    ][:150]
    original_df = fingerprint(
        make_documents_df(spark, enumerate(texts)), lexicon
    ).withColumnRenamed("fingerprint", "original")

    def similarity_after_edit(fraction):
        edited_texts = [
            text[: int(len(text) * (1 - fraction))] + other[: int(len(text) * fraction)]
            for text, other in zip(texts, texts[::-1], strict=True)
        ]
        joined_df = fingerprint(
            make_documents_df(spark, enumerate(edited_texts)), lexicon
        ).join(original_df, "doc_id")
        return mean(
            row[0]
            for row in joined_df.select(
                fingerprint_similarity("fingerprint", "original")
            ).collect()
        )

    assert similarity_after_edit(0) == 1
    assert (
        1
        > similarity_after_edit(0.03)
        > 0.6
        > similarity_after_edit(0.33)
        > 0.15
        > 0.02
        > similarity_after_edit(1)
    )


def test_fingerprints_all_edge_case_rows(spark, lexicon):
    long_text = generate_text(200_000, 0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (20, long_text),
        (20, long_text),
        (21, f"{long_text} ending"),
    ]
    actual = fingerprint(
        make_documents_df(spark, rows), lexicon, keys=["doc_id", "code"]
    ).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in actual}
    assert len(actual) == len(fingerprints) == len(rows) - 1
    assert (
        fingerprints[0]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        == fingerprints[5]
        == fingerprints[None]
        != fingerprints[6]
    )


def test_empty_input_produces_no_fingerprints(spark):
    empty_df = make_documents_df(spark, [])
    assert fingerprint(empty_df, build_lexicon(empty_df)).collect() == []
