import random

import pytest

from roadledger.llm.jaccard import JaccardJoin
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents_df,
    apply_random_edits,
    extra_columns_unchanged,
    generate_text,
)
from tests.support import row_multiset


def make_corpus():
    """Build clusters that straddle the similarity threshold and the size bands, plus a chain of overlapping texts."""
    rng, texts = random.Random(4), []
    for cluster_id, length in enumerate([3, 6, 8, 12, 20, 35, 36, 66, 70, 130, 260]):
        base_text = generate_text(length, cluster_id)
        texts += [
            apply_random_edits(
                base_text, rng.randint(0, 1 + length // 20), rng.random()
            )
            for _ in range(20)
        ]
        texts += [
            " ".join(base_text.split()[: length * percent // 100])
            for percent in range(66, 100, 3)
        ]
    words = generate_text(400, "chain").split()
    texts += [" ".join(words[start : start + 60]) for start in range(0, 340, 7)]
    texts += [texts[100].upper(), texts[100].replace(" ", "\n"), *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(("n_words", "percent"), [(5, 75), (1, 30), (2, 90)])
def test_links_and_groups_match_brute_force(spark, n_words, percent):
    rows = make_corpus()
    join = JaccardJoin(make_documents_df(spark, rows), n_words, percent)
    groups = sorted(join.groups().collect())
    assert [row[:3] for row in groups] == brute_force.find_near_duplicate_groups(
        rows, n_words, percent
    )

    text_ids = {text: doc_id for doc_id, text in rows[::-1] if brute_force.words(text)}
    assert [row.text_id for row in groups] == [
        text_ids.get(text, doc_id) for doc_id, text in rows
    ]
    expected = brute_force.find_jaccard_pairs(
        zip(text_ids.values(), text_ids), n_words, percent
    )
    assert row_multiset(join.links(), "doc_a", "doc_b") == dict.fromkeys(expected, 1)


def test_large_duplicate_groups_exclude_dissimilar_documents(tight_spark):
    base_text = generate_text(80, "crowd")
    texts = [
        *[generate_text(30, "copied")] * 300,
        *(apply_random_edits(base_text, seed % 5, seed) for seed in range(600)),
    ]
    # Texts generated from a template are not similar to each other, but may be similar to the template itself.
    texts += [
        f"{generate_text(84, seed % 2)} {generate_text(15 + seed % 15, seed)}"
        for seed in range(2, 200)
    ] + [generate_text(84, 0)]
    rows = list(enumerate(texts))
    groups = JaccardJoin(make_documents_df(tight_spark, rows)).groups().collect()
    assert sorted(row[:3] for row in groups) == brute_force.find_near_duplicate_groups(
        rows
    )


def test_keeps_one_row_per_group(spark):
    at_threshold = VOCABULARY[:8]
    long_text = generate_text(60_000, "long")
    expected = [
        (1, " ".join(at_threshold[:7])),
        (3, long_text),
        (None, "unnamed"),
        (5, None),
        (5, None),
        (6, ""),
        (3, "x"),
    ]
    duplicates = [
        (2, " ".join(at_threshold)),
        (4, f"{long_text} more"),
        expected[0],
        (None, expected[0][1]),
        expected[2],
        (7, "X"),
    ]
    deduplicated = (
        JaccardJoin(make_documents_df(spark, duplicates + expected))
        .keep_one_per_group()
        .collect()
    )
    assert extra_columns_unchanged(deduplicated)
    assert sorted(repr(row[:2]) for row in deduplicated) == sorted(map(repr, expected))
