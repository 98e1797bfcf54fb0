import random

import pytest

from roadledger.llm.repeats import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import row_multiset


def make_corpus(window):
    """Build texts with passages around the window size repeated within and across documents, plus near misses."""
    rng = random.Random(window)
    passages = [
        generate_text(max(window + delta, 1), seed)
        for seed, delta in enumerate([-1, -1, 0, 0, 1, 9, window])
    ]
    texts = [
        rng.choice([" ", "\n\t"]).join(
            (
                rng.choice(passages)
                if rng.random() < 0.3
                else generate_text(rng.randint(0, 50), rng.random())
            )
            for _ in range(4)
        )
        for _ in range(120)
    ]
    passage = generate_text(window, "own")
    two_token_text = " ".join(rng.choices("ab", k=3000))
    return [
        *texts,
        f"{passage} x {passage}",
        "a " * window,
        "c " * (window + 1),
        two_token_text,
        passage.upper(),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("window", [1, 4, 12, 35, 50])
def test_removed_words_match_brute_force(spark, window):
    texts = make_corpus(window)
    actual = sorted(
        remove_repeated_passages(
            make_documents_df(spark, enumerate(texts)), window
        ).collect()
    )
    for row, (removed, kept) in zip(
        actual, brute_force.remove_repeated_spans(texts, window), strict=True
    ):
        assert [
            pos for start, end in row.removed for pos in range(start, end)
        ] == sorted(removed)
        assert (row.n_words, row.n_removed, row.kept_text) == (
            len(removed) + len(kept),
            len(removed),
            " ".join(kept),
        )


def test_handles_duplicate_ids_null_ids_and_long_texts(spark):
    suffix = generate_text(40, 1)
    duplicate_text = generate_text(40, 2)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, suffix),
        (None, "short"),
        (2, f"{generate_text(300_000, 3)} {suffix}"),
    ]
    actual = row_multiset(
        remove_repeated_passages(make_documents_df(spark, rows)),
        "doc_id",
        "n_words",
        "n_removed",
    )
    assert actual == {
        (1, 40, 40): 2,
        (None, 40, 40): 1,
        (None, 1, 0): 1,
        (2, 300_040, 40): 1,
    }
