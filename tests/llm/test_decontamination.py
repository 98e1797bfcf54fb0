import random

from pyspark.sql.functions import col, lit

from roadledger.llm.decontamination import drop_contaminated, find_contamination
from roadledger.llm.phrase_index import PhraseIndex, terms
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    extra_columns_unchanged,
    generate_text,
)
from tests.support import row_multiset, table

BENCHMARK_ITEMS = [
    *((n, generate_text(length, n)) for n, length in enumerate([2, 3, 9, 10, 11, 30])),
    *[
        (10, generate_text(30, 5)),
        (10, "One"),
        (None, "words at most"),
        (11, None),
        (12, "?!"),
        (13, "la " * 12),
        (14, "É x"),
    ],
]


def make_corpus():
    rng = random.Random(3)

    def sample_excerpt():
        words = rng.choice(BENCHMARK_ITEMS[:6])[1].split()
        start = rng.choice([0, 0, 1, 5])
        return rng.choice([" ", ", ", "\n_"]).join(
            words[start : start + rng.choice([9, 10, 14, 30])]
        )

    texts_with_excerpts = [
        f"{generate_text(20, n + 50)} {sample_excerpt().title()}.{sample_excerpt()} {sample_excerpt()}"
        for n in range(80)
    ]
    texts = [
        *texts_with_excerpts,
        "la " * 25,
        "la " * 9,
        "é X",
        "É X",
        f"{generate_text(100_000, 99)} {BENCHMARK_ITEMS[3][1]}",
        *EDGE_CASE_TEXTS,
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (0, "clean"),
        (None, texts[1]),
        (None, None),
    ]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id bigint, text string", items)


def test_contamination_matches_brute_force(any_spark):
    rows = make_corpus()
    expected = brute_force.measure_contamination(
        [text for _, text in rows], BENCHMARK_ITEMS, 10
    )
    actual = find_contamination(
        make_documents_df(any_spark, rows), make_benchmark_df(any_spark)
    ).collect()
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        repr((doc_id, *stats))
        for (doc_id, _), stats in zip(rows, expected, strict=True)
    )


def test_drops_only_contaminated_rows(spark):
    rows = make_corpus()
    contamination = brute_force.measure_contamination(
        [text for _, text in rows], BENCHMARK_ITEMS, 10
    )
    clean_rows = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    ).collect()
    assert extra_columns_unchanged(clean_rows)
    assert sorted(repr(row[:2]) for row in clean_rows) == sorted(
        repr(row) for row, stats in zip(rows, contamination) if not stats[1]
    )


def test_empty_benchmark_matches_nothing(spark):
    contamination_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert list(map(tuple, contamination_df.collect())) == [(1, 2, 0, [])]


def test_persisted_index_finds_phrases_with_inserted_or_swapped_words(spark, tmp_path):
    text = "rare b c d . . x x x rare b x c d x x x x rare c b d x x x x rare b x x c d b c d"
    PhraseIndex.build(make_documents_df(spark, [(1, text)]), f"{tmp_path}/index")
    index = PhraseIndex.open(spark, f"{tmp_path}/index")
    phrase_df = spark.range(1).select(
        col("id").alias("phrase_id"), terms(lit("Rare b c d")).alias("terms")
    )
    assert row_multiset(index.search(phrase_df), "start", "end", "distance") == {
        (0, 4, 0): 1
    }
    assert set(
        row_multiset(index.search(phrase_df, slop=1), "start", "end", "distance")
    ) == {(0, 4, 0), (7, 12, 2), (16, 20, 2)}
