"""Tests for the toxicity and quality classifiers. All texts, including the insults, are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm.additive_model import AdditiveModel
from roadledger.llm.classifiers import sample_training_examples
from roadledger.llm.quality import QualityModel, compute_text_features
from roadledger.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents_df,
    generate_text,
)
from tests.support import row_multiset, table

INSULTS = ["numbskull", "Dunderhead!", "BLOCKHEADS", "schafsköpfig"]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def insulting(text, draw):
    words = text.split()
    words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
    return " ".join(words)


def spoiled(text, draw):
    return draw.choice([text.upper(), text.replace(" ", " ## "), f"{text[:12]} " * 30])


def make_labelled_documents(spark, transform, transformed_label):
    """Build 600 documents, a quarter of them transformed, plus edge cases.

    Return the documents, a labels DataFrame in which the held-out labels are flipped, and the true labels.
    """
    rng = random.Random(6)
    true_labels = {
        doc_id: transformed_label if doc_id % 4 == 0 else 1 - transformed_label
        for doc_id in range(600)
    }
    texts = {
        doc_id: generate_text(rng.randint(20, 200), doc_id) for doc_id in true_labels
    }
    rows = [
        (doc_id, transform(text, rng) if doc_id % 4 == 0 else text)
        for doc_id, text in texts.items()
    ]
    label_rows = [
        (doc_id, 1 - label if held_out(doc_id) else label)
        for doc_id, label in true_labels.items()
    ]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 600), (None, "one"), rows[1]]
    labels_df = table(
        spark,
        "doc_id bigint, mark int",
        [*label_rows, label_rows[2], (None, 1), (601, None), (602, 0)],
    )
    return make_documents_df(spark, rows + edge_case_rows), labels_df, true_labels


@pytest.mark.parametrize(
    ("kind", "change", "label"),
    [(ToxicityModel, insulting, 1), (QualityModel, spoiled, 0)],
)
def test_classifies_held_out_documents_and_scores_edge_cases(
    spark, kind, change, label
):
    docs_df, labels_df, true_labels = make_labelled_documents(spark, change, label)
    scores = dict(
        docs_df.select(
            "doc_id", kind.train(docs_df, labels_df, "mark").score()
        ).collect()
    )
    assert all(
        round(scores[doc_id]) == true_labels[doc_id]
        for doc_id in filter(held_out, true_labels)
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[600] == scores[602] and scores[604] == scores[None]
    retrained_model = kind.train(
        docs_df.repartition(5), labels_df.repartition(2), "mark"
    )
    assert dict(
        docs_df.coalesce(1).select("doc_id", retrained_model.score()).collect()
    ) == pytest.approx(scores)


def test_detects_insult_at_end_of_long_text(spark):
    docs_df, labels_df, _ = make_labelled_documents(spark, insulting, 1)
    long_text = f"{generate_text(150, 'long')} " * 2000
    long_docs_df = make_documents_df(
        spark, [(0, long_text), (1, f"{long_text} numbskulls")]
    )
    scores = dict(
        long_docs_df.select(
            "doc_id", ToxicityModel.train(docs_df, labels_df, "mark").score()
        ).collect()
    )
    assert scores[0] < 0.5 < scores[1]


def test_learns_stem_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(9)
    n_stems = {doc_id: [4, 1, 0, 0][doc_id % 4] for doc_id in range(1200)}
    docs_df = make_documents_df(
        spark,
        [
            (
                doc_id,
                " ".join(
                    [
                        generate_text(40, doc_id),
                        *(f"quux{suffix}" for suffix in rng.sample(VOCABULARY, n)),
                    ]
                ),
            )
            for doc_id, n in n_stems.items()
        ],
    )
    labels_df = table(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(n > 1)) for doc_id, n in n_stems.items()],
    )
    scores = dict(
        docs_df.select(
            "doc_id", ToxicityModel.train(docs_df, labels_df).score()
        ).collect()
    )
    assert all(
        (scores[doc_id] >= 0.5) == (n_stems[doc_id] > 1)
        for doc_id in filter(held_out, n_stems)
    )


@pytest.mark.parametrize(
    ("kind", "unlabelled"), [(ToxicityModel, False), (QualityModel, True)]
)
def test_empty_or_single_class_labels_give_constant_prediction(spark, kind, unlabelled):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(9, doc_id)) for doc_id in range(20)]
    )
    for labels, expected in (([], unlabelled), ([0] * 20, False), ([1] * 20, True)):
        model = kind.train(
            docs_df,
            table(spark, "doc_id bigint, mark int", list(enumerate(labels))),
            "mark",
        )
        assert row_multiset(docs_df.select(model.score() >= 0.5)) == {(expected,): 20}


def test_training_sample_is_bounded_and_excludes_held_out_documents(spark):
    docs_df, labels_df, _ = make_labelled_documents(spark, insulting, 1)
    sampled_ids = {
        row.doc_id
        for row in sample_training_examples(
            docs_df, labels_df, "mark", max_rows=50
        ).collect()
    }
    assert len(sampled_ids) == 50 and not any(map(held_out, sampled_ids))


def test_text_features_do_not_cross_document_boundaries():
    features = compute_text_features(pa.array(["a", "a a a a\nB!\nB!", ""]))
    nonzero_features = {
        name: values[1] for name, values in features.items() if values[1]
    }
    assert nonzero_features == pytest.approx(
        {
            **{
                "n_words": 6,
                "word_length": 8 / 6,
                "short_words": 1,
                "stuttered_words": 4 / 6,
            },
            **{
                "repeated_words": 4 / 6,
                "repeated_trigrams": 1 / 4,
                "repeated_lines": 1 / 3,
            },
            **{
                "capitals": 2 / 13,
                "exclamations": 2 / 13,
                "line_breaks": 2 / 13,
                "plain_words": 4 / 6,
            },
        }
    )
    assert not any(values[2] for values in features.values())


def test_pairwise_interaction_learns_xor_but_main_effects_cannot():
    features = np.random.default_rng(7).uniform(-1, 1, (4000, 4))
    targets = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def compute_accuracy(model):
        return np.mean(model.chances(features[3000:]).round() == targets[3000:])

    interaction_model = AdditiveModel.fit(
        features[:3000], targets[:3000], n_cycles=40, n_pairs=1
    )
    assert (
        interaction_model.terms[-1].features == (1, 3)
        and compute_accuracy(interaction_model) > 0.9
    )
    assert (
        compute_accuracy(
            AdditiveModel.fit(features[:3000], targets[:3000], n_cycles=40, n_pairs=0)
        )
        < 0.6
    )
