"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes (Wang and Manning, ACL 2012).

Spark counts the toxic and clean examples that contain each hashed n-gram and selects the most discriminative n-grams
as features. A feature's value is its log-count ratio times its count in the text's distinct words, capped at three.
A single insult therefore has the same weight in a long text as in a short one, and a stem that is harmless on its own
can still indicate toxicity when it occurs in several words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log, try_divide

from roadledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_batches,
    split_words,
    mark_run_starts,
)
from roadledger.llm.classifiers import (
    collect_feature_matrix,
    apply_text_udf,
    sigmoid,
    sample_training_examples,
)
from roadledger.llm.expressions import text_or_empty

_NGRAM_SIZES = range(3, 7)
_HASH_BITS = 22
# Cap counts so that text length alone does not drive the score. Capped counts fit in two bits.
_MAX_COUNT = 3
# Log odds predicted by an untrained model.
_DEFAULT_LOGIT = -2.0
_STEPS = 1500
_BATCH_ROWS = 256
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: the selected n-gram hashes, their log-count ratios, and the fitted weights and intercept."""

    features: np.ndarray
    log_ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 40_000,
        n_features: int = 1024,
        l2_penalty: float = 1.0,
    ) -> "ToxicityModel":
        """Train on the full text of at most ``max_rows`` labelled documents, excluding the held-out fold.

        The feature matrix uses two bits per example and feature, and the weights are regularised by ``l2_penalty``.
        Null labels are skipped. With no training examples, the model classifies every text as clean.
        """
        examples = sample_training_examples(documents, labels, label_col, max_rows)
        features, log_ratios = _select_features(examples, n_features)
        untrained = cls(features, log_ratios, np.zeros(len(features)), _DEFAULT_LOGIT)
        packed_counts, targets = collect_feature_matrix(
            examples, lambda texts: _pack_counts(untrained._counts(texts))
        )
        return cls(
            features,
            log_ratios,
            *_fit_logistic_regression(packed_counts, targets, log_ratios, l2_penalty),
        )

    def score(self) -> Column:
        """Return the probability that each row's full ``text`` is toxic.

        No other column is read, so null ids, duplicate rows and empty DataFrames need no special handling.
        Null or empty text is scored from the intercept alone.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            counts = self._counts(texts)
            text_idx, feature_idx = np.nonzero(counts)
            weighted_sums = np.bincount(
                text_idx,
                counts[text_idx, feature_idx]
                * (self.log_ratios * self.weights)[feature_idx],
                len(texts),
            )
            return pa.array(sigmoid(self.intercept + weighted_sums))

        return apply_text_udf(predict_proba, "double")

    def _counts(self, texts: pa.Array) -> np.ndarray:
        """Return the text-by-feature count matrix, capped at ``_MAX_COUNT``."""
        text_idx, hashes = _extract_ngrams(texts, wanted=self._is_feature)
        n_features = len(self.features)
        counts = np.bincount(
            text_idx * n_features + np.searchsorted(self.features, hashes),
            minlength=len(texts) * n_features,
        )
        return (
            np.minimum(counts, _MAX_COUNT)
            .astype(np.uint8)
            .reshape(len(texts), n_features)
        )

    @cached_property
    def _is_feature(self) -> np.ndarray:
        return np.bincount(self.features, minlength=1 << _HASH_BITS) > 0


def _extract_ngrams(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and n-gram hashes, one entry per occurrence in a text's distinct words.

    N-grams are taken from lower-cased, space-padded words, with non-alphanumeric characters treated as spaces. They
    are computed once per distinct word in the batch.
    """
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = pc.binary_join_element_wise("", pc.utf8_lower(encoded.dictionary), "", " ")
    vocab = pc.replace_substring_regex(vocab, r"[^\pL\pN ]+ ?| [^\pL\pN ]+", " ")
    code_points = np.frombuffer(
        "".join(vocab.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(vocab).to_numpy()
    word_idx = lengths_to_segment_ids(lengths)
    remaining_chars = lengths_to_offsets(lengths)[1:][word_idx] - np.arange(
        len(word_idx)
    )

    rolling_hash = np.zeros(len(code_points), np.uint64)
    hashes = []
    for ngram_size in range(1, max(_NGRAM_SIZES) + 1):
        rolling_hash = (
            rolling_hash + np.roll(code_points, 1 - ngram_size)
        ) * GOLDEN_RATIO_64
        if ngram_size in _NGRAM_SIZES:
            hashes.append((rolling_hash >> (64 - _HASH_BITS)).astype(np.int32))
    hashes = np.stack(hashes, axis=1)
    mask = remaining_chars[:, None] >= np.array(_NGRAM_SIZES)
    if wanted is not None:
        mask &= wanted[hashes]
    ngrams_per_word = np.bincount(word_idx, mask.sum(axis=1), len(lengths)).astype(
        np.int64
    )

    pairs = np.sort(
        lengths_to_segment_ids(word_counts) << 32 | encoded.indices.to_numpy()
    )
    text_idx, vocab_idx = np.divmod(pairs[mark_run_starts(pairs)], 1 << 32)
    return (
        np.repeat(text_idx, ngrams_per_word[vocab_idx]),
        hashes[mask][
            concat_ranges(
                lengths_to_offsets(ngrams_per_word)[vocab_idx],
                ngrams_per_word[vocab_idx],
            )
        ],
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic examples that contain each n-gram within one partition."""
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for batch in split_batches(
        batches, lambda record_batch: pc.binary_length(record_batch["text"]), 256 << 10
    ):
        text_idx, hashes = _extract_ngrams(batch["text"])
        pairs = np.sort(text_idx << _HASH_BITS | hashes)
        text_idx, hashes = np.divmod(pairs[mark_run_starts(pairs)], 1 << _HASH_BITS)
        np.add.at(counts, 2 * hashes + batch["label"].to_numpy()[text_idx], np.int32(1))
    clean, toxic = counts.reshape(-1, 2).T
    seen_hashes = np.flatnonzero(clean | toxic)
    yield pa.record_batch(
        [seen_hashes, clean[seen_hashes], toxic[seen_hashes]],
        ["feature", "clean", "toxic"],
    )


def _select_features(
    examples: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-gram hashes by chi-squared, sorted by hash, and their naive Bayes log-count ratios."""
    n_clean, n_toxic = examples.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    if not n_clean or not n_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    texts = examples.select(text_or_empty().alias("text"), col("label").cast("int"))
    grouped_counts = texts.mapInArrow(
        _count_ngrams, "feature bigint, clean int, toxic int"
    ).groupBy("feature")
    totals = grouped_counts.agg(
        *(F.sum(name).cast("double").alias(name) for name in ("clean", "toxic"))
    )

    clean = col("clean")
    toxic = col("toxic")
    n_total = n_clean + n_toxic
    chi_squared = try_divide(
        (toxic * n_clean - clean * n_toxic) ** 2,
        (clean + toxic) * (n_total - clean - toxic),
    )
    log_ratio = log((toxic / n_toxic + 2 / n_total) / (clean / n_clean + 2 / n_total))
    top_features = (
        totals.orderBy(desc(chi_squared), "feature")
        .limit(n_features)
        .select("feature", log_ratio)
    )
    feature_table = top_features.toArrow().sort_by("feature")
    return feature_table[0].to_numpy(), feature_table[1].to_numpy()


def _pack_counts(counts: np.ndarray) -> np.ndarray:
    return np.packbits(np.hstack([counts & 1, counts >> 1]), axis=1)


def _unpack_counts(packed_counts: np.ndarray, n_features: int) -> np.ndarray:
    low_bits, high_bits = np.hsplit(
        np.unpackbits(packed_counts, axis=1, count=2 * n_features), 2
    )
    return low_bits + 2 * high_bits


def _fit_logistic_regression(
    packed_counts: np.ndarray,
    targets: np.ndarray,
    log_ratios: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on the scaled features with mini-batch Adam, and return the weights and intercept."""
    # The intercept is the last parameter. It needs large updates, so it has a large feature scale and no L2 penalty.
    scale = np.append(log_ratios, 10.0).astype(np.float32)
    parameters = np.append(np.zeros(len(log_ratios)), _DEFAULT_LOGIT / scale[-1])
    weight_decay = np.append(
        np.full(len(log_ratios), l2_penalty / max(len(targets), 1)), 0.0
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    rng = np.random.default_rng(0)
    for step in range(1, _STEPS + 1 if len(targets) else 0):
        batch_idx = rng.integers(len(targets), size=_BATCH_ROWS)
        counts = np.ones((_BATCH_ROWS, len(scale)), np.float32)
        counts[:, :-1] = _unpack_counts(packed_counts[batch_idx], len(log_ratios))
        errors = (
            sigmoid(counts @ (scale * parameters).astype(np.float32))
            - targets[batch_idx]
        )
        gradient = (
            scale * (errors.astype(np.float32) @ counts) / _BATCH_ROWS
            + weight_decay * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return parameters[:-1], float(parameters[-1] * scale[-1])
