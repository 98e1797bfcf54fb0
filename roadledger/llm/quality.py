"""A text quality classifier: an additive model over character, word and line features."""

from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from roadledger.llm.additive_model import AdditiveModel
from roadledger.llm.arrays import (
    mark_distinct_per_segment,
    hash_windows,
    mix_hash,
    lengths_to_segment_ids,
    split_words,
    mark_run_starts,
)
from roadledger.llm.classifiers import (
    collect_feature_matrix,
    apply_text_udf,
    sample_training_examples,
)

# Each class's fraction of a text's bytes is a feature. All other bytes count as plain letters and spaces.
_BYTE_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "stops_and_commas": ".,;:",
    "exclamations": "!?",
    "brackets_and_quotes": "()[]{}<>\"'",
    "symbols": "#$%&*+-/=@\\^_`|~",
    "line_breaks": "\n",
}


@dataclass(frozen=True)
class QualityModel:
    """An :class:`AdditiveModel` over the features from :func:`compute_text_features`."""

    additive: AdditiveModel

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 50_000,
        n_cycles: int = 40,
        n_pairs: int = 6,
    ) -> "QualityModel":
        """Train on the full text of at most ``max_rows`` labelled documents outside the held-out fold.

        Features are computed on the executors, so the texts are not collected to the driver. Null labels are skipped.
        With no training examples, every text scores 0.5.
        """
        features, targets = collect_feature_matrix(
            sample_training_examples(documents, labels, label, max_rows),
            _build_feature_matrix,
        )
        return cls(AdditiveModel.fit(features, targets, n_cycles, n_pairs))

    def score(self) -> Column:
        """Return the probability that a row's full ``text`` is high quality.

        No other column is read, so ids may be null, duplicate rows get the same score, and an empty table needs no
        special handling. A null text is scored as an empty string, whose features are all zero.
        """
        return apply_text_udf(
            lambda texts: pa.array(self.additive.chances(_build_feature_matrix(texts))),
            "double",
        )


def compute_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute features for a batch of texts, keyed by name. They are language-agnostic and independent per text."""
    words, n_words = split_words(texts)
    word_text_idx = lengths_to_segment_ids(n_words)
    word_ids = _encode_strings(words)
    word_lengths = pc.utf8_length(words).to_numpy()
    is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
    lines = pc.split_pattern(texts, "\n")
    line_text_idx = lengths_to_segment_ids(lines.value_lengths().to_numpy())

    def mean_per_text(text_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)) / np.maximum(
            np.bincount(text_idx, minlength=len(texts)), 1
        )

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        ngram_hashes = hash_windows(word_ids, n)
        text_idx = word_text_idx[: len(ngram_hashes)]
        within_text = text_idx == word_text_idx[n - 1 :]
        return mean_per_text(
            text_idx[within_text],
            ~mark_distinct_per_segment(
                text_idx[within_text], ngram_hashes[within_text]
            ),
        )

    return {
        "n_words": n_words,
        "word_length": mean_per_text(word_text_idx, word_lengths),
        "short_words": mean_per_text(word_text_idx, word_lengths <= 3),
        "long_words": mean_per_text(word_text_idx, word_lengths >= 20),
        "plain_words": mean_per_text(word_text_idx, is_alpha),
        "lone_signs": mean_per_text(word_text_idx, ~is_alpha & (word_lengths == 1)),
        "stuttered_words": mean_per_text(
            word_text_idx, ~mark_run_starts(word_ids) & ~mark_run_starts(word_text_idx)
        ),
        "repeated_words": duplicate_ngram_ratio(1),
        "repeated_trigrams": duplicate_ngram_ratio(3),
        "repeated_lines": mean_per_text(
            line_text_idx,
            ~mark_distinct_per_segment(line_text_idx, _encode_strings(lines.flatten())),
        ),
        **_compute_byte_ratios(texts),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.stack(list(compute_text_features(texts).values()), axis=1).astype(
        np.float32
    )


def _encode_strings(strings: pa.Array) -> np.ndarray:
    """Dictionary-encode a batch of strings and hash the indices, giving one id per distinct string."""
    return mix_hash(
        strings.dictionary_encode().indices.to_numpy().astype(np.uint64)
        + np.uint64(1 << 32)
    )


def _compute_byte_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    histograms = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    return {
        name: histograms[:, list(chars.encode())].sum(axis=1) / n_bytes
        for name, chars in _BYTE_CLASSES.items()
    }
