"""Shared helpers for the two text classifiers: the holdout split, training set sampling and scoring on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, equal_null, lit

from roadledger.llm.arrays import split_batches
from roadledger.llm.expressions import text_or_empty
from roadledger.llm.tables import bounded_sample, materialize

_NUM_FOLDS = 5
# Process texts in batches of this many bytes to keep each task's intermediate arrays small.
_BATCH_BYTES = 256 << 10
_BYTES_PER_ROW = 256


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out for evaluation. Null ids are never held out."""
    return equal_null(crc32(col("doc_id").cast("string")) % _NUM_FOLDS, lit(0))


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled ids outside the holdout set.

    Labels other than 0 or 1 are ignored. Ids are sampled by hash, so reruns train on the same documents.
    """
    training_labels = labels.filter(~is_held_out() & col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).alias("label")
    )
    sampled_labels = materialize(bounded_sample(training_labels, ["doc_id"], max_rows))
    return documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply a vectorized function to each row's full ``text``. The function never receives nulls or empty batches."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sub_batches = split_batches(
            batches,
            lambda texts: pc.add(pc.binary_length(texts), _BYTES_PER_ROW),
            _BATCH_BYTES,
        )
        return map(func, sub_batches)

    return arrow_udf(apply, return_type)(text_or_empty())


def collect_feature_matrix(
    examples: DataFrame, featurize: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute feature vectors on the executors, then collect the feature matrix and labels in a deterministic order.

    Examples are deduplicated on id and label, so the matrix size is bounded by the number of sampled ids.
    """
    serialized_features = apply_text_udf(
        lambda texts: pa.array([row.tobytes() for row in featurize(texts)]), "binary"
    )
    grouped = examples.select(
        "doc_id", "label", serialized_features.alias("row")
    ).groupBy("doc_id", "label")
    table = (
        grouped.agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    dummy_features = featurize(pa.array([""]))
    matrix = np.frombuffer(
        b"".join(table["row"].to_pylist()), dummy_features.dtype
    ).reshape(len(table), dummy_features.shape[1])
    return matrix, table["label"].to_numpy().astype(np.float64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
