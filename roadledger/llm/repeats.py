"""Passage-level deduplication of a corpus, using word windows that double in length at each level.

A window can only repeat if all shorter windows inside it do. Short windows are therefore counted first, and only the
spans in which they all repeat remain candidates for windows of twice the length. Most of the corpus is pruned at the
first level, and a block without candidates sends no further count requests.

The texts are shuffled into blocks once, and every level reuses that shuffle.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from roadledger.llm.arrays import (
    to_list_array,
    hash_windows,
    hash_words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_words,
    mark_run_starts,
)
from roadledger.llm.census import COUNT_REQUEST_SCHEMA, Census

# Shorter windows repeat by chance so often that counting them would prune very little.
_MIN_LEVEL_LENGTH = 6
# A block's candidates are serialized into its first request row and passed back in the response.
_REQUEST_SCHEMA = f"{COUNT_REQUEST_SCHEMA}, candidates binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept_text string"
)


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization, using 64-bit window hashes. All occurrences
    are removed, within and across documents, and duplicates are detected on the original input.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` ranges of word positions
    (zero-based, end exclusive) and ``kept_text``, the remaining words joined by single spaces. Other columns are
    ignored. A null text has no words, and a text shorter than the window keeps all its words. Each row is a separate
    document regardless of its id, so duplicate rows count as repeats of each other. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    census = Census.for_corpus(
        documents.sparkSession, documents.agg(F.sum(octet_length("text"))).first()[0]
    )
    levels = [
        _WindowLevel(length, window, replace(census, exact=length == window))
        for length in _get_window_lengths(window)
    ]

    blocks = documents.select(
        census.block("doc_id", "text"), col("doc_id").cast("bigint"), "text"
    ).groupBy("block")
    requests = blocks.applyInArrow(
        lambda block: _request_initial_counts(levels[0], block), _REQUEST_SCHEMA
    )
    for shorter, longer in pairwise(levels):
        cogrouped = blocks.cogroup(shorter.census.answer(requests).groupBy("block"))
        requests = cogrouped.applyInArrow(
            partial(_request_next_counts, shorter, longer), _REQUEST_SCHEMA
        )
    cogrouped = blocks.cogroup(levels[-1].census.answer(requests).groupBy("block"))
    return cogrouped.applyInArrow(
        partial(_remove_repeated_spans, levels[-1]), _RESULT_SCHEMA
    )


def _get_window_lengths(window: int) -> list[int]:
    """Return window lengths that double up to ``window``. The halves of an odd length overlap by one word."""
    half = (window + 1) // 2
    return (
        [*_get_window_lengths(half), window] if half >= _MIN_LEVEL_LENGTH else [window]
    )


@dataclass(frozen=True)
class _WindowLevel:
    """One counting pass over the windows of a single length.

    Candidates are spans of a block's texts, stored as a 3 x N array of text index, start position and word count.
    """

    length: int
    final_length: int
    census: Census

    def ask(self, block: pa.Table, candidates: np.ndarray) -> pa.Table:
        requests = self.census.ask(
            block["block"][0].as_py(), self._hashes(block, candidates)
        )
        payloads = [candidates.tobytes(), *[None] * len(requests)][: len(requests)]
        return requests.append_column("candidates", pa.array(payloads, pa.binary()))

    def survivors(self, block: pa.Table, answers: pa.Table) -> np.ndarray:
        """Return the spans of at least ``final_length`` words in which every window repeats."""
        candidates = np.frombuffer(
            b"".join(answers["candidates"].drop_null().to_pylist()), np.int64
        ).reshape(3, -1)
        text_idx, span_starts, n_words = candidates
        n_windows = n_words - self.length + 1
        is_repeated = self.census.repeated(self._hashes(block, candidates), answers)
        candidate_idx, run_starts, n_repeated = _find_runs(is_repeated, n_windows)
        runs = np.stack(
            [
                text_idx[candidate_idx],
                span_starts[candidate_idx] + run_starts,
                n_repeated + self.length - 1,
            ]
        )
        return runs[:, runs[2] >= self.final_length]

    def _hashes(self, block: pa.Table, candidates: np.ndarray) -> np.ndarray:
        text_idx, span_starts, n_words = candidates
        unique_text_idx, inverse_idx = np.unique(text_idx, return_inverse=True)
        words, word_counts = split_words(
            block["text"].take(unique_text_idx).combine_chunks()
        )
        window_hashes = hash_windows(hash_words(words), self.length)
        return window_hashes[
            concat_ranges(
                lengths_to_offsets(word_counts)[inverse_idx] + span_starts,
                n_words - self.length + 1,
            )
        ]


def _request_initial_counts(level: _WindowLevel, block: pa.Table) -> pa.Table:
    block = _sort_block(block)
    _, word_counts = split_words(block["text"].combine_chunks())
    eligible_idx = np.flatnonzero(word_counts >= level.final_length)
    return level.ask(
        block,
        np.stack(
            [eligible_idx, np.zeros_like(eligible_idx), word_counts[eligible_idx]]
        ),
    )


def _request_next_counts(
    shorter: _WindowLevel, longer: _WindowLevel, block: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _sort_block(block)
    return longer.ask(block, shorter.survivors(block, answers))


def _remove_repeated_spans(
    level: _WindowLevel, block: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _sort_block(block)
    text_idx, span_starts, n_words = level.survivors(block, answers)
    words, word_counts = split_words(block["text"].combine_chunks())
    is_removed = np.zeros(len(words), bool)
    is_removed[
        concat_ranges(lengths_to_offsets(word_counts)[text_idx] + span_starts, n_words)
    ] = True

    text_idx, run_starts, run_lengths = _find_runs(is_removed, word_counts)
    n_removed = np.bincount(text_idx, run_lengths, len(block)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [run_starts, run_starts + run_lengths], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": word_counts,
            "n_removed": n_removed,
            "removed": to_list_array(
                spans, np.bincount(text_idx, minlength=len(block))
            ),
            "kept_text": pc.binary_join(
                to_list_array(words.filter(~is_removed), word_counts - n_removed), " "
            ),
        }
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically. Candidates refer to texts by row index, but shuffle read order can vary."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_runs(
    mask: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of true values within consecutive segments. Return each run's segment, start offset and length."""
    positions = np.flatnonzero(mask)
    segment_ids = lengths_to_segment_ids(lengths)[positions]
    run_starts = np.flatnonzero(
        mark_run_starts(segment_ids)
        | mark_run_starts(positions - np.arange(len(positions)))
    )
    return (
        segment_ids[run_starts],
        positions[run_starts] - lengths_to_offsets(lengths)[segment_ids[run_starts]],
        np.diff(run_starts, append=len(positions)),
    )
