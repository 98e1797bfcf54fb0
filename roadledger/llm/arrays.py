"""Vectorised tokenisation and n-gram hashing of text batches, using flat arrays inside executor tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def split_batches(
    batches: Iterable[Batch], size_fn: Callable[[Batch], pa.Array], target_size: int
) -> Iterator[Batch]:
    """Split batches at row boundaries into chunks of about ``target_size``, using per-row sizes from ``size_fn``."""
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(np.asarray(size_fn(batch)) + 1)[:-1] // target_size
        )
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    counts = token_lists.value_lengths().to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, counts.astype(np.int64)
    return words.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[lengths_to_offsets(counts)]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return vocab_hashes[encoded.indices.to_numpy()]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` words by recursively combining the hashes of its two halves."""
    if window_size == 1:
        return hashes
    half_hashes = hash_windows(hashes, (window_size + 1) // 2)
    shift = window_size // 2
    return mix_hash(half_hashes[:-shift] * GOLDEN_RATIO_64 + half_hashes[shift:])


def mark_distinct_per_segment(
    segment_ids: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return a boolean mask that selects one occurrence of each 64-bit hash per segment."""
    mask = np.zeros(len(hashes), bool)
    keys = hashes + mix_hash(segment_ids.astype(np.uint64))
    order = np.argsort(keys)
    mask[order] = mark_run_starts(keys[order])
    return mask


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects the first element of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
