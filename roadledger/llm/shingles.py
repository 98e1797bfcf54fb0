"""Word shingle sets for the distinct texts of a corpus, pruned to what a similarity join needs."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from roadledger.llm.arrays import (
    to_list_array,
    mark_distinct_per_segment,
    hash_windows,
    hash_words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_words,
)
from roadledger.llm.census import COUNT_REQUEST_SCHEMA, Census
from roadledger.llm.expressions import text_or_empty
from roadledger.llm.tables import materialize
from roadledger.session import get_shuffle_partitions

# Texts with at least this many copies are deduplicated before the shuffle.
_HOT_TEXT_MIN_COPIES = 100
SKETCH_WORDS = tuple(f"w{n}" for n in range(16))
_SKETCH_BITS = 64 * len(SKETCH_WORDS)
_SHINGLE_SETS_SCHEMA = (
    "digest binary, size bigint, n_shared bigint, shared array<bigint>, "
    f"sketch struct<{', '.join(f'{word}: bigint' for word in SKETCH_WORDS)}>"
)


def text_digest() -> Column:
    """Return the exact-deduplication key: the first 128 bits of the SHA-256 of ``text``."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus, as two materialized tables.

    ``members`` has the ``doc_id`` and ``digest`` of every document. ``sets`` has one row per distinct text: its
    ``digest``, a unique ``node`` id, the ``size`` of its shingle set, and in ``shared`` the hashes of the ``n_shared``
    shingles that may also occur in other texts. These are omitted if there are too few to reach the similarity
    threshold. Each one flips a bit in the text's ``sketch`` (Sandes, Teodoro and Melo, Information Systems 2020).
    """

    members: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, n_words: int, min_percent: int) -> "ShingleSets":
        spark = documents.sparkSession
        metadata_cols = xxhash64(text_or_empty()).alias("text_hash"), octet_length(
            "text"
        ).alias("n_bytes")
        members = materialize(
            documents.select("doc_id", text_digest().alias("digest"), *metadata_cols)
        )
        census = Census.for_corpus(spark, members.agg(F.sum("n_bytes")).first()[0])

        texts = _preaggregate_hot_texts(
            documents.select(text_or_empty().alias("text")), members
        )
        distinct_texts = (
            texts.select(census.block("text"), "text").repartition("block").distinct()
        )
        requests = distinct_texts.groupBy("block").applyInArrow(
            lambda block: _request_shingle_counts(census, n_words, block),
            COUNT_REQUEST_SCHEMA,
        )
        blocks = distinct_texts.withColumn("digest", text_digest()).groupBy("block")
        cogrouped = blocks.cogroup(census.answer(requests).groupBy("block"))
        sets = cogrouped.applyInArrow(
            partial(_keep_shared_shingles, census, n_words, min_percent),
            _SHINGLE_SETS_SCHEMA,
        )
        return cls(
            members.select("doc_id", "digest"),
            materialize(sets.withColumn("node", monotonically_increasing_id())),
        )


def _preaggregate_hot_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate the most frequent texts map-side to avoid skew. No other text can fill a shuffle partition."""
    hot_text_counts = (
        members.groupBy("text_hash")
        .count()
        .filter(col("count") >= _HOT_TEXT_MIN_COPIES)
        .orderBy(desc("count"))
    )
    hot_hashes = [
        row.text_hash
        for row in hot_text_counts.take(4 * get_shuffle_partitions(texts.sparkSession))
    ]
    if not hot_hashes:
        return texts
    is_hot = xxhash64("text").isin(hot_hashes)
    return texts.filter(~is_hot).union(texts.filter(is_hot).distinct())


def _shingles(block: pa.Table, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text in a block, as parallel arrays of text index and 64-bit hash."""
    words, word_counts = split_words(pc.ascii_lower(block["text"].combine_chunks()))
    # Zero-pad texts shorter than ``n_words``, giving a single shingle that cannot occur in a longer text.
    padded_lengths = np.maximum(word_counts, n_words)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = hash_words(words)
    n_shingles = np.where(word_counts > 0, padded_lengths - n_words + 1, 0)
    text_idx = lengths_to_segment_ids(n_shingles)
    hashes = hash_windows(padded_hashes, n_words)[concat_ranges(starts, n_shingles)]
    is_distinct = mark_distinct_per_segment(text_idx, hashes)
    return text_idx[is_distinct], hashes[is_distinct]


def _request_shingle_counts(census: Census, n_words: int, block: pa.Table) -> pa.Table:
    return census.ask(block["block"][0].as_py(), _shingles(block, n_words)[1])


def _keep_shared_shingles(
    census: Census, n_words: int, min_percent: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    text_idx, hashes = _shingles(block, n_words)
    is_shared = census.repeated(hashes, answers)
    size, n_shared = (
        np.bincount(indices, minlength=len(block))
        for indices in (text_idx, text_idx[is_shared])
    )
    is_candidate = 100 * n_shared >= min_percent * size
    keep_mask = is_shared & is_candidate[text_idx]
    text_idx, hashes, n_shared = (
        text_idx[keep_mask],
        hashes[keep_mask],
        n_shared * is_candidate,
    )

    sketches = np.zeros((len(SKETCH_WORDS), len(block)), np.uint64)
    word_idx, bit_idx = np.divmod(hashes % _SKETCH_BITS, 64)
    np.bitwise_xor.at(sketches, (word_idx, text_idx), 1 << bit_idx)
    return pa.table(
        {
            "digest": block["digest"],
            "size": size,
            "n_shared": n_shared,
            "shared": to_list_array(hashes.view(np.int64), n_shared),
            "sketch": pa.StructArray.from_arrays(
                list(sketches.view(np.int64)), SKETCH_WORDS
            ),
        }
    )
