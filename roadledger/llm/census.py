"""Detect duplicate word n-grams across a corpus while shuffling only a few bytes per n-gram.

Texts are hash-partitioned into blocks of a few megabytes. Each block sends its distinct n-gram hashes, packed and
without positions, as *requests* to the buckets that own them. Each bucket returns a *response* with one flag per hash,
in request order. A bucket receives each hash at most once per block, regardless of how often the n-gram occurs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from roadledger.functions import ColumnOrName
from roadledger.llm.arrays import lengths_to_offsets, mark_run_starts

COUNT_REQUEST_SCHEMA = "bucket int, block int, keys binary"
_REQUEST_COLUMNS = ["bucket", "block", "keys"]
_BLOCK_BYTES = 3 << 20
_BLOCKS_PER_BUCKET = 4


@dataclass(frozen=True)
class Census:
    """Detects duplicate hashes across ``n_blocks`` blocks in a single request/response round.

    With ``exact``, full 64-bit hashes are compared. Otherwise only 32 bits of each hash are shuffled, giving a false
    positive rate of about 1 in 2,000 n-grams. There are no false negatives.
    """

    n_blocks: int
    exact: bool = False

    @classmethod
    def for_corpus(cls, spark: SparkSession, text_bytes: int | None) -> "Census":
        return cls(
            max(
                3 * spark.sparkContext.defaultParallelism,
                math.ceil((text_bytes or 0) / _BLOCK_BYTES),
            )
        )

    def block(self, *cols: ColumnOrName) -> Column:
        """Assign each row a block id by hashing the given columns."""
        return pmod(xxhash64(*cols), lit(self.n_blocks)).cast("int").alias("block")

    def ask(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build one block's requests as rows of :data:`COUNT_REQUEST_SCHEMA`. Runs on executors."""
        prefixes = np.sort(self._codes(hashes))
        prefixes = prefixes[mark_run_starts(prefixes)]
        buckets, counts = np.unique(prefixes >> self._key_bits, return_counts=True)
        block_ids = np.full(len(buckets), block_id, np.int32)
        return pa.table(
            [
                buckets.astype(np.int32),
                block_ids,
                _pack_segments(prefixes.astype(self._key_type), counts),
            ],
            _REQUEST_COLUMNS,
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the request rows with ``keys`` replaced by one flag per hash, true if another block also sent it."""

        def flag_shared_keys(requests: pa.Table) -> pa.Table:
            keys, counts = _unpack_segments(requests["keys"], self._key_type)
            _, inverse, block_counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            return requests.set_column(
                _REQUEST_COLUMNS.index("keys"),
                "keys",
                _pack_segments((block_counts > 1)[inverse], counts),
            )

        return requests_df.groupBy("bucket").applyInArrow(
            flag_shared_keys, requests_df.schema
        )

    def repeated(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return a mask of the block's requested hashes that repeat within or across blocks. Runs on executors."""
        _, inverse, local_counts = np.unique(
            self._codes(hashes), return_inverse=True, return_counts=True
        )
        in_other_block, _ = _unpack_segments(
            responses.sort_by("bucket")["keys"], np.bool_
        )
        return (in_other_block | (local_counts > 1))[inverse]

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the prefix of each hash that is used for comparison: the bucket id bits followed by the key bits."""
        return hashes >> (64 - self._bucket_bits - self._key_bits)

    @property
    def _bucket_bits(self) -> int:
        return max(self.n_blocks // _BLOCKS_PER_BUCKET, 1).bit_length()

    @property
    def _key_bits(self) -> int:
        return 64 - self._bucket_bits if self.exact else 32

    @property
    def _key_type(self) -> type:
        return np.uint64 if self.exact else np.uint32


def _pack_segments(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialise consecutive segments of an array into one binary value per segment."""
    offsets = (lengths_to_offsets(counts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())],
    )


def _unpack_segments(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    segments = packed.to_numpy()
    values = np.frombuffer(b"".join(segments), dtype)
    return values, np.fromiter(map(len, segments), np.int64) // values.itemsize
