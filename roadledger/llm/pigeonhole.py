"""Partition-based candidate generation for an exact Jaccard join (Deng, Li, Wen and Feng, VLDB 2015).

Similar sets differ in at most H elements, where H depends on their sizes. Sets are grouped into size bands, and each
band hashes the elements into its own number of segments. Every set is indexed under its subset in each segment, and
under that subset's one-deletion neighbours (the subset with one element removed).

Each set then probes the index. Step 1 looks up a segment's subset and finds all sets identical in that segment; step 2
uses the one-deletion neighbours to find all that differ by one element. By the pigeonhole principle, a set not found
after H + 1 steps differs by more than H, however the steps are allocated to segments. Each set therefore picks the
steps with the shortest posting lists.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    inline,
    lit,
    struct,
    when,
)

from roadledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix_hash,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_batches,
)
from roadledger.llm.tables import materialize

_ENTRIES_SCHEMA = "node bigint, size int, band int, spare int, segment int, signature bigint, shortened boolean, indexed boolean"
_BATCH_ELEMENTS = 100_000


@dataclass(frozen=True)
class SegmentIndex:
    """An inverted index of sets, stored as two tables of ``list_id`` and ``node``.

    ``postings`` holds the sets in each posting list, and ``probes`` the sets that must look up each list. If two sets
    are similar, the larger one probes a list containing the other; at equal sizes, both do. ``postings`` also has each
    set's ``agreement``: how often other sets have the same subsets, divided by the set's size.
    """

    postings: DataFrame
    probes: DataFrame

    @classmethod
    def build(cls, sets: DataFrame, min_percent: int) -> "SegmentIndex":
        """Index a table of ``node``, ``size`` and ``shared``. Elements missing from ``shared`` are in no other set."""
        entries = sets.select("node", "size", "shared").mapInArrow(
            partial(_generate_entries, min_percent), _ENTRIES_SCHEMA
        )
        shortened = col("shortened")
        indexed = col("indexed")
        signature_counts = entries.groupBy("signature").agg(
            count_if(indexed & ~shortened).alias("n_whole"),
            count_if(indexed & shortened).alias("n_shortened"),
            ((count("*") > 1) & bool_or(~shortened) & bool_or(indexed)).alias("in_use"),
        )
        signature_counts = materialize(signature_counts.filter("in_use").drop("in_use"))
        matchable_entries = materialize(entries.join(signature_counts, "signature"))
        plan = materialize(_plan_index_probes(matchable_entries.repartition("node")))
        return cls(
            plan.filter("NOT probing").drop("probing"),
            plan.filter("probing").select("list_id", "node"),
        )


def _plan_index_probes(entries: DataFrame) -> DataFrame:
    """Return the postings, and the probes that remain after each set skips its most expensive steps."""
    shortened = col("shortened")
    indexed = col("indexed")
    whole_list_id = col("signature")
    shortened_list_id = bitwise_not("signature")
    n_other_whole = col("n_whole") - (indexed & ~shortened).cast("int")
    agreement = F.sum(when(indexed & ~shortened, n_other_whole).otherwise(0)).over(
        Window.partitionBy("node")
    )

    def build_step(step: int, list_id: Column, length: Column) -> Column:
        return struct(
            lit(step).alias("step"), list_id.alias("list_id"), length.alias("length")
        )

    # Step 0 is the posting. A subset always gets a row for step 2, because skipping its step 1 skips both steps.
    zero_cost = lit(0).cast("bigint")
    entry_steps = when(
        shortened,
        array(
            build_step(0, shortened_list_id, zero_cost),
            build_step(2, whole_list_id, n_other_whole),
        ),
    ).otherwise(
        array(
            build_step(0, whole_list_id, zero_cost),
            build_step(1, whole_list_id, n_other_whole),
            build_step(2, shortened_list_id, col("n_shortened")),
        )
    )
    with_agreement = entries.withColumn("agreement", agreement / col("size"))
    steps = with_agreement.select(
        "node", "band", "spare", "segment", "indexed", "agreement", inline(entry_steps)
    )
    cost = F.sum("length").over(
        Window.partitionBy("node", "band", "segment").orderBy("step")
    )
    is_probe = col("step") > 0
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        ~is_probe, desc("cost"), "segment", desc("step")
    )
    ranked = steps.withColumn("cost", cost).withColumn(
        "rank", dense_rank().over(cost_desc_window)
    )
    is_required = when(
        is_probe, (col("rank") > col("spare")) & (col("length") > 0)
    ).otherwise(indexed)
    return ranked.filter(is_required).select(
        "list_id", "node", "agreement", is_probe.alias("probing")
    )


def _get_size_band(size: np.ndarray) -> np.ndarray:
    """Return the band of each set size, which is its bit length."""
    return np.frexp(size)[1].astype(np.int64)


def _max_symmetric_difference(
    size: np.ndarray, other_size: np.ndarray, min_percent: int
) -> np.ndarray:
    return (size + other_size) * (100 - min_percent) // (100 + min_percent)


def _generate_entries(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's subset signatures for its own band and every lower band that could contain a similar set."""
    for batch in split_batches(batches, lambda rows: rows["size"], _BATCH_ELEMENTS):
        size = batch["size"].to_numpy()
        own_band = _get_size_band(size)
        min_band = _get_size_band(-(-size * min_percent // 100))
        for band_offset in range((own_band - min_band).max() + 1):
            in_range = own_band - band_offset >= min_band
            yield from _generate_subset_signatures(
                batch.filter(in_range),
                (own_band - band_offset)[in_range],
                min_percent,
                indexed=band_offset == 0,
            )


def _generate_subset_signatures(
    sets: pa.RecordBatch, band: np.ndarray, min_percent: int, indexed: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the signatures (sums of element hashes) of each segment's subset and of its one-deletion neighbours."""
    size = sets["size"].to_numpy()
    n_shared = sets["shared"].value_lengths().to_numpy()
    band_max_size = (1 << band) - 1
    # One step per segment is enough within the band, and two are enough for the largest set that probes it.
    max_cross_band_diff = _max_symmetric_difference(
        band_max_size, band_max_size * 100 // min_percent, min_percent
    )
    n_segments = (
        np.maximum(
            _max_symmetric_difference(band_max_size, band_max_size, min_percent),
            max_cross_band_diff // 2,
        )
        + 1
    )
    # An element unique to this set is a guaranteed difference from every other set, so it saves one step.
    n_steps = (
        _max_symmetric_difference(size, np.minimum(size, band_max_size), min_percent)
        + 1
        - (size - n_shared)
    )
    n_spare_steps = 2 * n_segments - n_steps

    element_hashes = mix_hash(sets["shared"].flatten().to_numpy().view(np.uint64))
    element_set_idx = lengths_to_segment_ids(n_shared)
    subset_set_idx = lengths_to_segment_ids(n_segments)
    element_subset_idx = (
        lengths_to_offsets(n_segments)[element_set_idx]
        + (element_hashes >> 1).view(np.int64) % n_segments[element_set_idx]
    )
    segment = concat_ranges(np.zeros_like(band), n_segments)
    signatures = mix_hash(
        (segment << 6 | band[subset_set_idx]).view(np.uint64) * GOLDEN_RATIO_64
    )
    np.add.at(signatures, element_subset_idx, element_hashes)

    def build_batch(
        subset_idx: np.ndarray, signature: np.ndarray, shortened: bool
    ) -> pa.RecordBatch:
        set_idx = subset_set_idx[subset_idx]
        return pa.record_batch(
            {
                "node": sets["node"].to_numpy()[set_idx],
                "size": size[set_idx].astype(np.int32),
                "band": band[set_idx].astype(np.int32),
                "spare": n_spare_steps[set_idx].astype(np.int32),
                "segment": segment[subset_idx].astype(np.int32),
                "signature": signature.view(np.int64),
                "shortened": np.full(len(subset_idx), shortened),
                "indexed": np.full(len(subset_idx), indexed),
            }
        )

    yield build_batch(np.arange(len(signatures)), signatures, shortened=False)
    yield build_batch(
        element_subset_idx,
        signatures[element_subset_idx] - element_hashes,
        shortened=True,
    )
