"""Mix sources to target weights by upsampling or downsampling their documents."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    equal_null,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from roadledger.functions import ColumnOrName
from roadledger.llm.expressions import uniform_hash
from roadledger.llm.tables import materialize, unique_column_name
from roadledger.operators.ordering import with_row_number
from roadledger.operators.skew import broadcast_if_small

_ALLOCATION_COLUMNS = ("source", "source_size", "target", "rate")


def compute_source_sizes(documents: DataFrame, size: ColumnOrName) -> DataFrame:
    """Sum document sizes per ``source`` as ``source_size``. Null is a valid source, and a null size counts as 0."""
    return materialize(
        documents.groupBy("source").agg(
            F.sum(coalesce(size, lit(0))).alias("source_size")
        )
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    row_number_col = unique_column_name(sources, "place")
    numbered = with_row_number(
        sources, [asc_nulls_last("source")], row_number_col, start=0
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col(row_number_col) % len(weights)).cast("int"),
    )
    return numbered.withColumn("weight", weight).drop(row_number_col)


def allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float = math.inf
) -> DataFrame:
    """Allocate ``budget`` times the corpus size across ``sources``, which need ``source_size`` and ``weight`` columns.

    Each source is capped at ``max_repeats`` times its size. The excess is redistributed by weight among the other
    sources, and stays unallocated if all are capped. Adds each source's ``target`` size and sampling ``rate``. A source
    that is empty or has no positive weight gets nothing.
    """
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = when(size > 0, size * float(max_repeats)).otherwise(0.0)

    # The budget per unit of weight only increases as sources hit their caps, and has converged once no new source does.
    budget_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * budget_per_weight >= cap)
        remaining_budget = F.sum(
            size * float(budget) - when(is_capped, cap).otherwise(0.0)
        )
        n_capped, next_budget_per_weight = sources.agg(
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, weight))),
        ).first()
        if n_capped == prev_n_capped or next_budget_per_weight is None:
            break
        budget_per_weight = max(budget_per_weight, next_budget_per_weight)
        prev_n_capped = n_capped

    target = least(weight * budget_per_weight, cap)
    return sources.withColumns(
        {"target": target, "rate": coalesce(try_divide(target, size), lit(0.0))}
    )


def choose_seeds(
    documents: DataFrame, allocations: DataFrame, size: ColumnOrName, n_seeds: int = 16
) -> DataFrame:
    """Return the allocation of each source in ``documents``, with the ``seed`` whose sample is closest to its target.

    With a single global seed, a source with few documents or skewed document sizes can miss its target by a wide
    margin. All ``n_seeds`` are evaluated in one aggregation, and ties go to the lowest seed. A document's probability
    of an extra copy stays approximately the fractional part of its rate, unless that document makes up a large share
    of its source. A null size counts as 0.
    """
    if n_seeds < 1:
        raise ValueError("There must be a seed to choose.")
    docs_with_rates = with_copy_counts(
        documents.select("doc_id", "source", coalesce(size, lit(0)).alias("size")),
        allocations,
    )

    def evaluate_seed(seed: Column) -> Column:
        sampled_size = F.sum(col("size") * _sample_copy_count(col("rate"), seed))
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), seed.alias("seed")
        )

    best = array_min(array(*(evaluate_seed(lit(seed)) for seed in range(n_seeds))))
    return docs_with_rates.groupBy(*_ALLOCATION_COLUMNS).agg(best["seed"].alias("seed"))


def with_copy_counts(
    documents: DataFrame, allocations: DataFrame, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``rate`` from :func:`allocate_budget`, and each document's ``n_copies``.

    ``n_copies`` is the integer part of the rate, plus one with probability equal to the fractional part. Sampling uses
    a hash of the seed and ``doc_id``, so it is reproducible, and rows with the same id (including null) get the same
    draw. Per-source seeds from :func:`choose_seeds` override ``seed``. Documents whose source is missing from
    ``allocations`` get no copies. Existing columns with the added names are overwritten; all others are preserved.
    """
    allocation_col = unique_column_name(documents, "share")
    allocation = col(allocation_col)
    seeded_allocations = (
        allocations
        if "seed" in allocations.columns
        else allocations.withColumn("seed", lit(seed))
    )
    allocations = materialize(
        seeded_allocations.select(
            struct(*_ALLOCATION_COLUMNS, "seed").alias(allocation_col)
        )
    )
    joined = documents.join(
        broadcast_if_small(allocations),
        equal_null("source", allocation["source"]),
        "left",
    )
    rate = coalesce(allocation["rate"], lit(0.0))
    n_copies = _sample_copy_count(rate, allocation["seed"])
    new_columns = {
        "source_size": allocation["source_size"],
        "target": allocation["target"],
        "rate": rate,
        "n_copies": n_copies,
    }
    return joined.withColumns(new_columns).drop(allocation_col)


def mix_sources(
    documents: DataFrame, allocations: DataFrame, seed: int = 0
) -> DataFrame:
    """Replicate each row of :func:`with_copy_counts` ``n_copies`` times, with a 0-based ``copy_no``.

    Duplicate input rows are each replicated separately, and empty input returns no rows.
    """
    sampled = with_copy_counts(documents, allocations, seed).filter("n_copies > 0")
    return sampled.withColumn("copy_no", explode(sequence(lit(0), col("n_copies") - 1)))


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    return floor(rate) + (uniform_hash(seed, "doc_id") < rate % 1).cast("bigint")
