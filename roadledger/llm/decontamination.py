"""Detect benchmark contamination in training documents, using a positional index and only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from roadledger.functions.arrays import bind_once
from roadledger.llm.phrase_index import PhraseIndex, doc_key, terms
from roadledger.llm.tables import materialize, unique_column_name
from roadledger.operators.skew import broadcast_if_small


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Split each item into sliding windows of ``window`` words, returning ``item_id``, ``phrase_id`` and ``terms``.

    A shorter item yields one window, and an item with no words yields none. Identical windows share a ``phrase_id``.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window))

    exploded = benchmark.select(
        "item_id", explode(bind_once(terms("text"), build_windows)).alias("terms")
    )
    return exploded.filter(size("terms") > 0).select(
        "item_id", xxhash64("terms").alias("phrase_id"), "terms"
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Search the full text of each row of ``documents`` for benchmark windows and report the overlap.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match) and the sorted ``item_ids``
    of the matching items. ``slop`` also allows proximity matches; see :meth:`PhraseIndex.search`. Pass an existing
    ``index`` of the same documents to check another benchmark without rebuilding it.

    Null text has no words. Each row is evaluated on its own text, so duplicate rows get the same result and ids may be
    null. An item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. An empty benchmark matches
    nothing, and empty ``documents`` return no rows. Extra columns are ignored.
    """
    index = index or PhraseIndex.build(documents)
    windows = build_benchmark_windows(benchmark, window)
    matches = materialize(_search_windows(index, windows, slop))

    preceding_rows = (
        Window.partitionBy("doc_key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    hit_counts = (
        matches.withColumn("n_hit", n_newly_covered)
        .groupBy("doc_key")
        .agg(F.sum("n_hit").alias("n_hit"))
    )
    item_matches = matches.join(
        broadcast_if_small(windows.select("phrase_id", "item_id")), "phrase_id"
    )
    items_per_doc = item_matches.groupBy("doc_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    report = documents.select("doc_id", doc_key().alias("doc_key"))
    for doc_stats in (index.lengths(), hit_counts, items_per_doc):
        report = report.join(doc_stats, "doc_key", "left")
    report = report.fillna(0, ["n_words", "n_hit"])
    return report.select(
        "doc_id", "n_words", "n_hit", coalesce("item_ids", array()).alias("item_ids")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` would find a match. All columns are preserved."""
    matches = _search_windows(
        PhraseIndex.build(documents), build_benchmark_windows(benchmark, window), slop
    )
    key_col = unique_column_name(documents, "doc_key")
    contaminated_keys = materialize(
        matches.select(col("doc_key").alias(key_col)).distinct()
    )
    return documents.join(
        broadcast_if_small(contaminated_keys), doc_key() == col(key_col), "anti"
    )


def _search_windows(index: PhraseIndex, windows: DataFrame, slop: int) -> DataFrame:
    return index.search(windows.select("phrase_id", "terms").distinct(), slop)
