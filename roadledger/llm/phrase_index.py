"""A positional inverted index over a corpus, stored as Parquet and queried with joins.

Each task writes the postings of its own documents as one segment, sorted by term, so building the index needs no
shuffle. A search starts from the rarest term of each phrase and looks up the other terms only where that one occurs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from roadledger.functions import ColumnOrName
from roadledger.llm.expressions import ascii_lower, find_matches
from roadledger.llm.tables import materialize
from roadledger.operators.skew import broadcast_if_small
from roadledger.workspace import resolve_output_folder

# A token is a run of ASCII letters, ASCII digits and non-ASCII characters.
_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = "term bigint, doc_key bigint, position int"
_MATCH_KEY = ["phrase_id", "doc_key", "origin"]


def terms(text: ColumnOrName) -> Column:
    """Return the 64-bit hashes of a text's ASCII-lowercased tokens, in order. A null text has no terms."""
    return transform(find_matches(text, _TOKEN_PATTERN), _hash_token)


def doc_key() -> Column:
    """Build the index's document key. Hashing the text too distinguishes rows with duplicate or null ids."""
    return xxhash64("doc_id", "text")


@dataclass(frozen=True)
class PhraseIndex:
    """A positional index. ``postings`` has one row per token: ``term``, ``doc_key`` and zero-based ``position``."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index the full ``text`` of every document and write the postings to a new directory."""
        path = resolve_output_folder(documents.sparkSession, path)
        keyed_docs = documents.select(doc_key().alias("doc_key"), "text")
        tokens = keyed_docs.select(
            "doc_key",
            posexplode(find_matches("text", _TOKEN_PATTERN)).alias("position", "token"),
        )
        postings = tokens.select(
            _hash_token(col("token")).alias("term"), "doc_key", "position"
        )
        postings.sortWithinPartitions("term").write.parquet(path, compression="zstd")
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_key`` and ``n_words`` for every document with at least one token."""
        return self.postings.groupBy("doc_key").agg(
            (F.max("position") + 1).cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of phrases, each given as a unique ``phrase_id`` and an array of :func:`terms`.

        The rarest term anchors the match, and every other term must occur within ``slop`` tokens of its expected
        position. A slop of 0 requires the exact phrase; larger values tolerate shifts caused by inserted, deleted or
        transposed words, but every term of the phrase must still occur.

        Returns ``phrase_id``, ``doc_key``, the token range ``start`` to ``end`` (exclusive) and ``distance``, which is
        the sum of the terms' displacements and 0 for an exact match. A phrase without terms matches nothing.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative.")
        query_terms = self._slots_by_rarity(phrases)
        rarest_terms = query_terms.filter("rank = 0").select(
            "phrase_id", "n_terms", "term", "offset"
        )
        candidates = self.postings.join(
            broadcast_if_small(rarest_terms), "term"
        ).select(
            "phrase_id",
            "doc_key",
            (col("position") - col("offset")).alias("origin"),
            "n_terms",
            col("position").alias("start"),
            col("position").alias("last"),
            lit(0).cast("bigint").alias("distance"),
        )
        # Two rare terms seldom co-occur by chance, so the postings of common terms are needed for only a few documents.
        candidates = materialize(
            _intersect_postings(
                candidates, query_terms, self.postings, slop, first_rank=1, last_rank=1
            )
        )
        candidate_docs = broadcast_if_small(
            materialize(candidates.select("doc_key").distinct())
        )
        matches = _intersect_postings(
            candidates,
            query_terms,
            self.postings.join(candidate_docs, "doc_key", "semi"),
            slop,
            first_rank=2,
        )
        return matches.select(
            "phrase_id", "doc_key", "start", (col("last") + 1).alias("end"), "distance"
        )

    def _slots_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its ``offset`` and frequency ``rank`` (rarest first).

        Phrases containing a term that is not in the index are dropped.
        """
        query_terms = materialize(
            phrases.select("phrase_id", posexplode("terms").alias("offset", "term"))
        )
        frequencies = (
            _filter_postings(self.postings, query_terms).groupBy("term").count()
        )
        by_phrase = query_terms.join(frequencies, "term", "left").groupBy("phrase_id")
        sorted_terms = by_phrase.agg(
            sort_array(collect_list(struct("count", "offset", "term"))).alias("slots")
        )
        matchable = sorted_terms.filter(
            col("slots")[0]["count"].isNotNull()
        ).withColumn("n_terms", size("slots"))
        ranked = matchable.select(
            "phrase_id", "n_terms", posexplode("slots").alias("rank", "slot")
        )
        return materialize(
            ranked.select("phrase_id", "n_terms", "rank", "slot.offset", "slot.term")
        )


def _hash_token(token: Column) -> Column:
    return xxhash64(ascii_lower(token))


def _filter_postings(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    return postings.join(broadcast_if_small(query_terms.select("term")), "term", "semi")


def _intersect_postings(
    candidates: DataFrame,
    query_terms: DataFrame,
    postings: DataFrame,
    slop: int,
    first_rank: int,
    last_rank: int = 2**31 - 2,
) -> DataFrame:
    """Keep the candidates where every term in the rank range occurs within ``slop`` of its expected position."""
    query_terms = query_terms.filter(col("rank").between(first_rank, last_rank))
    expected_terms = candidates.join(
        broadcast_if_small(query_terms.select("phrase_id", "term", "offset")),
        "phrase_id",
        "left",
    )
    probes = expected_terms.withColumn(
        "shift", explode(sequence(lit(-slop), lit(slop)))
    )
    probes = probes.withColumn("position", col("origin") + col("offset") + col("shift"))
    term_postings = _filter_postings(postings, query_terms).withColumn(
        "found", lit(True)
    )
    # A phrase with no terms in this rank range probes with a null term, which must pass the filter.
    hits = probes.join(term_postings, ["doc_key", "position", "term"], "left").filter(
        "found OR term IS NULL"
    )

    candidate_cols = [*_MATCH_KEY, "n_terms", "start", "last", "distance"]
    # Break ties between equidistant occurrences of a term in favour of the earlier one.
    nearest_hits = hits.groupBy(*candidate_cols, "offset").agg(
        min_by("shift", F.abs(col("shift") + 0.25)).alias("shift")
    )
    position = col("origin") + col("offset") + col("shift")
    match_stats = nearest_hits.groupBy(*candidate_cols).agg(
        count("offset").alias("n_found"),
        F.min(position).alias("lowest"),
        F.max(position).alias("highest"),
        F.sum(F.abs("shift")).alias("moved"),
    )
    n_required = greatest(least("n_terms", lit(last_rank + 1)) - first_rank, lit(0))
    return match_stats.filter(col("n_found") == n_required).select(
        *_MATCH_KEY,
        "n_terms",
        least("start", "lowest").alias("start"),
        greatest("last", "highest").alias("last"),
        (col("distance") + col("moved")).alias("distance"),
    )
