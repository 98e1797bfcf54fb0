"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping by connected components.

Exact duplicates are collapsed first. :mod:`roadledger.llm.pigeonhole` generates candidate pairs among the distinct
texts, and each pair is verified against its shingles. Grouping does not need every link: each set is first compared
with the most representative set of each posting list it probes, and the remaining candidates are verified only if they
are not already known to be connected.

Both sides of every join are materialized tables, never unmaterialized aggregates, so Spark can split skewed keys.
"""

from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from roadledger.llm.pigeonhole import SegmentIndex
from roadledger.llm.shingles import SKETCH_WORDS, ShingleSets, text_digest
from roadledger.llm.tables import materialize, unique_column_name
from roadledger.operators.columns import with_columns_no_pushdown
from roadledger.operators.components import connected_components
from roadledger.operators.duplicates import top_n_per_key
from roadledger.operators.skew import broadcast_if_small, salted_join

# Posting lists are compared in chunks of about this many entries, so a long list can be spread across tasks.
_CHUNK_ENTRIES = 256


class JaccardJoin:
    """Find documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit hashes. A text
    shorter than ``n_words`` is a single shingle. A text that is null or has no words has an empty set and matches
    nothing, not even another empty text. Every row is a document, so repeated rows are exact duplicates. A null id is
    never the id of a group that has a non-null one. Extra columns are ignored, and empty input returns empty results.
    """

    def __init__(
        self, documents: DataFrame, n_words: int = 5, min_percent: int = 75
    ) -> None:
        if n_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )
        self._documents = documents
        self._min_percent = min_percent
        self._shingles = ShingleSets.of(documents, n_words, min_percent)
        self._linkable = self._shingles.sets.filter("n_shared > 0")
        self._index = SegmentIndex.build(self._linkable, min_percent)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_id`` for each row.

        ``component_id`` is the smallest id in the row's group. ``text_id`` is the smallest id among its exact
        duplicates, which identifies the text in :meth:`links`.
        """
        texts = self._texts.select(
            "digest", "size", "first", col("doc_id").alias("text_id")
        )
        members = salted_join(
            self._shingles.members, texts, ["digest"], spread_by=["doc_id"]
        )
        return members.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size > 0, first.doc_id, doc_id) AS component_id",
            "if(size > 0, text_id, doc_id) AS text_id",
        )

    def keep_one_per_group(self) -> DataFrame:
        """Deduplicate each group to the row with the smallest id, with all columns. Rows with no words are all kept."""
        dedup_info_col, rank_col = (
            unique_column_name(self._documents, name) for name in ("verdict", "place")
        )
        dedup_info = col(dedup_info_col)
        is_unique_representative = (col("n_rows") == 1) & (
            col("first.digest") == col("digest")
        )
        duplicate_texts = self._texts.filter(
            (col("size") > 0) & ~is_unique_representative
        )
        dedup_lookup = materialize(
            duplicate_texts.select(
                struct("digest", "first", "has_twins").alias(dedup_info_col)
            )
        )
        joined = self._documents.join(
            broadcast_if_small(dedup_lookup),
            text_digest() == dedup_info["digest"],
            "left",
        )
        representative = dedup_info["first"]
        is_representative = (
            dedup_info["digest"] == representative["digest"]
        ) & equal_null("doc_id", representative["doc_id"])
        deduplicated = joined.filter(dedup_info.isNull() | is_representative)
        if not dedup_lookup.filter(dedup_info["has_twins"]).isEmpty():
            has_duplicate_ids = equal_null(dedup_info["has_twins"], lit(True))
            row_json = to_json(struct(self._documents["*"]))
            one_per_digest = top_n_per_key(
                deduplicated.filter(has_duplicate_ids),
                [dedup_info["digest"]],
                [row_json],
                1,
                rank_col,
            ).drop(rank_col)
            deduplicated = deduplicated.filter(~has_duplicate_ids).union(one_per_digest)
        return deduplicated.drop(dedup_info_col)

    def links(self) -> DataFrame:
        """Return every similar pair of distinct texts as ``doc_a``, ``doc_b`` and ``jaccard``.

        Each text is identified by its smallest id. Unlike :meth:`groups`, this is quadratic in the number of distinct
        texts per group.
        """
        singleton_components = self._linkable.select(
            "node", col("node").alias("component")
        )
        links = self._verify(self._candidates_between(singleton_components))
        for side in ("a", "b"):
            links = links.join(
                self._copies.select(
                    col("node").alias(side), col("doc_id").alias(f"id_{side}")
                ),
                side,
            )
        return links.selectExpr(
            "least(id_a, id_b) AS doc_a", "greatest(id_a, id_b) AS doc_b", "jaccard"
        )

    @cached_property
    def _copies(self) -> DataFrame:
        """One row per distinct text, with its smallest ``doc_id``, ``n_rows`` and a duplicate-id flag ``has_twins``."""
        counts_per_id = self._shingles.members.groupBy("digest", "doc_id").count()
        stats_per_text = counts_per_id.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("count").alias("n_rows"),
            (F.max("count") > 1).alias("has_twins"),
        )
        return stats_per_text.join(
            self._shingles.sets.select("digest", "node", "size"), "digest"
        )

    @cached_property
    def _texts(self) -> DataFrame:
        """:attr:`_copies` plus ``first``, the id and digest of the representative document of each text's group."""
        labelled = materialize(_with_component(self._copies, self._components()))
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        representatives = materialize(
            labelled.groupBy("component").agg(F.min(sort_key).alias("first"))
        )
        return materialize(labelled.join(representatives, "component"))

    def _components(self) -> DataFrame:
        """Return the connected ``component`` of every ``node`` with at least one link."""
        list_representatives = self._index.postings.groupBy("list_id").agg(
            F.max(struct("agreement", "node"))["node"].alias("b")
        )
        initial_pairs = self._index.probes.join(
            materialize(list_representatives), "list_id"
        ).select(col("node").alias("a"), "b")
        initial_components = connected_components(
            self._verify(initial_pairs.filter("a <> b").distinct()).select("a", "b")
        )

        cross_component_links = self._verify(
            self._candidates_between(initial_components)
        )
        merged_components = connected_components(
            cross_component_links.select("component_a", "component_b")
        )
        relabelled = initial_components.toDF("node", "part").join(
            merged_components.toDF("part", "component"), "part", "left"
        )
        newly_linked = merged_components.join(initial_components, "node", "anti")
        return relabelled.select(
            "node", coalesce("component", "part").alias("component")
        ).union(newly_linked)

    def _candidates_between(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs ``a`` and ``b`` that span two components, along with those components.

        At least one node of such a pair is outside the largest component of its posting list. Only these minority
        entries are compared with the list, so the members of a large group are never compared with each other.
        """
        entries = self._open_entries(components)
        minority_entries = entries.filter("component <> largest")
        a = minority_entries.withColumn(
            "chunk", explode(sequence(lit(0), col("n_chunks") - 1))
        ).alias("a")
        b = entries.withColumn("chunk", pmod(xxhash64("node"), "n_chunks")).alias("b")
        a_is_larger = struct("a.size", "a.node") > struct("b.size", "b.node")
        pairs = a.join(
            b,
            expr(
                "a.list_id = b.list_id AND a.chunk = b.chunk AND a.probing <> b.probing"
            )
            # Two minority entries match in both directions; keep only the one in which a is the probe.
            & expr(
                "a.component <> b.component AND (a.probing OR b.component = b.largest)"
            )
            & when(col("a.probing"), a_is_larger).otherwise(~a_is_larger)
            & self._may_be_similar(),
        )
        endpoints = struct("a.node", "a.component"), struct("b.node", "b.component")
        return (
            pairs.select(greatest(*endpoints).alias("x"), least(*endpoints).alias("y"))
            .selectExpr(
                "x.node AS a",
                "y.node AS b",
                "x.component AS component_a",
                "y.component AS component_b",
            )
            .distinct()
        )

    def _open_entries(self, components: DataFrame) -> DataFrame:
        """Return the postings and probes of lists spanning multiple components, with each list's ``largest`` one."""
        probes = self._index.probes
        postings = self._index.postings.select("list_id", "node")
        entries = probes.withColumn("probing", lit(True)).union(
            postings.withColumn("probing", lit(False))
        )
        entries = _with_component(entries, components)
        component_stats = entries.groupBy("list_id", "component").agg(
            count("*").alias("n"), F.max("probing").alias("read")
        )
        list_stats = component_stats.groupBy("list_id").agg(
            max_by("component", "n").alias("largest"),
            ceil(F.sum("n") / _CHUNK_ENTRIES).alias("n_chunks"),
            (F.max("read") & (count("*") > 1)).alias("mixed"),
        )
        mixed_lists = materialize(list_stats.filter("mixed").drop("mixed"))
        set_summaries = self._linkable.select("node", "size", "n_shared", "sketch")
        entries = materialize(
            entries.join(broadcast_if_small(mixed_lists), "list_id").join(
                set_summaries, "node"
            )
        )

        # Texts that share only boilerplate land in the same lists, but overlap too little to match even the smallest set.
        min_sizes = materialize(
            entries.groupBy("list_id").agg(F.min("size").alias("smallest"))
        )
        can_meet_threshold = self._is_similar(
            col("n_shared"), col("size") + col("smallest")
        )
        return entries.join(broadcast_if_small(min_sizes), "list_id").filter(
            can_meet_threshold
        )

    def _may_be_similar(self) -> Column:
        """Prefilter pairs with a cheap upper bound on their intersection size.

        Two sets differ in all their unshared shingles, plus at least one shingle per differing sketch bit.
        """
        sketch_xors = (
            col(f"a.sketch.{word}").bitwiseXOR(col(f"b.sketch.{word}"))
            for word in SKETCH_WORDS
        )
        n_unshared = expr("a.size - a.n_shared + b.size - b.n_shared")
        max_intersection_size = (
            expr("a.size + b.size")
            - n_unshared
            - reduce(add, map(bit_count, sketch_xors))
        ) / 2
        return self._is_similar(
            least(max_intersection_size, "a.n_shared", "b.n_shared"),
            expr("a.size + b.size"),
        )

    def _is_similar(self, intersection_size: Column, total_size: Column) -> Column:
        return 100 * intersection_size >= self._min_percent * (
            total_size - intersection_size
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs ``a`` and ``b`` that meet the threshold, with their ``jaccard`` similarity."""
        pairs = materialize(candidates)
        for side in ("a", "b"):
            shingle_sets = self._linkable.select("node", "size", "shared").toDF(
                side, f"size_{side}", f"shared_{side}"
            )
            pairs = pairs.join(shingle_sets, side)
        intersection_size = col("in_common")
        total_size = col("size_a") + col("size_b")
        scored_pairs = with_columns_no_pushdown(
            pairs,
            {"in_common": size(array_intersect("shared_a", "shared_b")).cast("bigint")},
        )
        links = scored_pairs.filter(self._is_similar(intersection_size, total_size))
        return materialize(
            links.select(
                *candidates.columns,
                (intersection_size / (total_size - intersection_size)).alias("jaccard"),
            )
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. A node with no links is its own component."""
    return df.join(broadcast_if_small(components), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
