"""I-Match fingerprints with randomized lexicons (Chowdhury et al., TOIS 2002; Kołcz et al., KDD 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a given range, which excludes both
ubiquitous terms and rare, noisy ones. A signature is the hash of a text's sorted, distinct lexicon terms. Changing a
single term changes the signature, so an additional one is computed for each of several random lexicon subsets. Subset
sizes halve with each tier, so for any text length some subsets are small enough to be unaffected by an edit.

This module uses only built-in Spark functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    equal_null,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    log2,
    lower,
    pmod,
    posexplode_outer,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from roadledger.functions import ColumnOrName
from roadledger.functions.arrays import bind_once
from roadledger.llm.expressions import array_indices, find_matches, uniform_hash
from roadledger.llm.tables import materialize, unique_column_name
from roadledger.operators.columns import with_columns_no_pushdown
from roadledger.operators.skew import broadcast_if_small

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_NUM_TIERS = 8
_SUBSETS_PER_TIER = 8
# A term code packs a truncated hash into this many low bits and the subset id above them, so codes sort by subset.
_TERM_BITS = 25
_SIGNATURE_BITS = 32


def build_lexicon(
    documents: DataFrame,
    min_idf: float = math.log(20),
    max_idf: float = math.log(10_000),
    seed: int = 0,
) -> DataFrame:
    """Return the terms whose IDF, log(document count / document frequency), is between ``min_idf`` and ``max_idf``.

    Terms are lowercased runs of letters and digits. Every row counts as a document, including duplicates and rows with
    no text. The lexicon has at most ``exp(max_idf)`` times as many terms as an average document, so it does not grow
    with the corpus. Returns each hashed ``term``, its ``idf`` and its randomly assigned ``subset``.
    """
    doc_frequencies = (
        documents.select(explode(_hash_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log(documents.count() / col("count"))
    tier = least(floor(-log2(1 - uniform_hash(lit(seed), "term"))), lit(_NUM_TIERS - 1))
    subset = tier * _SUBSETS_PER_TIER + pmod(
        xxhash64("term", lit(seed)), lit(_SUBSETS_PER_TIER)
    )
    lexicon_terms = doc_frequencies.filter(idf.between(min_idf, max_idf))
    return materialize(
        lexicon_terms.select(
            "term", idf.alias("idf"), subset.cast("int").alias("subset")
        )
    )


def fingerprint(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and the ``fingerprint`` of each row's full ``text``.

    A fingerprint is a space-separated list of signatures: one for the full lexicon, then ``subset:signature`` for each
    subset with terms in the text. A text with no lexicon terms falls back to a hash of all its terms, so such texts do
    not all collide. Null and empty texts have the same fingerprint. Null keys are treated as regular values, and rows
    with the same keys and terms are deduplicated. Empty input returns no rows, and extra columns are ignored.
    """
    keys_df = texts.select(*keys)
    terms_col, hash_col, pos_col, term_col, code_col = (
        unique_column_name(keys_df, name)
        for name in ("terms", "whole", "place", "term", "code")
    )
    hashed = with_columns_no_pushdown(
        texts.select(*keys, "text"), {terms_col: sort_array(_hash_terms("text"))}
    )
    hashed = hashed.withColumn(hash_col, xxhash64(terms_col))
    exploded = hashed.select(
        *keys, hash_col, posexplode_outer(terms_col).alias(pos_col, term_col)
    )
    term_code = shiftleft("subset", _TERM_BITS) + pmod(
        "term", lit(1 << _TERM_BITS)
    ).cast("int")
    encoded = exploded.join(
        broadcast_if_small(lexicon.select("term", term_code).toDF(term_col, code_col)),
        term_col,
        "left",
    )
    # Always keep each text's first term, so that a text with no lexicon terms still produces a row.
    filtered = encoded.filter(
        col(code_col).isNotNull() | (coalesce(pos_col, lit(0)) == 0)
    )
    codes_per_text = filtered.groupBy(*keys, hash_col).agg(
        collect_list(code_col).alias(code_col)
    )
    signatures = bind_once(
        sort_array(code_col), lambda codes: _compute_signatures(codes, col(hash_col))
    )
    return codes_per_text.select(
        *keys, array_join(signatures, " ").alias("fingerprint")
    )


def fingerprint_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Dice coefficient of two fingerprints' signatures: 1 for identical texts, near 0 for unrelated ones."""
    signatures_a = split(a, " ")
    signatures_b = split(b, " ")
    return (
        2
        * size(array_intersect(signatures_a, signatures_b))
        / (size(signatures_a) + size(signatures_b))
    )


def _hash_terms(text: ColumnOrName) -> Column:
    """Return the hashes of a text's distinct terms."""
    return array_distinct(
        transform(find_matches(lower(text), _TERM_PATTERN), lambda term: xxhash64(term))
    )


def _compute_signatures(codes: Column, all_terms_hash: Column) -> Column:
    """Compute the full-lexicon and per-subset signatures from a sorted array of term codes."""

    def get_subset(index: Column) -> Column:
        return shiftright(get(codes, index), _TERM_BITS)

    def hash_subsets(starts: Column) -> Column:
        def hash_subset(start: Column, i: Column) -> Column:
            subset_codes = F.slice(
                codes, start + 1, coalesce(get(starts, i + 1), size(codes)) - start
            )
            signature = shiftrightunsigned(xxhash64(subset_codes), 64 - _SIGNATURE_BITS)
            return concat_ws(":", get_subset(start), F.hex(signature))

        return transform(starts, hash_subset)

    full_signature = F.hex(
        when(size(codes) > 0, xxhash64(codes)).otherwise(all_terms_hash)
    )
    starts = F.filter(
        array_indices(codes),
        lambda index: ~equal_null(get_subset(index), get_subset(index - 1)),
    )
    return concat(array(full_signature), bind_once(starts, hash_subsets))
