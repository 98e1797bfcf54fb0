"""Detect and redact credentials in text, using only built-in Spark functions.

Regex rules match well-known formats. Any other long token is scored by two character-level Markov chains, one trained
on random strings and one on ordinary identifiers, and is flagged as a secret if it is much more likely under the first.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import product
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    inline,
    instr,
    isnotnull,
    lit,
    lower,
    md5,
    pmod,
    posexplode,
    regexp_replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from roadledger.functions import ColumnOrName
from roadledger.functions.arrays import constant_array, bind_once
from roadledger.llm.expressions import (
    array_indices,
    find_matches,
    prefix_sums,
    text_or_empty,
)
from roadledger.llm.tables import bounded_sample, materialize, unique_column_name
from roadledger.operators.skew import join_on

_ALPHABET = f"{ascii_letters}{digits}+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# State 0 is the start of a token; the other states are the characters of the alphabet.
_N_STATES = len(_ALPHABET) + 1
# Weight of the uniform distribution mixed into the transitions, so that no single unseen one dominates a token's score.
_SMOOTHING = 0.02


@dataclass(frozen=True)
class SecretRule:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
RANDOM_TOKEN_RULE = SecretRule(
    "random", f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{16,}}"
)


@dataclass(frozen=True)
class SecretModel:
    """A token classifier holding the log-likelihood ratio (random versus ordinary) of each state transition."""

    log_ratios: tuple[float, ...]
    threshold: float = 20.0
    threshold_per_character: float = 0.6

    @classmethod
    def train(cls, samples: DataFrame) -> "SecretModel":
        """Fit the model by counting transitions in a table of ``token`` and ``is_random``.

        Rows with a null in either column are skipped. Unless both classes have samples, the model detects nothing.
        """
        transitions = samples.dropna(subset=["token", "is_random"]).select(
            "is_random", explode(_encode_transitions(col("token")))
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            transitions.groupBy(*transitions.columns).count().collect()
        ):
            counts[is_random][transition] = count
        if not all(counts.values()):
            return cls((0.0,) * _N_STATES**2)
        probs = zip(
            _compute_transition_probs(counts[True]),
            _compute_transition_probs(counts[False]),
            strict=True,
        )
        return cls(
            tuple(
                round(math.log(p_random / p_ordinary), 3)
                for p_random, p_ordinary in probs
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        log_ratios = constant_array(self.log_ratios, "double")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )

    def is_random(self, token: Column) -> Column:
        """Return whether the log-likelihood ratio exceeds both the absolute and the per-character threshold."""
        effective_threshold = greatest(
            lit(self.threshold), F.length(token) * self.threshold_per_character
        )
        return self.log_likelihood_ratio(token) > effective_threshold


def build_labelled_samples(
    documents: DataFrame, max_documents: int = 500, tokens_per_document: int = 30
) -> DataFrame:
    """Build training data for :meth:`SecretModel.train` from evenly spaced tokens of a bounded document sample.

    Negative examples are tokens that no rule matches, plus identifiers built from them in common naming styles.
    Positive examples are hash digests in encodings commonly used for keys.
    """
    sampled_ids = broadcast(
        materialize(
            bounded_sample(documents.select("doc_id"), ["doc_id"], max_documents)
        )
    )
    sampled_docs = join_on(
        documents.select("doc_id", "text"),
        sampled_ids,
        ["doc_id"],
        "semi",
        nulls_equal=True,
    )
    text = F.max(text_or_empty())
    for rule in RULES:
        text = regexp_replace(text, rule.pattern, " ")

    def sample_bigrams(tokens: Column) -> Column:
        stride = ceil(size(tokens) / tokens_per_document)
        indices = F.filter(array_indices(tokens), lambda i: i % stride == 0)
        return transform(
            indices, lambda i: struct(tokens[i], tokens[(i + 1) % size(tokens)], i)
        )

    doc_bigrams = sampled_docs.groupBy("doc_id").agg(
        bind_once(find_matches(text, f"{_TOKEN_CHARACTER}+"), sample_bigrams).alias(
            "pairs"
        )
    )
    bigrams = doc_bigrams.select("doc_id", inline("pairs").alias("a", "b", "place"))
    seed = xxhash64("doc_id", "place")
    identifiers = _generate_identifiers(col("a"), col("b"), pmod(seed, lit(2039)))
    random_keys = _generate_random_keys(seed.cast("string"))
    tokens = array(
        "a",
        *(
            array(*variants)[pmod(seed, lit(len(variants))).cast("int")]
            for variants in (identifiers, random_keys)
        ),
    )
    samples = bigrams.select(posexplode(tokens).alias("origin", "token"))
    return samples.select("token", (col("origin") == 2).alias("is_random"))


def find_secret_spans(
    text: ColumnOrName, model: SecretModel, *, whole_matches: bool = False
) -> Column:
    """Return a text's secrets as an array of ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive).

    Each rule reports its leftmost non-overlapping matches, but spans of different kinds may overlap. The model adds
    spans of kind ``random``, unless a rule already reported the identical span. Spans are sorted by start, then by
    rule order. A null or empty text has no spans. Each row is scanned independently and in full, so ids, duplicate
    rows and other columns do not affect the result.

    The span of an assignment covers its value or, with ``whole_matches``, the full match starting at the keyword.
    """
    kinds = lit([rule.kind for rule in (*RULES, RANDOM_TOKEN_RULE)])

    def find_all_spans(text: Column) -> Column:
        rule_spans = array(
            *(
                _find_rule_spans(text, rule, lambda _: lit(True), whole_matches)
                for rule in RULES
            )
        )
        model_spans = _find_rule_spans(text, RANDOM_TOKEN_RULE, model.is_random)
        return bind_once(
            rule_spans,
            lambda spans: concat(
                spans, array(array_except(model_spans, flatten(spans)))
            ),
        )

    def unpack_with_rank(spans: Column, rank: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(_span_start(span), rank.alias("rank"), _span_end(span)),
        )

    def label_with_kind(span: Column) -> Column:
        return struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return transform(
        sort_array(
            flatten(
                transform(
                    bind_once(text_or_empty(text), find_all_spans), unpack_with_rank
                )
            )
        ),
        label_with_kind,
    )


def redact_secrets(
    documents: DataFrame, model: SecretModel, placeholder: str = "<secret>"
) -> DataFrame:
    """Replace each range of ``text`` covered by :func:`find_secret_spans` with the placeholder.

    If an ``n_chars`` column exists, it is updated to the new length. All rows and other columns are preserved, and
    rows without secrets, including those with a null text, are unchanged. Empty input gives an empty result.
    """

    def redact_spans(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            array_join(_split_around_spans(col("text"), spans), placeholder),
        )

    redacted_col = unique_column_name(documents, "redacted")
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = coalesce(F.length(redacted_col), "n_chars")
    scanned = documents.withColumn(
        redacted_col, bind_once(find_secret_spans("text", model), redact_spans)
    )
    return scanned.withColumns(updates).drop(redacted_col)


def _find_rule_spans(
    text: Column, rule: SecretRule, predicate, whole_matches: bool = False
) -> Column:
    """Return a rule's spans, each packed into a bigint. Offsets are prefix sums of the gap and match lengths."""

    def locate_spans(secret_lengths: Column) -> Column:
        gaps = split(text, rule.pattern)
        matches = find_matches(text, rule.pattern)
        strides = zip_with(
            gaps,
            matches,
            lambda gap, match: F.length(gap) + F.length(text_or_empty(match)),
        )
        lengths = (
            zip_with(secret_lengths, matches, whole_match_length)
            if whole_matches and rule.group
            else secret_lengths
        )
        spans = zip_with(
            prefix_sums(strides),
            lengths,
            lambda end, length: _pack_span(end - length, end),
        )
        return when(exists(secret_lengths, isnotnull), array_compact(spans)).otherwise(
            array()
        )

    def whole_match_length(length: Column, match: Column) -> Column:
        return when(isnotnull(length), F.length(match))

    def length_if_secret(value: Column) -> Column:
        return when(
            (F.length(value) >= rule.min_length) & predicate(value), F.length(value)
        )

    return bind_once(
        transform(find_matches(text, rule.pattern, rule.group), length_if_secret),
        locate_spans,
    )


def _pack_span(start: Column, end: Column) -> Column:
    return shiftleft(start.cast("bigint"), 32) + end


def _span_start(span: Column) -> Column:
    return shiftright(span, 32).cast("int").alias("start")


def _span_end(span: Column) -> Column:
    return (span % 2**32).cast("int").alias("end")


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the ranges covered by the spans.

    With starts and ends sorted independently, a gap exists exactly where an end comes before the next start.
    """
    gap_starts = concat(array(lit(0)), sort_array(spans.end))
    gap_ends = concat(spans.start, array(F.length(text)))
    gaps = F.filter(
        zip_with(
            gap_starts, gap_ends, lambda start, end: array(start + 1, end - start)
        ),
        lambda gap: gap[1] >= 0,
    )

    # Slice a character array, because ``substring`` would rescan the text from the start for every gap.
    def slice_gaps(characters: Column) -> Column:
        return transform(
            gaps, lambda gap: array_join(F.slice(characters, gap[0], gap[1]), "")
        )

    return bind_once(split(text, ""), slice_gaps)


def _encode_transitions(token: Column) -> Column:
    """Encode each transition of a token as ``prev_state * _N_STATES + next_state``."""
    states = transform(
        split(token, ""), lambda character: instr(lit(_ALPHABET), character)
    )
    return bind_once(
        states,
        lambda s: transform(
            s, lambda state, i: coalesce(get(s, i - 1), lit(0)) * _N_STATES + state
        ),
    )


def _compute_transition_probs(counts: Counter) -> list[float]:
    """Return the smoothed probability of each transition, conditioned on the previous state."""
    outgoing_counts = Counter()
    for transition, count in counts.items():
        outgoing_counts[transition // _N_STATES] += count
    return [
        (1 - _SMOOTHING)
        * (counts[prev_state * _N_STATES + next_state] + 1 / _N_STATES)
        / (outgoing_counts[prev_state] + 1)
        + _SMOOTHING / _N_STATES
        for prev_state, next_state in product(range(_N_STATES), repeat=2)
    ]


def _generate_identifiers(a: Column, b: Column, number: Column) -> list[Column]:
    """Combine two words and a number in common identifier and URL styles, such as snake_case and camelCase."""
    return [
        concat_ws("_", lower(a), lower(b)),
        concat_ws("_", upper(a), upper(b)),
        concat_ws("-", a, b),
        concat_ws("/", a, b),
        concat(lower(a), initcap(b)),
        concat(initcap(a), initcap(b)),
        concat_ws("_", a, b, number),
        concat_ws("-", number, number % 97, a),
        concat_ws("/", a, number, b),
    ]


def _generate_random_keys(seed: Column) -> list[Column]:
    """Generate pseudorandom strings in hex, base64 (standard, URL-safe and alphanumeric-only) and base36."""
    digest = md5(seed)
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    base36 = conv(substring(digest, 1, 15), 16, 36)
    alphanumeric = translate(base64, "+/", "")
    return [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        base36,
        lower(base36),
    ]
