"""Brute-force, single-machine reference implementations that give the expected output of the exact operators."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from tests.support import brute_force_components

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokens(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def sliding_windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def find_rule_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def remove_repeated_spans(texts, length):
    """For each text, yield the positions of the removed words and the list of remaining words."""
    word_lists = [words(text) for text in texts]
    counts = Counter(
        window
        for text_words in word_lists
        for window in sliding_windows(text_words, length)
    )
    for text_words in word_lists:
        starts = [
            start
            for start, window in enumerate(sliding_windows(text_words, length))
            if counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield removed, [
            word for position, word in enumerate(text_words) if position not in removed
        ]


def measure_contamination(texts, items, length):
    """For each text, yield its token count, its contaminated token count and the matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if item_tokens := tokens(text):
            for ngram in sliding_windows(item_tokens, min(length, len(item_tokens))):
                ngram_index[ngram].add(item_id)
    lengths = set(map(len, ngram_index))
    for text in map(tokens, texts):
        matches = [
            (start, ngram)
            for n in lengths
            for start, ngram in enumerate(sliding_windows(text, n))
            if ngram in ngram_index
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield len(text), len(matched_positions), sorted(
            {matched_id for _, ngram in matches for matched_id in ngram_index[ngram]}
            - {None}
        )


def shingles(text, length=5):
    text_words = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        sliding_windows(text_words, min(length, len(text_words))) if text_words else ()
    )


def find_jaccard_pairs(documents, length=5, percent=75):
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in documents}
    return {
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def find_near_duplicate_groups(documents, length=5, percent=75):
    groups = brute_force_components(find_jaccard_pairs(documents, length, percent))
    group_ids = {doc_id: min(group) for group in groups for doc_id in group}
    return [
        (doc_id, len(shingles(text, length)), group_ids.get(doc_id, doc_id))
        for doc_id, text in documents
    ]


def targets(sizes, weights, budget, max_repeats):
    """Allocate the budget by weight, capping sources at ``max_repeats`` and redistributing until none exceeds its cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        allocations = {source: weights[source] * per_weight for source in uncapped}
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if allocations[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped
    return capped
