"""Brute-force reference implementations that compute the operators' expected results."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def measure_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        length = min(len(item), 10)
        ngrams = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)}
        for start in range(len(words) - length + 1) if item else ():
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(str(i) for i in matched_ids - {None})),
        bool(hit_positions),
    )


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def is_luhn_valid(value):
    digit_sums = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return sum(digit_sums) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_based_pii_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple((start, end, kind) for start, _, end, kind in sorted(matches))


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_near_duplicate_groups(rows, shingle_size, threshold_percent):
    """Return each row's shingle set and the row indices in its near-duplicate group."""
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    return shingle_sets, groups


def min_doc_id(rows, group):
    return min((rows[i][0] for i in group if rows[i][0] is not None), default=None)


def without_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def redistribute_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def _extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def bm25_top_documents(rows, items, top, k1_tenths, b_percent):
    doc_term_counts = [
        (doc_id, Counter(_extract_terms(text)))
        for doc_id, text in rows
        if _extract_terms(text)
    ]
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    lengths = [counts.total() for _, counts in doc_term_counts]
    num_docs = len(doc_term_counts)
    total_terms = sum(lengths)
    query_terms = defaultdict(set)
    hits = []
    for item_id, text in items:
        query_terms[item_id].update(_extract_terms(text))
    for item_id, terms in query_terms.items():
        idf = {
            t: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in terms
        }
        scores = []
        for (doc_id, counts), length in zip(doc_term_counts, lengths):
            length_norm = k1_tenths * (
                100 - b_percent + b_percent * length * num_docs // total_terms
            )
            matched_terms = terms & counts.keys()
            score = sum(
                idf[t] * (10**9 * counts[t] // (1000 * counts[t] + length_norm))
                for t in matched_terms
            )
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] if score else []
        hits += [
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(sorted(scores)[:top], 1)
        ]
    return hits
