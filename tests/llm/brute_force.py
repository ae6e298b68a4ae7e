"""Unoptimized reference implementations of the operators in plain Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def lower_ascii(text):
    return text.encode().lower().decode()


def flag_repeated_bytes(texts, window_size=50):
    """For each document ID, flag the bytes covered by a window found in an earlier document."""
    seen, flags = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        flags[doc_id] = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                flags[doc_id][start : start + window_size] = b"\1" * window_size
        seen.update(windows)
    return flags


def compute_contamination(texts, items, window_size=10):
    """Return each document's word count, contaminated positions and matching benchmark item IDs."""

    def split_words(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = split_words(text)
        ngram_size = min(len(item_words), window_size)
        for start in range(len(item_words) - ngram_size + 1 if item_words else 0):
            item_ids_by_ngram[item_words[start : start + ngram_size]].add(item_id)

    results = {}
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        doc_words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for ngram_size in ngram_sizes:
            for start in range(len(doc_words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    doc_words[start : start + ngram_size]
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids.update(item_ids - {None})
        results[doc_id] = (
            len(doc_words),
            sorted(matched_positions),
            sorted(matched_item_ids),
        )
    return results


def shingle_weights(text, size=5):
    words = text.lower().split()
    counts = Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def find_near_duplicate_clusters(texts, threshold=0.8):
    weights = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if cluster_ids[a] == cluster_ids[b] or weights[a].keys().isdisjoint(
            weights[b].keys()
        ):
            continue
        if probability_jaccard(weights[a], weights[b]) >= threshold - 1e-9:
            target_id, source_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: target_id if c == source_id else c
                for doc_id, c in cluster_ids.items()
            }
    return cluster_ids


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), None]


def compute_unigram_scores(texts, training_texts):
    """Return each document's token count, in-vocabulary token count and add-0.1 unigram score."""
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_by_doc = {
        doc_id: [counts[token] for token in tokens(text)]
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 0.1) / smoothed_total) for c in freqs),
        )
        for doc_id, freqs in freqs_by_doc.items()
    }


def find_validated_pii_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits):
        terms = [
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        ]
        return sum(terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda v: max(map(int, v.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
