"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

Texts = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def build_shingles(text: str | None, n: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def similar_pairs(texts: Texts, n: int, threshold: float) -> dict[tuple, tuple]:
    """Return intersection and union sizes of similar pairs, keyed by (larger id, smaller id)."""
    shingle_sets = {
        doc_id: {hash(s) for s in build_shingles(text, n)}
        for doc_id, text in texts.items()
    }
    min_similarity = Fraction(str(threshold))
    pairs = {}
    for low_id, high_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[low_id] & shingle_sets[high_id])
        union_size = (
            len(shingle_sets[low_id]) + len(shingle_sets[high_id]) - intersection_size
        )
        if intersection_size and intersection_size >= min_similarity * union_size:
            pairs[high_id, low_id] = intersection_size, union_size
    return pairs


def find_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def remove_repeats(texts: Texts, min_length: int) -> dict[int, tuple]:
    """Return each document's size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        removed_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removed_mask[i : i + min_length] = b"\1" * min_length
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removed_mask)
        ]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removed_mask) if not is_removed),
        )
    return results


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_ip(value: str) -> bool:
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all(len(octet) < 4 and int(octet or 0) <= 255 for octet in octets)

    def is_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    ]


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def group_rows(
    rows: list[dict], group_key: str, sort_key: str
) -> dict[object, list[dict]]:
    sorted_rows = sorted(rows, key=lambda row: (row[group_key], row[sort_key]))
    return {
        key: list(group)
        for key, group in groupby(sorted_rows, lambda row: row[group_key])
    }
