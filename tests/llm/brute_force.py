"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import math
import re
import string
from collections import Counter

import xxhash

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def make_ngrams(tokens: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]


def find_repeated_positions(texts: list[list[str]], size: int) -> list[set[int]]:
    """Return each text's word positions covered by an n-gram repeated anywhere in the texts."""
    counts = Counter(ngram for text in texts for ngram in make_ngrams(text, size))
    return [
        {
            i + j
            for i, ngram in enumerate(make_ngrams(text, size))
            if counts[ngram] > 1
            for j in range(size)
        }
        for text in texts
    ]


def build_repeat_removal_report(documents: list[tuple], size: int) -> list[tuple]:
    texts = [words(text) for _, text in documents]
    report = []
    for (doc_id, _), text, repeated in zip(
        documents, texts, find_repeated_positions(texts, size), strict=True
    ):
        cleaned_text = " ".join(
            word for position, word in enumerate(text) if position not in repeated
        )
        report.append((doc_id, len(text), len(repeated), sha256(cleaned_text)))
    return report


def fingerprint(text: str | None, size: int = 4) -> int:
    tokens = words((text or "").translate(_LOWER_CASE))
    shingles = make_ngrams(tokens, min(size, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def find_connected_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, int]:
    """Map each unsigned fingerprint to the smallest in its component, linked by Hamming distance."""
    labels = {}
    for root in sorted(fingerprints):
        frontier = [] if root in labels else [root]
        while frontier:
            labels |= dict.fromkeys(frontier, root)
            frontier = [
                candidate
                for candidate in fingerprints - labels.keys()
                if any(
                    (candidate ^ node).bit_count() <= max_distance for node in frontier
                )
            ]
    return labels


def build_simhash_report(documents: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    labels = find_connected_components({value for _, value in fingerprints}, 4)
    min_doc_ids = {
        labels[value]: doc_id for doc_id, value in sorted(fingerprints, reverse=True)
    }
    return [
        (doc_id, f"{value:016x}", min_doc_ids[labels[value]])
        for doc_id, value in fingerprints
    ]


def compute_base_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = len(find_repeated_positions([tokens], 5)[0])
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens),
    )


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def build_secrets_report(documents: list[tuple]) -> list[tuple]:
    report = []
    for doc_id, text in documents:
        spans = find_known_secrets(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        report.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                sha256(serialized_spans),
            )
        )
    return report


def entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def build_contamination_report(
    documents: list[tuple], benchmark: list[tuple], size: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, matched word count and matching benchmark item IDs."""
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        if tokens := terms(text):
            for ngram in make_ngrams(tokens, min(size, len(tokens))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    report = []
    for doc_id, text in documents:
        tokens = terms(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(make_ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        report.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return report
