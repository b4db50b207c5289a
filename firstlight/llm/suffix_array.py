"""Exact substring deduplication with a sparse suffix array.

Only suffixes that start at a minimiser are sampled, about one in twenty. Identical passages have
minimisers at the same offsets, so every repeat of the minimum length contains a pair of sampled
suffixes. Suffixes with unique leading words are pruned early. The rest are sorted globally, and
each is compared with its neighbour by extending their match word by word in both directions.

A suffix stores only the words of the windows that selected it; longer repeats are the union of
such overlapping matches. The sort key ends with the document key to avoid skew: the copies of a
very frequent passage can span multiple partitions.

Adjacent suffixes have the longest match to the right, but a non-adjacent suffix may match further
to the left. Where the sort order cannot rule that out, the few candidate windows are verified by
grouping on their digests, so no repeat is missed.
"""

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from firstlight.llm.batches import Columns, arrow_schema, map_texts, unnest
from firstlight.llm.corpus import select_keyed_texts, read_corpus
from firstlight.llm.excision import build_removal_report, remove_spans
from firstlight.llm.minimisers import with_shared_minimisers
from firstlight.llm.words import Words
from firstlight.session import scratch, staged

MIN_WORDS = 50

_SUFFIX_SCHEMA = "ahead BINARY, behind BINARY, doc_key BINARY, positions ARRAY<INT>"
_FINDING_SCHEMA = (
    f"doc_key BINARY, start INT, end INT, doubt BINARY, rim STRUCT<{_SUFFIX_SCHEMA}>"
)
_SORT_COLUMNS = ("ahead", "behind", "doc_key")
_ROWS_PER_BATCH = 10_000
# Each comparison uses three consecutive suffixes, so two at each partition boundary are rescanned.
_BOUNDARY_SUFFIXES = 2


class _Suffix(NamedTuple):
    """The context around a minimiser and the positions where it occurs in a document.

    ``ahead`` holds the words from the minimiser onwards, and ``behind`` the preceding words with
    their bytes reversed. In both strings every word is followed by one space.
    """

    ahead: bytes
    behind: bytes
    doc_key: bytes
    positions: list[int]


class _Finding(NamedTuple):
    """A repeated span, a candidate window (digest in ``doubt``), or a boundary suffix (``rim``)."""

    doc_key: bytes | None = None
    start: int | None = None
    end: int | None = None
    doubt: bytes | None = None
    rim: _Suffix | None = None


def remove_long_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, so no tie-breaking is needed.
    The result has the same columns as ``remove_spans``.

    Null and empty texts produce an empty text, texts shorter than ``min_words`` are unchanged, and
    long texts are searched in full. Duplicate rows count as repeats, so each copy is emptied. Rows
    with a null or shared id are treated as separate documents. Other columns are ignored.
    """
    texts = select_keyed_texts(documents)
    scan = partial(
        _scan_partition, min_words=min_words, schema=arrow_schema(_FINDING_SCHEMA)
    )
    with scratch(documents.sparkSession) as stage:
        candidates = with_shared_minimisers(
            texts, min_words, max(min_words // 3, 1), stage
        )
        kernel = partial(_extract_suffixes, min_words=min_words)
        suffixes = stage(map_texts(candidates, kernel, _SUFFIX_SCHEMA))
        sorted_suffixes = suffixes.repartitionByRange(
            *_SORT_COLUMNS
        ).sortWithinPartitions(*_SORT_COLUMNS)
        local_findings = stage(sorted_suffixes.mapInArrow(scan, _FINDING_SCHEMA))

        # At most four boundary rows per range partition.
        boundary_suffixes = local_findings.filter(col("rim").isNotNull()).select(
            "rim.*"
        )
        boundary_findings = (
            boundary_suffixes.repartition(1)
            .sortWithinPartitions(*_SORT_COLUMNS)
            .mapInArrow(scan, _FINDING_SCHEMA)
        )
        findings = (
            local_findings.union(stage(boundary_findings))
            .filter(col("doc_key").isNotNull())
            .drop("rim")
        )

        candidate_windows = findings.filter(col("doubt").isNotNull())
        location_hash = xxhash64("doc_key", "start")
        is_repeated = (F.min(location_hash) != F.max(location_hash)).alias("twice")
        repeated_digests = stage(
            candidate_windows.groupBy("doubt").agg(is_repeated).filter("twice")
        )
        spans = findings.filter(col("doubt").isNull()).unionByName(
            candidate_windows.join(repeated_digests, "doubt", "left_semi")
        )
        return remove_spans(texts, staged(spans.drop("doubt")))


def long_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing repeated passages of 50 words or more."""
    return build_removal_report(remove_long_repeats(read_corpus(spark, data_dir)))


def _extract_suffixes(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Extract the sampled suffixes, grouping identical ones within a text into one row."""
    words = Words(batch["text"])
    rows, positions, first_windows, last_windows = unnest(batch["minimisers"])
    indices = words.bounds[rows] + np.array(
        [first_windows, positions, last_windows + min_words]
    )
    spaced = b" " + words.spaced.tobytes()
    positions_by_suffix: dict[tuple[int, bytes, bytes], list[int]] = {}
    for row, position, start, middle, end in zip(
        rows.tolist(), positions.tolist(), *words.offsets[indices].tolist(), strict=True
    ):
        suffix = row, spaced[middle + 1 : end + 1], spaced[start:middle][::-1]
        positions_by_suffix.setdefault(suffix, []).append(position)
    return {
        "ahead": [ahead for _, ahead, _ in positions_by_suffix],
        "behind": [behind for _, _, behind in positions_by_suffix],
        "doc_key": batch["doc_key"].take([row for row, _, _ in positions_by_suffix]),
        "positions": [sorted(positions) for positions in positions_by_suffix.values()],
    }


def _scan_partition(
    batches: Iterator[pa.RecordBatch], min_words: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    suffixes = (
        suffix
        for batch in batches
        for suffix in map(_Suffix, *(column.to_pylist() for column in batch.columns))
    )
    findings = _compare_neighbours(suffixes, min_words)
    while rows := list(islice(findings, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)


def _compare_neighbours(
    suffixes: Iterable[_Suffix], min_words: int
) -> Iterator[_Finding]:
    """Compare adjacent sorted suffixes in one pass, keeping only the last two in memory."""
    recent: deque[_Suffix] = deque(maxlen=_BOUNDARY_SUFFIXES)
    count, prev_match = 0, (0, 0)
    for count, suffix in enumerate(suffixes, start=1):
        if count <= _BOUNDARY_SUFFIXES:
            yield _Finding(rim=suffix)
        if len(suffix.positions) > 1:
            yield from _iter_repeated_spans(
                suffix, suffix.behind.count(b" "), suffix.ahead.count(b" ")
            )
        if recent:
            neighbour = recent[-1]
            left = _count_common_prefix_words(neighbour.behind, suffix.behind)
            right = _count_common_prefix_words(neighbour.ahead, suffix.ahead)
            if left + right >= min_words:
                yield from _iter_repeated_spans(suffix, left, right)
                if (left, right) != prev_match:
                    yield from _iter_repeated_spans(neighbour, left, right)
            if len(recent) == _BOUNDARY_SUFFIXES:
                # For windows starting at least this far back, all three share the right context.
                min_lookback = min_words - min(right, prev_match[1])
                yield from _iter_candidate_windows(
                    recent, max(min_lookback, prev_match[0] + 1), min_words
                )
                yield from _iter_candidate_windows(
                    (neighbour, suffix), max(min_lookback, left + 1), min_words
                )
            prev_match = left, right
        recent.append(suffix)
    for suffix in islice(reversed(recent), max(count - _BOUNDARY_SUFFIXES, 0)):
        yield _Finding(rim=suffix)


def _count_common_prefix_words(first: bytes, second: bytes) -> int:
    """Count the complete words in the longest common prefix of two strings."""
    prefix_length = min(len(first), len(second))
    if first != second:
        diff_bits = int.from_bytes(first[:prefix_length]) ^ int.from_bytes(
            second[:prefix_length]
        )
        prefix_length -= (diff_bits.bit_length() + 7) // 8
    return first.count(b" ", 0, prefix_length)


def _iter_repeated_spans(suffix: _Suffix, left: int, right: int) -> Iterator[_Finding]:
    """Yield the matched span around each position of a suffix, merging overlaps."""
    start = end = suffix.positions[0] - left
    for position in suffix.positions:
        if position - left > end:
            yield _Finding(suffix.doc_key, start, end)
            start = position - left
        end = position + right
    yield _Finding(suffix.doc_key, start, end)


def _iter_candidate_windows(
    pair: Iterable[_Suffix], min_lookback: int, min_words: int
) -> Iterator[_Finding]:
    """Yield hashed windows starting at least ``min_lookback`` words before either suffix."""
    for ahead, behind, doc_key, positions in pair:
        max_lookback = behind.count(b" ")
        if min_lookback <= max_lookback:
            words = behind[::-1].split() + ahead.split()
            for offset in range(
                min(max_lookback - min_lookback, len(words) - min_words) + 1
            ):
                window = b" ".join(words[offset : offset + min_words])
                start = positions[0] - max_lookback + offset
                yield _Finding(
                    doc_key,
                    start,
                    start + min_words,
                    hashlib.sha256(window).digest()[:16],
                )
