"""Remove word spans from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, regexp_replace, sha2, size, struct, trim

from firstlight.llm.batches import (
    Columns,
    range_coverage_mask,
    map_texts,
    lengths_to_offsets,
    unnest,
)
from firstlight.llm.words import Words

_SCHEMA = (
    "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,"
    " spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the word ranges in ``spans`` (``doc_key, start, end``) from keyed texts.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and the
    removed ``spans``, merged and sorted. Spans are zero-based word offsets with an exclusive end.
    Whitespace around each span is preserved.
    """
    spans_by_doc = spans.groupBy("doc_key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return map_texts(
        texts.join(spans_by_doc, "doc_key", "left").drop("doc_key"),
        _remove_spans_batch,
        _SCHEMA,
    )


def build_removal_report(cleaned: DataFrame) -> DataFrame:
    """Report the ``remove_spans`` counts and the SHA-256 of the single-spaced remaining text."""
    single_spaced = trim(regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(single_spaced, 256).alias("kept_sha256"),
        size("spans").cast("long").alias("n_spans"),
    )


def _remove_spans_batch(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    rows, starts, ends = unnest(batch["spans"])
    removal_mask = range_coverage_mask(
        words.bounds[rows] + starts, words.bounds[rows] + ends, len(words)
    )
    starts, ends = words.runs(removal_mask)
    rows = words.rows[starts]

    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
    byte_starts = words.starts[starts].tolist()
    byte_ends = words.ends[ends - 1].tolist()
    for row in np.unique(rows).tolist():
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        retained_ranges = zip(
            [0, *byte_ends[row_spans]], [*byte_starts[row_spans], None], strict=True
        )
        texts[row] = b"".join([texts[row][start:end] for start, end in retained_ranges])

    doc_starts = words.bounds[rows]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "text": texts,
        "n_words": words.counts,
        "n_removed": words.per_text(removal_mask),
        "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }
