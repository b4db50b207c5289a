"""Exact token counting that distributes very large documents across the cluster.

A long text is split into overlapping chunks, which separate tasks encode with offsets. Tokens near
a chunk boundary may be wrong, but from the first barrier onwards they match those of the full text.
Adjacent chunks are therefore spliced at a barrier in their overlap that starts a token in both. If
an overlap has no such splice point, the document is retried with larger overlaps. In the worst
case, retries end when the document fits in a single chunk.
"""

from bisect import bisect_left
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    every,
    lead,
    map_keys,
    octet_length,
    when,
)

from firstlight.llm.batches import Columns, map_texts
from firstlight.llm.corpus import (
    select_keyed_texts,
    read_corpus,
    get_shuffle_partitions,
    tokenizer_path,
)
from firstlight.llm.encoders import Encoder, load_encoder
from firstlight.session import staged

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 128

_WIDENING_FACTOR = 16
_SHARED_TEXT_BYTES = 8 << 20
_CHUNK_SCHEMA = "doc_key BINARY, origin INT, text STRING"
# ``head`` and ``tail`` map a document offset to the number of preceding tokens in the chunk.
_ENCODED_SCHEMA = "doc_key BINARY, origin INT, n_tokens BIGINT, head MAP<INT, INT>, tail MAP<INT, INT>"


def count_tokens(
    documents: DataFrame,
    vocabulary_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every document.

    The count matches the tokenizer library's for the full text without added special tokens,
    regardless of chunk and overlap sizes. The vocabulary is read on the driver, so executors do
    not need a copy of the file.

    Null and empty texts have zero bytes and tokens. The first splice point in an overlap is used.
    Duplicate rows and rows with null ids each produce an output row. Other columns are ignored.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    encoder = load_encoder(vocabulary_path)
    texts = select_keyed_texts(documents)
    is_long = octet_length("text") > chunk_chars + overlap_chars
    short_counts = map_texts(
        texts.filter(~is_long).drop("doc_key"),
        partial(_count_whole_texts, encoder=encoder),
        "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT",
        _SHARED_TEXT_BYTES,
    )

    long_texts = pending = texts.filter(is_long)
    attempts = []
    while True:
        attempts.append(
            staged(_count_in_chunks(pending, encoder, chunk_chars, overlap_chars))
        )
        unaligned = attempts[-1].filter(col("n_tokens").isNull())
        if unaligned.isEmpty():
            break
        pending = long_texts.join(staged(unaligned), "doc_key", "left_semi")
        overlap_chars *= _WIDENING_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)

    long_counts = reduce(DataFrame.union, attempts).filter(col("n_tokens").isNotNull())
    sizes = long_texts.select(
        "doc_key", "doc_id", octet_length("text").alias("n_bytes")
    )
    return short_counts.unionByName(sizes.join(long_counts, "doc_key").drop("doc_key"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens, and flag documents over the context length."""
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer_path(VOCABULARY_FILE))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _count_in_chunks(
    texts: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``doc_key``, or null if any overlap has no splice point."""
    raw_chunks = map_texts(
        texts,
        partial(_split_into_chunks, stride=stride, overlap=overlap),
        _CHUNK_SCHEMA,
    )
    chunks = raw_chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "doc_key", "origin"
    )
    kernel = partial(_encode_chunks, encoder=encoder, overlap=overlap)
    encoded = map_texts(chunks, kernel, _ENCODED_SCHEMA).dropDuplicates(
        ["doc_key", "origin"]
    )

    next_head = lead("head").over(Window.partitionBy("doc_key").orderBy("origin"))
    splice_point = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    spliced_count = col("tail")[splice_point] - col("next_head")[splice_point]
    net_tokens = when(col("next_head").isNull(), col("n_tokens")).otherwise(
        spliced_count
    )
    return (
        encoded.withColumn("next_head", next_head)
        .groupBy("doc_key")
        .agg(when(every(net_tokens.isNotNull()), F.sum(net_tokens)).alias("n_tokens"))
    )


def _count_whole_texts(batch: pa.RecordBatch, encoder: Encoder) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["text"]),
        "n_tokens": encoder.count(batch["text"]),
    }


def _split_into_chunks(batch: pa.RecordBatch, stride: int, overlap: int) -> Columns:
    texts = batch["text"].to_pylist()
    chunk_starts = [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(0, max(len(text) - overlap, 1), stride)
    ]
    return {
        "doc_key": batch["doc_key"].take([row for row, _ in chunk_starts]),
        "origin": [offset for _, offset in chunk_starts],
        "text": [
            texts[row][offset : offset + stride + overlap]
            for row, offset in chunk_starts
        ],
    }


def _encode_chunks(batch: pa.RecordBatch, encoder: Encoder, overlap: int) -> Columns:
    """Return each chunk's token count and the splice points in the ``overlap`` at both ends."""
    counts, heads, tails = [], [], []
    for offset, text in zip(
        batch["origin"].to_pylist(), batch["text"].to_pylist(), strict=True
    ):
        starts = encoder.token_starts(text)
        counts.append(len(starts))
        for splice_points, begin in ((heads, 0), (tails, max(len(text) - overlap, 0))):
            barriers = (
                m.start()
                for m in encoder.barrier.finditer(text, begin, begin + overlap)
            )
            tokens_before = ((pos, bisect_left(starts, pos)) for pos in barriers)
            splice_points.append(
                [
                    (offset + pos, n)
                    for pos, n in tokens_before
                    if starts[n : n + 1] == [pos]
                ]
            )
    return {
        "doc_key": batch["doc_key"],
        "origin": batch["origin"],
        "n_tokens": counts,
        "head": heads,
        "tail": tails,
    }
