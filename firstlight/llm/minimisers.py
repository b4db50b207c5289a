"""Minimiser sampling: identical passages select the same positions wherever they occur.

The minimiser of a window of words is the n-gram in it with the smallest hash, or the leftmost one
on a tie. Adjacent windows usually share a minimiser. A window can only be a duplicate if its
minimiser is, which prunes most of a corpus while shuffling only a small fraction of its positions.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from firstlight.llm.batches import Columns, map_texts, run_start_mask
from firstlight.llm.words import Words, window_hashes
from firstlight.session import Stage

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def with_shared_minimisers(
    texts: DataFrame, window_words: int, minimiser_words: int, stage: Stage
) -> DataFrame:
    """Return the keyed texts that have ``minimisers`` also selected elsewhere in the corpus.

    Each minimiser has a ``position`` and is selected by the windows starting from ``first`` to
    ``last``, all given as word offsets. Hash collisions only add extra candidates.
    """
    if not 0 < minimiser_words <= window_words:
        raise ValueError(
            "a minimiser needs at least one word and must fit in its window"
        )
    kernel = partial(
        _compute_minimisers, window_words=window_words, minimiser_words=minimiser_words
    )
    schema = "hash BIGINT, doc_key BINARY, position INT, first INT, last INT"
    minimisers = stage(map_texts(texts.select("doc_key", "text"), kernel, schema))
    # Staging both sides lets adaptive query execution split the join when a hash is skewed.
    shared_hashes = stage(
        minimisers.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    minimisers_by_doc = (
        minimisers.join(shared_hashes, "hash")
        .groupBy("doc_key")
        .agg(collect_set(struct("position", "first", "last")).alias("minimisers"))
    )
    return texts.select("doc_key", "text").join(minimisers_by_doc, "doc_key")


def _compute_minimisers(
    batch: pa.RecordBatch, window_words: int, minimiser_words: int
) -> Columns:
    words = Words(batch["text"])
    hashes = window_hashes(words.hashes(), minimiser_words)
    sort_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    starts = words.window_starts(window_words)
    min_keys = _sliding_minimum(sort_keys, window_words - minimiser_words + 1)[starts]

    is_run_start = run_start_mask(min_keys)
    positions = (min_keys[is_run_start] & _LOW_32_BITS_MASK).astype(np.int64)
    rows = words.rows[positions]
    doc_offsets = words.bounds[rows]
    return {
        "hash": hashes[positions].view(np.int64),
        "doc_key": batch["doc_key"].take(rows),
        "position": positions - doc_offsets,
        "first": starts[is_run_start] - doc_offsets,
        "last": starts[np.roll(is_run_start, -1)] - doc_offsets,
    }


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
