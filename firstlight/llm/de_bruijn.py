"""Repeated passage removal using De Bruijn graph compaction.

Each word k-gram is an edge from its (k - 1)-word prefix node to its (k - 1)-word suffix node, so a
text is a walk through the graph. A node is non-branching if all walks share the same incoming and
outgoing edge; all other nodes are junctions. Joining the walks with the junctions and splitting
them there compacts each non-branching path in one step, regardless of its length (Minkin, Pham and
Medvedev, 2017). All edges on such a path have the same multiplicity, so its words are repeated if
and only if the path is. Window hashes only select the split points: a path counts as a duplicate
only when the actual words at two of its source locations have the same SHA-256.

Edges with a unique minimiser cannot be repeated and are excluded from the graph. Identical walks
are deduplicated and carry an occurrence count. Both sides of a join on a potentially skewed key
are materialised, so adaptive query execution can split that key across tasks.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    struct,
)

from firstlight.llm.batches import Columns, range_coverage_mask, map_texts, unnest
from firstlight.llm.corpus import digest, select_keyed_texts, read_corpus
from firstlight.llm.excision import build_removal_report, remove_spans
from firstlight.llm.minimisers import with_shared_minimisers
from firstlight.llm.words import Words, window_hashes
from firstlight.session import Stage, scratch, staged

WINDOW_WORDS = 35


def remove_repeated_windows(documents: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a ``k``-word window that occurs more than once.

    All occurrences are removed, including those within the same document, so no tie-breaking is
    needed. The output schema matches ``remove_spans``.

    Null and empty texts produce an empty text, texts shorter than ``k`` words are unchanged, and
    long texts are searched without truncation. Duplicate rows count as repeats, so every copy is
    emptied. Rows with a null or duplicate id are separate documents. Other columns are ignored.
    """
    if k < 2:
        raise ValueError("an edge needs at least two words")
    texts = select_keyed_texts(documents)
    with scratch(documents.sparkSession) as stage:
        candidates = with_shared_minimisers(texts, k, max(k // 3, 1), stage)
        schema = "doc_key BINARY, origin INT, text STRING"
        extracted_walks = map_texts(candidates, partial(_extract_walks, k=k), schema)
        walk_occurrences = stage(
            extracted_walks.withColumn("walk_key", digest(col("text")))
        )
        walks = stage(
            walk_occurrences.groupBy("walk_key", "text")
            .agg(count("*").alias("copies"))
            .withColumn("walk", monotonically_increasing_id())
        )
        paths = stage(_compact_walks(walks, k, stage))
        repeated_paths = stage(
            paths.groupBy("path")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 1")
        )
        walk_spans = stage(
            paths.join(repeated_paths, "path", "left_semi").select(
                "walk_key", "start", "end"
            )
        )
        spans = walk_occurrences.join(walk_spans, "walk_key").select(
            "doc_key",
            (col("origin") + col("start")).alias("start"),
            (col("origin") + col("end")).alias("end"),
        )
        return remove_spans(texts, staged(spans))


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows from the corpus and return a per-document report."""
    return build_removal_report(remove_repeated_windows(read_corpus(spark, data_dir)))


def _compact_walks(walks: DataFrame, k: int, stage: Stage) -> DataFrame:
    """Split walks into non-branching paths, each with its word range and content hash."""
    schema = "node BIGINT, turn BIGINT, walk BIGINT, offset INT"
    visits = map_texts(
        walks.select("walk", "text"), partial(_extract_node_visits, k=k), schema
    )
    junctions = stage(
        visits.groupBy("node")
        .agg((F.min("turn") != F.max("turn")).alias("branches"))
        .filter("branches")
        .select("node")
    )
    split_points = (
        visits.join(junctions, "node")
        .groupBy("walk")
        .agg(collect_list(struct("offset")).alias("cuts"))
    )
    schema = "path BINARY, walk_key BINARY, copies BIGINT, start INT, end INT"
    return map_texts(
        walks.join(split_points, "walk", "left"), partial(_extract_paths, k=k), schema
    )


def _extract_walks(batch: pa.RecordBatch, k: int) -> Columns:
    """Extract the maximal spans of each text in which every edge has a shared minimiser."""
    words = Words(batch["text"])
    rows, _, first_offsets, last_offsets = unnest(batch["minimisers"])
    edge_mask = range_coverage_mask(
        words.bounds[rows] + first_offsets,
        words.bounds[rows] + last_offsets + 1,
        len(words),
    )
    starts, ends = words.runs(edge_mask)
    rows = words.rows[starts]
    return {
        "doc_key": batch["doc_key"].take(rows),
        "origin": starts - words.bounds[rows],
        "text": words.phrases(starts, ends + k - 1),
    }


def _extract_node_visits(batch: pa.RecordBatch, k: int) -> Columns:
    """Emit one row per node visit in each walk, with a hash of its incoming and outgoing edges."""
    words = Words(batch["text"])
    hashes = words.hashes()
    node_starts = words.window_starts(k - 1)
    rows = words.rows[node_starts]
    edge_pair_hashes = np.zeros(len(words), np.uint64)
    edge_pair_starts = words.window_starts(k + 1)
    edge_pair_hashes[edge_pair_starts + 1] = window_hashes(hashes, k + 1)[
        edge_pair_starts
    ]
    return {
        "node": window_hashes(hashes, k - 1)[node_starts].view(np.int64),
        "turn": edge_pair_hashes[node_starts].view(np.int64),
        "walk": batch["walk"].take(rows),
        "offset": node_starts - words.bounds[rows],
    }


def _extract_paths(batch: pa.RecordBatch, k: int) -> Columns:
    words = Words(batch["text"])
    rows, offsets = unnest(batch["cuts"])
    first_nodes = words.bounds[:-1]
    last_nodes = words.bounds[1:] - (k - 1)
    split_points = np.unique(
        np.concatenate([first_nodes, words.bounds[rows] + offsets, last_nodes])
    )
    is_same_walk = words.rows[split_points[:-1]] == words.rows[split_points[1:]]
    starts = split_points[:-1][is_same_walk]
    ends = split_points[1:][is_same_walk] + k - 1
    rows = words.rows[starts]
    return {
        "path": [
            hashlib.sha256(phrase).digest() for phrase in words.phrases(starts, ends)
        ],
        "walk_key": batch["walk_key"].take(rows),
        "copies": batch["copies"].take(rows),
        "start": starts - words.bounds[rows],
        "end": ends - words.bounds[rows],
    }
