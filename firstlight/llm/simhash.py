"""Near-duplicate detection with SimHash, using an anchor-point similarity join.

The anchors are the codewords of a covering code. Each fingerprint is indexed under its nearest
anchor and probes every anchor within the covering radius plus the distance threshold. By the
triangle inequality, this finds all fingerprints within the threshold (Afrati et al., 2014).

A code over all 64 bits would need hundreds of thousands of probes per fingerprint, so each half
has its own: the Hamming code of length 31 with one free bit, whose covering radius is 1. Two
fingerprints within 4 bits are within 2 bits in the low half or within 1 in the high half, so
about 190 probes find every matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
)

from firstlight.llm.batches import Columns, map_texts
from firstlight.llm.corpus import (
    broadcast_if_small,
    doc_key,
    select_keyed_texts,
    read_corpus,
    get_shuffle_partitions,
    exclude_documents,
)
from firstlight.llm.words import Words
from firstlight.operators.components import connected_components
from firstlight.operators.skew import salted_join
from firstlight.session import Stage, scratch, staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CELL_SIZE = 256

_HALF_BITS = 32
_COVERING_RADIUS = 1
# Keeps the broadcast table of error patterns below 100,000 rows.
_MAX_SUPPORTED_DISTANCE = 7


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    A fingerprint is the bitwise majority of the XXH64 hashes of the text's ASCII-lowercased
    shingles; a tie gives 0. Fingerprints within Hamming distance ``max_distance`` are linked, and
    ``component_id`` is the smallest id in the connected component. ``keeper_key`` holds the key
    of that canonical document.

    A text shorter than a shingle counts as one shingle, and long texts are hashed in full. Null
    and empty texts have fingerprint 0, which is linked like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null. Other columns
    are ignored.
    """
    schema = "doc_key BINARY, doc_id BIGINT, fingerprint BIGINT"
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    sort_key = struct(col("doc_id").isNull(), "doc_id", "doc_key")
    with scratch(documents.sparkSession) as stage:
        fingerprints = stage(map_texts(select_keyed_texts(documents), kernel, schema))
        distinct = stage(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = link_similar_fingerprints(
            distinct.select("fingerprint"), max_distance, stage
        )
        components = connected_components(edges, stage).withColumnRenamed(
            "node", "fingerprint"
        )
        members = stage(
            distinct.join(components, "fingerprint", "left").withColumn(
                "component", coalesce("component", "fingerprint")
            )
        )
        canonical_docs = members.groupBy("component").agg(
            F.min("first").alias("keeper")
        )
        labels = salted_join(
            members.drop("first"), canonical_docs, ["component"]
        ).select(
            "fingerprint",
            col("keeper.doc_id").alias("component_id"),
            col("keeper.doc_key").alias("keeper_key"),
        )
        return staged(salted_join(fingerprints, labels, ["fingerprint"]))


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, stage: Stage, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints within ``max_distance`` bits.

    Fingerprints under a skewed anchor are hashed into cells of about ``cell_size``, which go to
    different tasks. Each task returns a spanning forest of its matching pairs, so a dense cluster
    produces few edges while the connected components stay the same.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    spark = fingerprints.sparkSession
    patterns = _build_error_patterns(spark, max_distance)
    nearest_anchors = _assign_anchors(fingerprints, patterns.filter("leads_home"))
    skewed_anchors = stage(
        nearest_anchors.groupBy("anchor")
        .agg(ceil(count("*") / cell_size).cast("int").alias("cells"))
        .filter(col("cells") > 1)
    )
    skewed_anchors = broadcast_if_small(skewed_anchors)
    n_cells = coalesce("cells", lit(1))
    cells = stage(
        nearest_anchors.join(skewed_anchors, "anchor", "left")
        .groupBy("anchor", pmod(F.hash("fingerprint"), n_cells).alias("cell"))
        .agg(collect_list("fingerprint").alias("residents"))
    )
    probes = (
        _assign_anchors(
            fingerprints.repartition(get_shuffle_partitions(spark), "fingerprint"),
            patterns,
        )
        .join(skewed_anchors, "anchor", "left")
        .select(
            "anchor",
            explode(sequence(lit(0), n_cells - 1)).alias("cell"),
            "fingerprint",
        )
    )
    candidates = probes.join(cells.hint("shuffle_hash"), ["anchor", "cell"])
    return candidates.select("fingerprint", "residents").mapInArrow(
        partial(_compare_fingerprints, max_distance=max_distance), "a BIGINT, b BIGINT"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_simhash`` cluster.

    All columns are preserved. If several rows share that id and text, only one is kept.
    """
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    is_canonical = col("doc_key") == col("keeper_key")
    rows_per_key = clusters.groupBy("doc_key", is_canonical.alias("is_keeper")).count()
    duplicate_keys = staged(rows_per_key.filter(~col("is_keeper") | (col("count") > 1)))
    unique_docs = exclude_documents(documents, duplicate_keys)

    tied_keys = broadcast_if_small(
        duplicate_keys.filter("is_keeper").select(col("doc_key").alias("key"))
    )
    row = struct(documents["*"])
    tied_rows = documents.join(tied_keys, doc_key() == tied_keys["key"]).select(
        tied_keys["key"], row.alias("row")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(to_json("row")))
    return unique_docs.union(
        tied_rows.withColumn("place", rank).filter("place = 1").select("row.*")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    return cluster_by_simhash(read_corpus(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    words = Words(pc.ascii_lower(batch["text"]))
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    starts = np.concatenate(
        [words.window_starts(shingle_words), words.bounds[:-1][is_short]]
    )
    rows = words.rows[starts]
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[rows + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(rows)
    )

    # Counting the values of each byte is much cheaper than counting each of its bits.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = np.hstack(
        [
            np.bincount(rows * 256 + byte, minlength=256 * len(batch)).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    majority = 2 * bit_counts > np.bincount(rows, minlength=len(batch))[:, None]
    fingerprints = np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    return {
        "doc_key": batch["doc_key"],
        "doc_id": batch["doc_id"],
        "fingerprint": fingerprints,
    }


def _build_error_patterns(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the bit-flip masks within each half's probe radius, keyed by the syndrome they cancel.

    A word's syndrome is the XOR of the positions of its set bits. Anchors have syndrome 0.
    """
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    patterns = [
        {
            "half": half,
            "syndrome": reduce(xor, positions, 0),
            "flips": sum(1 << position for position in positions),
            "leads_home": len(positions) <= _COVERING_RADIUS and 0 not in positions,
        }
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
        for weight in range(_COVERING_RADIUS + threshold + 1)
        for positions in combinations(range(_HALF_BITS), weight)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(patterns))


def _assign_anchors(fingerprints: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair each ``fingerprint`` with every ``anchor`` obtained by applying a pattern to a half."""
    low = col("fingerprint").bitwiseAND((1 << _HALF_BITS) - 1)
    high = shiftrightunsigned("fingerprint", _HALF_BITS)
    halves = fingerprints.select(
        "fingerprint", posexplode(array(low, high)).alias("half", "bits")
    )
    anchor = col("bits").bitwiseXOR(col("flips")) * 2 + col("half")
    return (
        halves.withColumn("syndrome", _syndrome(col("bits")))
        .join(broadcast(patterns), ["half", "syndrome"])
        .select(anchor.alias("anchor"), "fingerprint")
    )


def _syndrome(bits: Column) -> Column:
    def parity_check(parity_bit: int) -> Column:
        mask = sum(
            1 << position for position in range(_HALF_BITS) if position & parity_bit
        )
        return bit_count(bits.bitwiseAND(mask)) % 2 * parity_bit

    return sum(map(parity_check, (1, 2, 4, 8, 16)))


def _compare_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["residents"].value_lengths().to_numpy()
        probes = np.repeat(batch["fingerprint"].to_numpy(), sizes)
        candidates = batch["residents"].flatten().to_numpy()
        distances = np.bitwise_count((probes ^ candidates).view(np.uint64))
        is_match = (distances <= max_distance) & (probes < candidates)
        yield pa.record_batch(
            _spanning_forest(probes[is_match], candidates[is_match]), ["a", "b"]
        )


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_child = roots != np.arange(len(nodes))
    return [nodes[is_child], nodes[roots[is_child]]]
