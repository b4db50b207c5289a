"""A quality classifier: a factorisation machine over hashed words, structure and metadata.

The pairwise terms capture feature interactions: for example, a few symbols are a weak signal in a
short text but a strong one in a long text. The model is trained on a bounded sample of the labelled
documents and then scores the corpus in one pass, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    crc32,
    floor,
    log2,
    pmod,
    struct,
    xxhash64,
)

from firstlight.llm.batches import (
    Columns,
    map_texts,
    lengths_to_offsets,
    iter_text_slices,
)
from firstlight.llm.corpus import read_corpus, sanitized_text
from firstlight.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from firstlight.llm.structure import compute_structure_counts
from firstlight.llm.words import Words, string_hashes

THRESHOLD = 0.5

# Structural ratio features as (numerator, denominator, scale). A ratio equal to scale maps to 1.
_RATIO_FEATURES = (
    ("word_chars", "n_words", 12),
    ("n_symbols", "n_words", 0.5),
    ("n_exclamations", "n_words", 0.5),
    ("n_plain_words", "n_words", 1),
    ("n_letterless_words", "n_words", 0.5),
    ("n_capital_words", "n_words", 1),
    ("n_echo_words", "n_words", 1),
    ("n_repeat_words", "n_words", 1),
    ("n_distinct_words", "n_words", 1),
    ("top_word_count", "n_words", 1),
    ("n_lines", "n_words", 1),
    ("n_dup_lines", "n_lines", 1),
    ("n_finished_lines", "n_lines", 1),
)
_SLOTS_PER_METADATA_FIELD = 256


@dataclass(frozen=True)
class QualityClassifier:
    """A trained factorisation machine and its feature extraction settings."""

    machine: FactorisationMachine
    metadata: Sequence[Column]
    word_slots: int

    def score(self) -> Column:
        """Return the probability that a document is of good quality; never null."""
        model, word_slots = self.machine, self.word_slots

        @arrow_udf("double")
        def quality_score(texts: pa.Array, slots: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in iter_text_slices(texts):
                features = _extract_features(texts[chunk], slots[chunk], word_slots)
                scores[chunk] = model.probabilities(features)
            return pa.array(scores)

        return quality_score(sanitized_text(), _metadata_slots(self.metadata))


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_training_rows: int = 10_000,
    word_slots: int = 1 << 13,
    rank: int = 4,
    steps: int = 1_000,
) -> QualityClassifier:
    """Train a classifier on ``labels``, which have a ``doc_id`` and a ``quality`` of 0 or 1.

    ``metadata`` holds expressions over ``documents`` that are treated as categorical features, with
    null as its own category. At most ``max_training_rows`` labelled documents are used, sampled by
    a hash of their id. Only their feature vectors, of at most about ``word_slots`` entries each,
    are collected.

    Null and empty texts have no words but are still used for training and scored, and long texts
    are not truncated. Labels with a null id or quality, or with no matching document, are ignored.
    Duplicate ids contribute one training example, using the minimum label and text, but all their
    rows are scored. With no labelled documents every score is 0.5, which is classified as good.
    Columns other than the text and the metadata never affect a score.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    inputs = struct(sanitized_text(), _metadata_slots(metadata).alias("slots")).alias(
        "inputs"
    )
    examples = (
        documents.select("doc_id", inputs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select("doc_id", "label", "inputs.*")
    )
    schema = "doc_id BIGINT, label INT, features ARRAY<INT>, values ARRAY<FLOAT>"
    sample = map_texts(
        examples, partial(_build_examples, word_slots=word_slots), schema
    ).toArrow()
    sample = sample.sort_by("doc_id")
    rows = SparseRows(
        lengths_to_offsets(pc.list_value_length(sample["features"]).to_numpy()),
        pc.list_flatten(sample["features"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
    )
    n_features = (
        word_slots + len(_RATIO_FEATURES) + _SLOTS_PER_METADATA_FIELD * len(metadata)
    )
    model = fit_factorisation_machine(
        rows, sample["label"].to_numpy(), n_features, rank, steps
    )
    return QualityClassifier(model, metadata, word_slots)


def drop_low_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return the documents that score at least ``THRESHOLD``, preserving all columns."""
    return documents.filter(classifier.score() >= THRESHOLD)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_corpus_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train the production classifier on the labels outside the holdout split.

    The only metadata feature is the log2 bucket of ``n_chars``. Language and source are excluded
    so that documents are not scored by their origin.
    """
    size_bucket = floor(log2(col("n_chars") + 1.0))
    return train_classifier(documents, labels.filter(~is_held_out()), [size_bucket])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_corpus(spark, data_dir)
    classifier = train_corpus_classifier(
        documents, read_corpus(spark, data_dir, "labels")
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _metadata_slots(metadata: Sequence[Column]) -> Column:
    slots = (
        pmod(xxhash64(value), _SLOTS_PER_METADATA_FIELD)
        + field_idx * _SLOTS_PER_METADATA_FIELD
        for field_idx, value in enumerate(metadata)
    )
    return array(*slots).cast("array<long>")


def _build_examples(batch: pa.RecordBatch, word_slots: int) -> Columns:
    rows = _extract_features(batch["text"], batch["slots"], word_slots)
    offsets = rows.bounds.astype(np.int32)
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "features": pa.ListArray.from_arrays(offsets, rows.features.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, rows.values.astype(np.float32)),
    }


def _extract_features(
    texts: pa.Array, metadata_slots: pa.Array, word_slots: int
) -> SparseRows:
    """Build each text's features: L2-normalised hashed words, then ratios, then metadata."""
    words = Words(texts)
    vocabulary, codes = words.dictionary()
    slots = (string_hashes(vocabulary) % np.uint64(word_slots)).astype(np.int64)
    entries, frequencies = np.unique(
        words.rows * word_slots + slots[codes], return_counts=True
    )
    word_rows, word_features = np.divmod(entries, word_slots)
    word_values = np.sqrt(frequencies / words.counts[word_rows])

    counts = compute_structure_counts(texts, words, vocabulary, codes)
    ratios = np.column_stack(
        [
            counts[num] / np.maximum(counts[denom], 1) / scale
            for num, denom, scale in _RATIO_FEATURES
        ]
    )
    categories = metadata_slots.flatten().to_numpy().reshape(len(texts), -1)
    ratio_slots = np.broadcast_to(np.arange(len(_RATIO_FEATURES)), ratios.shape)
    other_features = word_slots + np.hstack(
        [ratio_slots, len(_RATIO_FEATURES) + categories]
    )
    other_values = np.hstack([np.minimum(ratios, 1), np.ones(categories.shape)])

    rows = np.concatenate(
        [word_rows, np.repeat(np.arange(len(texts)), other_values.shape[1])]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        np.concatenate([word_features, other_features.ravel()])[order],
        np.concatenate([word_values, other_values.ravel()])[order],
    )
