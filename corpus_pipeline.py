"""Pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to the shared directory and read back, so losing an executor never
recomputes an earlier stage. All stages but the last preserve their input columns, including extra
columns of any name. Null text is treated as empty, nulls in other columns pass through, long texts
are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from firstlight.llm import (
    decontamination,
    pieces,
    quality_classifier,
    secret_scan,
    simhash,
)
from firstlight.llm.corpus import read_corpus, tokenizer_path
from firstlight.session import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the ``labels`` table.

    Duplicate rows are kept or dropped together. If no document is labelled, all are kept.
    """
    classifier = quality_classifier.train_corpus_classifier(
        docs, read_corpus(spark, sf_dir, "labels")
    )
    return quality_classifier.drop_low_quality(docs, classifier)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Empty texts form one cluster, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a whole shorter item.

    Empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update ``n_chars``. No rows are dropped."""
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and flag whether they round-trip to its text."""
    return pieces.encode_documents(docs, tokenizer_path(pieces.MODEL_FILE))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Write the result out to keep it."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
