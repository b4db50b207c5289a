"""Corpus tables and the keys used to join operator results back to documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    substring,
    unhex,
    zeroifnull,
)

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def digest(value: Column) -> Column:
    """Return the first 16 bytes of a value's SHA-256 hash."""
    return unhex(substring(sha2(value, 256), 1, 32))


def doc_key() -> Column:
    """Build a non-null join key that distinguishes different texts even if they share an id."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return digest(concat_ws(":", doc_id, sanitized_text())).alias("doc_key")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitized ``text``."""
    return documents.select(col("doc_id").cast("long"), sanitized_text())


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_key``, ``doc_id`` and the full sanitized ``text``."""
    return documents.select(doc_key(), col("doc_id").cast("long"), sanitized_text())


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded_df`` on ``doc_key``, preserving all their columns."""
    keys_df = broadcast_if_small(
        excluded_df.select(col("doc_key").alias("unwanted_key"))
    )
    return documents.join(keys_df, doc_key() == keys_df["unwanted_key"], "left_anti")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of ``df`` and, if it is small, broadcast it to avoid a shuffle join."""
    lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    fixed_row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    estimated_bytes = df.agg(zeroifnull(F.sum(sum(lengths, fixed_row_bytes)))).first()[
        0
    ]
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for compute-heavy steps with small inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
