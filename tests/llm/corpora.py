"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firstlight.llm.corpus import SCHEMAS
from tests.awkward_data import make_arrow_table
from tests.helpers import make_dataframe

# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "doc_key",
    "fingerprint",
    "score",
    "spans",
    "row",
    "key",
    "redacted",
    "count",
)

_SYLLABLES = ["an", "ble", "ch", "dor", "é", "fu", "ing", "ko", "ß", "th", "ul", "zi"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random pseudo-words, with one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[i : i + 12]) for i in range(0, n_words, 12))
    return "\n".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


# Nulls, empty and very long texts, unusual whitespace, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "x" * 70_000),
    (9005, generate_text(1, 30_000)),
    (9006, "No break here \x00 İK 🦩\x1f ÉÀ\r\nend"),
    (9007, generate_text(2, 80)),
    (9007, generate_text(2, 80)),
    (9008, generate_text(3, 60)),
    (9008, generate_text(4, 70)),
    (None, generate_text(5, 60)),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows plus ``CLASHING_COLUMNS``."""
    df = make_dataframe(spark, "doc_id BIGINT, text STRING", rows).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def read_corpus_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a corpus table as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist(), strict=True))


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
