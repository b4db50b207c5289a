"""The text archive: timestamped messages, one per line, in files partitioned by date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace

from firstlight.sources.store import Store, Table

# The table name is empty because the archive is the only table in its directory.
ARCHIVE = Table("", "line_text STRING, log_date STRING", file_format="text")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` as ``file_name`` and ``line_text`` rows."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )


def restore_archive(
    lines: DataFrame, path: str, partition_col: Column | None = None
) -> None:
    """Write archive lines back to text files, partitioned by ``partition_col``.

    The partition defaults to the date in the file name. Embedded line feeds are replaced with
    carriage returns, which JSON treats the same way.
    """
    if partition_col is None:
        partition_col = regexp_extract("file_name", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    line_text = replace("line_text", lit("\n"), lit("\r"))
    store = Store(lines.sparkSession, path)
    store.append(
        ARCHIVE,
        lines.select(line_text.alias("line_text"), partition_col.alias("log_date")),
    )
