"""Stream raw requests from the files that web servers write to a directory.

``parquet`` files use the request schema. The two text formats have one request per line: the
receive time in epoch milliseconds, a tab, and the client's message. ``text`` contains the raw
message, while ``access-log`` contains the posted form with the message in its ``logString`` field.
Lines without a timestamp fall back to the file's modification time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    timestamp_millis,
    try_url_decode,
    xxhash64,
)

from firstlight.schemas import REQUEST_SCHEMA
from firstlight.sources.addresses import split_options
from firstlight.sources.topics import read_folder

REQUEST_FORMATS = ("parquet", "text", "access-log")

_TIME_PATTERN = r"\A(-?[0-9]{1,14})\t"
_FORM_FIELD_PATTERN = r"(?:\A|&)logString=([^&]*)"
_DUPLICATES_PER_BLOCK = 1 << 16


def read_requests(
    spark: SparkSession, source: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream requests. Text formats include the raw ``line`` and the file path as ``collector``.

    Text requests have no ``request_id`` until each batch is passed through ``with_request_ids``.
    """
    if file_format not in REQUEST_FORMATS:
        raise ValueError(
            f"the format must be one of {REQUEST_FORMATS}, not {file_format!r}"
        )
    if file_format == "parquet":
        return read_folder(spark, source, f"{REQUEST_SCHEMA}, line STRING")

    line_time = timestamp_millis(
        regexp_extract("value", _TIME_PATTERN, 1).try_cast("bigint")
    )
    body = regexp_replace("value", _TIME_PATTERN, "")
    if file_format == "access-log":
        body = try_url_decode(
            get(regexp_extract_all(body, lit(_FORM_FIELD_PATTERN)), 0)
        )
    path, options = split_options(source)
    return (
        spark.readStream.options(**options)
        .text(path, recursiveFileLookup=True)
        .select(
            coalesce(line_time, "_metadata.file_modification_time").alias(
                "received_at"
            ),
            col("_metadata.file_path").alias("collector"),
            body.alias("log_string"),
            col("value").alias("line"),
        )
    )


def with_request_ids(batch: DataFrame) -> DataFrame:
    """Add a ``request_id``, if missing, by hashing each line's file, text and occurrence index.

    Duplicate lines get distinct IDs, and the IDs are deterministic regardless of how the files
    are split across tasks. A batch always contains whole files.
    """
    if "request_id" in batch.columns:
        return batch
    last_index = col("count") - 1
    block_start = explode(sequence(lit(0), last_index, lit(_DUPLICATES_PER_BLOCK)))
    occurrence = explode(
        sequence("block", least(col("block") + _DUPLICATES_PER_BLOCK - 1, last_index))
    )
    return (
        batch.groupBy(batch.columns)
        .count()
        .withColumn("block", block_start)
        .withColumn("copy", occurrence)
        .select(
            xxhash64("collector", "line", "copy").alias("request_id"), *batch.columns
        )
    )
