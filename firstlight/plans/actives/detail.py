"""Batch versions of the recorder's deduplication steps, and stream/batch discrepancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from firstlight.functions import clock
from firstlight.operators.dedup import (
    valid_dated_launches,
    drop_seen,
    earliest_launches,
    seen_devices,
)
from firstlight.operators.logs import EVENT_ORDER, filter_valid_logs
from firstlight.operators.ranking import first_per_key
from firstlight.sources.tables import read_table


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the earliest launch per device and day, the batch equivalent of the detail table."""
    return earliest_launches(read_table(spark, data_dir, "startup_logs"))


def deduplicate_per_batch(
    logs: DataFrame, batch_seconds: int = clock.BATCH_SECONDS
) -> DataFrame:
    """Keep the earliest launch per micro-batch, day and device, counting the rest in ``dropped``.

    The day is part of the key, so a batch that spans midnight keeps a launch for each day.
    """
    launches = valid_dated_launches(logs).select(
        clock.batch_start(batch_seconds).alias("batch_start"),
        "log_date",
        "mid",
        "log_id",
        "uid",
        "ts",
    )
    keys = ["batch_start", "log_date", "mid"]
    return first_per_key(launches, keys, EVENT_ORDER, dropped=count("*") - 1)


def first_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report launches deduplicated by device and day within each five-second batch."""
    return deduplicate_per_batch(read_table(spark, data_dir, "startup_logs"))


def filter_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all launches of devices not in that day's seen set, with no other deduplication."""
    launches = valid_dated_launches(read_table(spark, data_dir, "startup_logs"))
    seen = seen_devices(read_table(spark, data_dir, "seen_sets"))
    return drop_seen(launches.select("log_id", "log_date", "mid", "uid", "ts"), seen)


def arrival_drift(
    logs: DataFrame, batch_seconds: int = clock.BATCH_SECONDS
) -> DataFrame:
    """Find device-days where the first launch to arrive is not the earliest by event time."""
    arrival_order = struct(
        clock.batch_start(batch_seconds).alias("batch_start"), *EVENT_ORDER
    )
    return (
        filter_valid_logs(logs)
        .groupBy("day", "mid")
        .agg(
            F.min(arrival_order).alias("arrived"),
            F.min(struct(*EVENT_ORDER)).alias("earliest"),
        )
        .filter(col("arrived.log_id") != col("earliest.log_id"))
        .select(
            clock.format_day("day").alias("log_date"),
            "mid",
            col("arrived.log_id").alias("stream_log_id"),
            col("earliest.log_id").alias("true_log_id"),
            clock.log_hour("arrived.ts").alias("stream_hour"),
            clock.log_hour("earliest.ts").alias("true_hour"),
            (col("arrived.ts") - col("earliest.ts")).alias("drift_ms"),
        )
    )


def stream_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the stream (arrival order) and the batch job (event time)."""
    return arrival_drift(read_table(spark, data_dir, "startup_logs"))
