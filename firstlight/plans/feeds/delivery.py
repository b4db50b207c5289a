"""Late-arrival and partition load metrics, for finalizing daily data and sizing the consumer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    unix_millis,
    zeroifnull,
)

from firstlight.functions import clock
from firstlight.operators.logs import filter_valid_logs
from firstlight.schemas import MESSAGE_ID
from firstlight.sources.tables import read_table

ARRIVAL_CUTOFFS_MS = {
    "known_at_midnight": 0,
    "known_after_1h": clock.HOUR_MS,
    "known_after_6h": 6 * clock.HOUR_MS,
    "known_after_1d": clock.DAY_MS,
    "known_after_3d": 3 * clock.DAY_MS,
}


def daily_completeness(logs: DataFrame) -> DataFrame:
    """Count each day's devices, in total and as of each arrival cutoff after the day ends.

    ``settled_after_ms`` is the time from the end of the day until the count stopped changing.
    """
    delay_ms = F.min(unix_millis("arrived_at")) - (col("day") + 1) * clock.DAY_MS
    return (
        filter_valid_logs(logs)
        .groupBy("day", "mid")
        .agg(delay_ms.alias("delay"))
        .groupBy(clock.format_day("day").alias("log_date"))
        .agg(
            count("*").alias("devices"),
            *(
                count_if(col("delay") <= cutoff_ms).alias(name)
                for name, cutoff_ms in ARRIVAL_CUTOFFS_MS.items()
            ),
            greatest(F.max("delay"), lit(0)).alias("settled_after_ms"),
        )
    )


def dau_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long late-arriving launches keep raising DAU, to decide when to publish it."""
    return daily_completeness(read_table(spark, data_dir, "startup_logs"))


def partition_load(
    messages: DataFrame, batch_seconds: int = clock.BATCH_SECONDS
) -> DataFrame:
    """Compute messages, bytes, peak batch size and daily share per arrival date and partition."""
    distinct_messages = messages.select(
        *MESSAGE_ID,
        clock.batch_start(batch_seconds).alias("batch_start"),
        zeroifnull(octet_length("payload")).alias("bytes"),
    ).distinct()
    day_window = Window.partitionBy("arrival_date")
    return (
        distinct_messages.groupBy("topic_partition", "batch_start")
        .agg(count("*").alias("messages"), F.sum("bytes").alias("bytes"))
        .groupBy(clock.log_date("batch_start").alias("arrival_date"), "topic_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("messages").alias("peak_batch_messages"),
        )
        .withColumn("share", col("messages") / F.sum("messages").over(day_window))
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and peak load for the startup topic."""
    return partition_load(read_table(spark, data_dir, "startup_topic"))
