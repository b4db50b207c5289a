"""Data loss and data quality checks between the topic and the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    try_add,
    unix_millis,
    when,
)

from firstlight.functions import clock
from firstlight.functions.fields import is_non_empty
from firstlight.operators.dedup import seen_devices
from firstlight.operators.ordered import with_adjacent_rows
from firstlight.schemas import DEVICE_DAY, STARTUP
from firstlight.session import staged
from firstlight.sources.tables import read_table


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the arrival times of the adjacent messages.

    Each message emits two boundaries, ``offset`` and ``offset + 1``. A boundary with a message on
    only one side is the edge of a gap, so only those few rows need sorting.
    """
    offset = col("topic_offset")
    arrival_ms = unix_millis("arrived_at")
    boundary = col("border")
    gap_boundaries = staged(
        messages.withColumn("border", explode(array(offset, try_add(offset, lit(1)))))
        .groupBy("topic_partition", "border")
        .agg(
            F.max(when(offset < boundary, arrival_ms)).alias("before_ms"),
            F.max(when(offset == boundary, arrival_ms)).alias("after_ms"),
        )
        .filter(col("before_ms").isNull() != col("after_ms").isNull())
    )
    adjacent_boundaries = with_adjacent_rows(
        gap_boundaries, "topic_partition", ["border"], ["after_ms"]
    )
    return adjacent_boundaries.filter(col("next.after_ms").isNotNull()).select(
        "topic_partition",
        boundary.alias("first_missing"),
        (col("next.border") - 1).alias("last_missing"),
        (col("next.border") - boundary).alias("missing"),
        "before_ms",
        "next.after_ms",
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges that the consumer never read, which may indicate data loss."""
    return find_offset_gaps(read_table(spark, data_dir, "startup_topic"))


def feed_quality(logs: DataFrame) -> DataFrame:
    """Count launch feed rows, distinct messages and data quality issues per arrival date."""
    arrival_day = clock.epoch_day(unix_millis("arrived_at"))
    checks = {
        "no_mid": ~is_non_empty("mid"),
        "no_ts": col("ts").isNull(),
        "valid": is_non_empty("mid") & col("ts").isNotNull(),
        "wrong_type": ~col("log_type").eqNullSafe(STARTUP),
        "logged_out": ~is_non_empty("uid"),
        "earlier_day": col("ts") < arrival_day * clock.DAY_MS,
    }
    return (
        logs.withColumns({"day": arrival_day, **checks})
        .groupBy("log_id", "day", *checks)
        .count()
        .groupBy(clock.format_day("day").alias("arrival_date"))
        .agg(
            F.sum("count").alias("total_rows"),
            count("*").alias("messages"),
            *(count_if(name).alias(name) for name in checks),
        )
    )


def startup_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily launch feed quality: duplicate, invalid, misrouted, logged-out and late rows."""
    return feed_quality(read_table(spark, data_dir, "startup_logs"))


def find_store_mismatches(seen_sets: DataFrame, detail: DataFrame) -> DataFrame:
    """Find device-days that are missing from either input or duplicated in the detail table."""
    seen_keys = seen_devices(seen_sets).withColumn("is_mark", lit(True))
    detail_keys = detail.select(*DEVICE_DAY, lit(False).alias("is_mark"))
    mismatch_type = (
        when(col("detail_rows") == 0, "no_detail")
        .when(~col("marked"), "not_marked")
        .when(col("detail_rows") > 1, "duplicate")
    )
    return (
        seen_keys.unionByName(detail_keys)
        .groupBy(*DEVICE_DAY)
        .agg(
            bool_or("is_mark").alias("marked"),
            count_if(~col("is_mark")).alias("detail_rows"),
        )
        .withColumn("problem", mismatch_type)
        .filter(col("problem").isNotNull())
    )


def seen_detail_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the seen sets against a separately written detail table."""
    return find_store_mismatches(
        read_table(spark, data_dir, "seen_sets"),
        read_table(spark, data_dir, "dau_history"),
    )
