"""Device lifecycle reports: retention, growth accounting and activity streaks.

Every report first aggregates a device to one row per active day, so the work per device is
bounded by the number of days regardless of its launch count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from firstlight.functions import clock
from firstlight.operators.logs import (
    EVENT_ORDER,
    device_days,
    messages,
    filter_valid_logs,
)
from firstlight.sources.tables import read_table

RETENTION_DAYS = (1, 3, 7, 14, 30)


def cohort_retention(
    logs: DataFrame, retention_days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute day-N retention for each cohort, defined by first active day and channel.

    Days beyond the end of the data are omitted rather than reported as zero.
    """
    retention_aggs = [
        struct(
            lit(days).alias("days_after"),
            count_if(array_contains("days", col("first_day") + days)).alias("retained"),
        )
        for days in retention_days
    ]
    last_day = filter_valid_logs(logs).agg(F.max("day")).scalar()
    return (
        filter_valid_logs(logs)
        .groupBy("mid")
        .agg(
            F.min("day").alias("first_day"),
            min_by("ch", struct(*EVENT_ORDER)).alias("ch"),
            collect_set("day").alias("days"),
        )
        .groupBy("first_day", "ch")
        .agg(
            count("*").alias("cohort_devices"), array(*retention_aggs).alias("returns")
        )
        .select("*", inline("returns"))
        .filter(col("first_day") + col("days_after") <= last_day)
        .select(
            clock.format_day("first_day").alias("cohort_date"),
            "ch",
            "days_after",
            "cohort_devices",
            "retained",
            (col("retained") / col("cohort_devices")).alias("retention"),
        )
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device retention after 1, 3, 7, 14 and 30 days, by first active day and channel."""
    return cohort_retention(read_table(spark, data_dir, "startup_logs"))


def daily_growth(logs: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed devices per day."""
    gap = col("day") - lag("day").over(Window.partitionBy("mid").orderBy("day"))
    status = (
        when(gap.isNull(), "new_devices")
        .when(gap == 1, "retained")
        .otherwise("returned")
    )
    # Emit each count twice: for its own day, and as "yesterday" for the following day.
    count_keys = array(
        struct("day", "kind"),
        struct((col("day") + 1).alias("day"), lit("yesterday").alias("kind")),
    )
    totals = [
        F.sum(when(col("kind") == name, col("count")).otherwise(0)).alias(name)
        for name in ("new_devices", "retained", "returned", "yesterday")
    ]
    return (
        device_days(logs)
        .withColumn("kind", status)
        .groupBy("day", "kind")
        .count()
        .select("count", inline(count_keys))
        .groupBy("day")
        .agg(*totals)
        .select(
            clock.format_day("day").alias("log_date"),
            (col("new_devices") + col("retained") + col("returned")).alias("devices"),
            "new_devices",
            "retained",
            "returned",
            (col("yesterday") - col("retained")).alias("lapsed"),
        )
        .filter(col("devices") > 0)
    )


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in active devices into new, retained, returned and lapsed."""
    return daily_growth(read_table(spark, data_dir, "startup_logs"))


def compute_streaks(logs: DataFrame) -> DataFrame:
    """Find each device's streaks of consecutive active days and the gap before each."""
    device_window = Window.partitionBy("mid").orderBy("day")
    previous_end = lag("last_day").over(Window.partitionBy("mid").orderBy("first_day"))
    return (
        messages(logs, "day")
        .groupBy("mid", "day")
        .count()
        .withColumn("streak", col("day") - row_number().over(device_window))
        .groupBy("mid", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("count").alias("launches"),
        )
        .select(
            "mid",
            clock.format_day("first_day").alias("start_date"),
            clock.format_day("last_day").alias("end_date"),
            (col("last_day") - col("first_day") + 1).cast("int").alias("streak_days"),
            "launches",
            (col("first_day") - previous_end - 1).cast("int").alias("idle_days_before"),
        )
    )


def active_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's streaks of consecutive active days and the gaps between them."""
    return compute_streaks(read_table(spark, data_dir, "startup_logs"))
