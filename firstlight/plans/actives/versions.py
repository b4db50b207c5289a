"""App version reports: per-device history, adoption and stability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from firstlight.functions import clock
from firstlight.functions.fields import is_non_empty
from firstlight.operators.logs import (
    EVENT_ORDER,
    device_timelines,
    select_message_rows,
    filter_valid_logs,
)
from firstlight.operators.ordered import with_adjacent_rows, with_running_sums
from firstlight.plans.actives.daily import WEEK_DAYS, carry_forward
from firstlight.session import staged
from firstlight.sources.tables import read_table

RELAUNCH_MS = 30 * clock.SECOND_MS


def version_periods(logs: DataFrame) -> DataFrame:
    """Collapse each device's consecutive same-version launches into SCD Type 2 validity periods.

    An ID shared by many handsets changes version on nearly every launch, so even its periods can
    overload one task. Change detection and period numbering therefore both run in chunks.
    """
    launches = device_timelines(logs.filter(is_non_empty("vs")), "vs")
    is_period_start = ~col("vs").eqNullSafe(col("previous.vs"))
    is_period_end = col("vs") != col("next.vs")
    flagged = launches.select(
        "mid",
        *EVENT_ORDER,
        "vs",
        is_period_start.cast("bigint").alias("opens"),
        when(is_period_start, col("previous.vs")).alias("previous_vs"),
        when(is_period_end, col("next.ts")).alias("valid_to"),
    )
    return (
        with_running_sums(
            staged(flagged), "mid", EVENT_ORDER, {"period_no": col("opens")}
        )
        .groupBy("mid", "period_no", "vs")
        .agg(
            F.max("previous_vs").alias("previous_vs"),
            F.min("ts").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            count("*").alias("launches"),
        )
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's app versions as validity periods for point-in-time lookups."""
    return version_periods(read_table(spark, data_dir, "startup_logs"))


def version_shares(logs: DataFrame, window_days: int = WEEK_DAYS) -> DataFrame:
    """For each active day, count devices seen in the last ``window_days`` by latest version."""
    latest_versions = (
        filter_valid_logs(logs.filter(is_non_empty("vs")))
        .groupBy("mid", "day")
        .agg(max_by("vs", struct(*EVENT_ORDER)).alias("vs"))
    )
    day_window = Window.partitionBy("day")
    return (
        carry_forward(latest_versions, window_days, "vs")
        .groupBy("day", "vs")
        .agg(F.sum("devices").alias("devices"), F.min("age").alias("age"))
        .withColumn("share", col("devices") / F.sum("devices").over(day_window))
        .withColumn("has_launches", F.min("age").over(day_window) == 0)
        .filter("has_launches")
        .select(clock.format_day("day").alias("log_date"), "vs", "devices", "share")
    )


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each app version's daily share of recently active devices."""
    return version_shares(read_table(spark, data_dir, "startup_logs"))


def relaunch_rates(logs: DataFrame, max_gap_ms: int = RELAUNCH_MS) -> DataFrame:
    """Count relaunches within ``max_gap_ms`` and the affected devices, per version and OS.

    A device's launches with the same timestamp are treated as duplicates; only the last is kept.
    """
    gap_ms = col("next.ts") - col("ts")
    return (
        with_adjacent_rows(select_message_rows(logs, "vs", "os"), "mid", EVENT_ORDER)
        .filter(~gap_ms.eqNullSafe(0))
        .groupBy("vs", "os", "mid")
        .agg(
            count("*").alias("launches"),
            count_if(gap_ms <= max_gap_ms).alias("relaunches"),
        )
        .groupBy("vs", "os")
        .agg(
            F.sum("launches").alias("launches"),
            F.sum("relaunches").alias("relaunches"),
            count("*").alias("devices"),
            count_if(col("relaunches") > 0).alias("relaunching_devices"),
        )
        .withColumn("device_share", col("relaunching_devices") / col("devices"))
    )


def version_relaunch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rapid relaunches by app version as a proxy for crashes."""
    return relaunch_rates(read_table(spark, data_dir, "startup_logs"))
