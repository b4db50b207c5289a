"""Daily active devices, grouped by the hour of each device's first launch of the day."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    min_by,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from firstlight.functions import clock
from firstlight.operators.logs import (
    has_valid_timestamp,
    is_valid_log,
    filter_valid_logs,
)
from firstlight.session import checkpoint
from firstlight.sources.tables import read_table

logger = logging.getLogger(__name__)

REPORTING_ZONES = ("UTC", "Asia/Shanghai", "Asia/Kolkata", "America/New_York")
BASELINE_DAYS = 7
ANOMALY_MARGINS = 4


class HourlyReport(NamedTuple):
    """Device counts per ``log_date`` and ``log_hour``.

    ``rows_left_out`` counts the rows excluded for lacking a device ID or a valid timestamp.
    """

    counts: DataFrame
    rows_left_out: int


def _count_by_first_hour(launches: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``devices`` and their ``rows`` per group, local ``day`` and first-launch ``hour``."""
    return (
        launches.groupBy(*group_cols, clock.epoch_day("local").alias("day"), "mid")
        .agg(
            clock.hour_of_day(min_by("local", "ts")).alias("hour"),
            F.count("*").alias("rows"),
        )
        .groupBy(*group_cols, "day", "hour")
        .agg(F.count("*").alias("devices"), F.sum("rows").alias("rows"))
    )


def _date_and_hour() -> list[Column]:
    return [
        clock.format_day("day").alias("log_date"),
        clock.format_hour("hour").alias("log_hour"),
    ]


def _date_range_filter(
    time_zone: str, start_date: str | None, end_date: str | None
) -> Column:
    """Build a predicate for an inclusive range of local dates.

    The bounds on raw ``ts`` enable predicate pushdown and are padded by a day to cover any zone.
    """
    ts = col("ts")
    local_ts = clock.to_local_ms("ts", time_zone)
    in_range = lit(True)
    if start_date:
        start = clock.date_to_epoch_ms(start_date)
        in_range &= (ts >= start - clock.DAY_MS) & (local_ts >= start)
    if end_date:
        end = clock.date_to_epoch_ms(end_date) + clock.DAY_MS
        in_range &= (ts < end + clock.DAY_MS) & (local_ts < end)
    return in_range


def hourly_report(
    logs: DataFrame,
    time_zone: str = clock.UTC,
    start_date: str | None = None,
    end_date: str | None = None,
) -> HourlyReport:
    """Count each device once per day, in the hour of its earliest launch.

    ``start_date`` and ``end_date`` (``yyyy-MM-dd``, inclusive) limit the report. Invalid rows are
    counted in the same pass, as one group with a null device and day. Rows without a valid
    timestamp have no date, so they count as invalid regardless of the date range.
    """
    in_range = ~has_valid_timestamp() | _date_range_filter(
        time_zone, start_date, end_date
    )
    launches = logs.filter(in_range).select(
        "ts",
        when(is_valid_log(), col("mid")).alias("mid"),
        when(is_valid_log(), clock.to_local_ms("ts", time_zone)).alias("local"),
    )
    hourly_counts = checkpoint(_count_by_first_hour(launches))
    invalid_group = hourly_counts.filter(col("day").isNull()).first()
    invalid_count = invalid_group["rows"] if invalid_group else 0
    logger.info("left out %d rows without a device or a time", invalid_count)
    counts = hourly_counts.filter(col("day").isNotNull()).select(
        *_date_and_hour(), "devices"
    )
    return HourlyReport(counts, invalid_count)


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: daily active devices by the UTC hour of their first launch."""
    return hourly_report(read_table(spark, data_dir, "startup_logs")).counts


def hourly_from_detail(detail: DataFrame) -> DataFrame:
    """Compute the hourly report from a detail table, deduplicating by device and day."""
    return (
        detail.groupBy("log_date", "mid")
        .agg(min_by(col("log_hour").cast("int"), "ts").alias("hour"))
        .groupBy("log_date", clock.format_hour("hour").alias("log_hour"))
        .agg(F.count("*").alias("devices"))
    )


def hourly_by_zone(
    logs: DataFrame, zones: Sequence[str] = REPORTING_ZONES
) -> DataFrame:
    """Compute the hourly report in each zone's local time, using a single scan."""
    local_times = [
        struct(
            lit(zone).alias("time_zone"), clock.to_local_ms("ts", zone).alias("local")
        )
        for zone in zones
    ]
    launches = filter_valid_logs(logs).select("mid", "ts", inline(array(*local_times)))
    counts = _count_by_first_hour(launches, "time_zone")
    return counts.select("time_zone", *_date_and_hour(), "devices")


def dau_hourly_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly active devices in each reporting time zone."""
    return hourly_by_zone(read_table(spark, data_dir, "startup_logs"))


def _zero_filled_hourly_counts(logs: DataFrame) -> DataFrame:
    """Count ``devices`` for all 24 hours of each active UTC day, filling missing hours with 0."""
    counts = _count_by_first_hour(
        filter_valid_logs(logs).withColumn("local", col("ts"))
    )
    return (
        counts.groupBy("day")
        .agg(map_from_entries(collect_list(struct("hour", "devices"))).alias("by_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select("day", "hour", zeroifnull(col("by_hour")[col("hour")]).alias("devices"))
    )


def compare_with_previous_day(logs: DataFrame) -> DataFrame:
    """Compare each hour's device count and running total with the previous calendar day's."""
    running_window = Window.partitionBy("day").orderBy("hour")
    yesterday_window = Window.partitionBy("hour").orderBy("day").rangeBetween(-1, -1)
    delta = col("devices_so_far") - col("yesterday_so_far")
    return (
        _zero_filled_hourly_counts(logs)
        .withColumn("devices_so_far", F.sum("devices").over(running_window))
        .select(
            *_date_and_hour(),
            "devices",
            "devices_so_far",
            zeroifnull(F.sum("devices").over(yesterday_window)).alias(
                "yesterday_devices"
            ),
            zeroifnull(F.sum("devices_so_far").over(yesterday_window)).alias(
                "yesterday_so_far"
            ),
        )
        .withColumn("growth", try_divide(delta, col("yesterday_so_far")))
    )


def dau_today_vs_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative active devices by hour with day-over-day growth, for the dashboard."""
    return compare_with_previous_day(read_table(spark, data_dir, "startup_logs"))


def hourly_anomalies(logs: DataFrame) -> DataFrame:
    """Flag anomalies by comparing each hour with the same hour's median over the previous week.

    The threshold scales with the week's median absolute deviation, which is robust to a single
    earlier outage, and is floored at the Poisson noise expected for the baseline count.
    """

    def median(values: Column) -> Column:
        return sort_array(values)[BASELINE_DAYS // 2]

    hour_window = Window.partitionBy("hour").orderBy("day")
    previous_counts = collect_list("devices").over(
        hour_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    zero_padding = array_repeat(lit(0), BASELINE_DAYS)
    baseline = col("baseline")
    threshold = ANOMALY_MARGINS * greatest(col("spread"), sqrt(baseline), lit(1))
    label = (
        when(col("devices") - baseline > threshold, "surge")
        .when(baseline - col("devices") > threshold, "drop")
        .otherwise("normal")
    )
    return (
        _zero_filled_hourly_counts(logs)
        .withColumn(
            "week", F.slice(concat(previous_counts, zero_padding), 1, BASELINE_DAYS)
        )
        .withColumn("days_of_history", col("day") - F.min("day").over(hour_window))
        .filter(col("days_of_history") >= BASELINE_DAYS)
        .withColumn("baseline", median(col("week")))
        .withColumn(
            "spread", median(transform("week", lambda count: F.abs(count - baseline)))
        )
        .select(
            *_date_and_hour(), "devices", "baseline", "spread", label.alias("verdict")
        )
    )


def hourly_dau_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly drops and surges in newly active devices relative to the previous week."""
    return hourly_anomalies(read_table(spark, data_dir, "startup_logs"))
