"""Daily active device counts: totals, breakdowns by dimension and rolling windows."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    lead,
    least,
    lit,
    sequence,
    when,
)

from firstlight.functions import clock
from firstlight.functions.fields import is_non_empty, null_if_empty
from firstlight.operators.logs import (
    EVENT_ORDER,
    device_days,
    messages,
    filter_valid_logs,
)
from firstlight.operators.ranking import first_per_key
from firstlight.sources.tables import read_table

CUBE_DIMENSIONS = ("area", "os", "ch", "vs")
WEEK_DAYS = 7
MONTH_DAYS = 30


def daily_totals(logs: DataFrame) -> DataFrame:
    """Compute exact device, account and launch counts per day."""
    is_device = col("mid").isNotNull()
    return (
        messages(
            logs,
            "day",
            null_if_empty("uid").alias("uid"),
            is_non_empty("uid").alias("logged_in"),
        )
        .groupingSets([("day", "mid"), ("day", "uid")], "day", "mid", "uid")
        .agg(count("*").alias("launches"), bool_or("logged_in").alias("logged_in"))
        .groupBy(clock.format_day("day").alias("log_date"))
        .agg(
            count("mid").alias("devices"),
            count("uid").alias("accounts"),
            F.sum(when(is_device, col("launches"))).alias("launches"),
            count_if(is_device & ~col("logged_in")).alias("logged_out_devices"),
        )
        .withColumn("launches_per_device", col("launches") / col("devices"))
    )


def dau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active devices, active accounts and launches."""
    return daily_totals(read_table(spark, data_dir, "startup_logs"))


def device_cube(logs: DataFrame) -> DataFrame:
    """Count daily active devices by every combination of area, OS, channel and version.

    A device's dimensions come from its first launch of the day, so counts are additive and
    subtotals roll up from the finest grain. ``rolled_up`` is a bitmask of aggregated dimensions.
    """
    launches = filter_valid_logs(logs).select(
        "day", "mid", *EVENT_ORDER, *CUBE_DIMENSIONS
    )
    grouping_sets = [
        ("day", *subset)
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        first_per_key(launches, ["day", "mid"], EVENT_ORDER)
        .groupBy("day", *CUBE_DIMENSIONS)
        .count()
        .groupingSets(grouping_sets, "day", *CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("devices"),
        )
        .select(
            clock.format_day("day").alias("log_date"),
            "rolled_up",
            *CUBE_DIMENSIONS,
            "devices"
        )
    )


def dau_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active devices for every combination of dimensions, with subtotals."""
    return device_cube(read_table(spark, data_dir, "startup_logs"))


def carry_forward(
    active_days: DataFrame, window_days: int, *group_cols: str
) -> DataFrame:
    """Count devices by their latest active day within a trailing window of ``window_days``.

    ``active_days`` has one row per ``mid`` and ``day``. The result has ``devices`` per report
    ``day``, group and ``age``, the days since those devices were last active. Devices are
    aggregated first, so only the counts are exploded.
    """
    next_active_day = lead("day").over(Window.partitionBy("mid").orderBy("day"))
    return (
        active_days.withColumn(
            "lasts", least(next_active_day - col("day"), lit(window_days))
        )
        .groupBy("day", "lasts", *group_cols)
        .agg(count("*").alias("devices"))
        .withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .select((col("day") + col("age")).alias("day"), *group_cols, "age", "devices")
    )


def rolling_actives(logs: DataFrame) -> DataFrame:
    """Compute exact active device counts over the last 1, 7 and 30 days for each active day."""

    def count_active_within(days: int) -> Column:
        return F.sum(when(col("age") < days, col("devices")))

    return (
        carry_forward(device_days(logs), MONTH_DAYS)
        .groupBy(clock.format_day("day").alias("log_date"))
        .agg(
            count_active_within(1).alias("dau"),
            count_active_within(WEEK_DAYS).alias("wau"),
            count_active_within(MONTH_DAYS).alias("mau"),
        )
        .filter(col("dau").isNotNull())
        .withColumn("stickiness", col("dau") / col("mau"))
    )


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact DAU, WAU and MAU device counts, plus stickiness (DAU / MAU)."""
    return rolling_actives(read_table(spark, data_dir, "startup_logs"))
