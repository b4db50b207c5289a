"""Forecast a week of hourly active devices for each area.

Each daily total is the latest weekly level times a weekday factor. It is allocated to areas and
hours by historical share, with recent days weighted higher and anomalous days (spikes or outages)
near zero. Counts for a single area and hour of the week are noisy, so shares are shrunk towards the
global seasonal profile, with less shrinkage as an area's counts grow.
"""

from bisect import bisect_left

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    try_element_at,
    when,
    zeroifnull,
)

from firstlight.functions import clock
from firstlight.models.evaluation import (
    TEST_DAYS,
    first_forecast_day,
    first_test_day,
    report_metrics,
)
from firstlight.operators.logs import EVENT_ORDER, filter_valid_logs
from firstlight.operators.ranking import first_per_key
from firstlight.session import checkpoint, new_work_folder
from firstlight.sources.files import Folder
from firstlight.sources.tables import read_table

WEEKLY_DECAY = 0.85

# A day is anomalous if any hour deviates from its expected count by more than both this fraction
# and this many standard deviations. It keeps a small weight in case its weekday has no other data.
ANOMALY_SHARE = 0.8
ANOMALY_DEVIATIONS = 5
ANOMALY_WEIGHT = 0.001

# Prior strength: the device count at which a local pattern and the pooled one have equal weight.
PRIOR_DEVICES = 200

_LEVEL_TOLERANCE = 1e-6


def hourly_counts(logs: DataFrame) -> DataFrame:
    """Count ``devices`` by the ``area``, ``day`` and ``hour`` of their first launch of the day."""
    launches = filter_valid_logs(logs).select("day", "mid", *EVENT_ORDER, "area")
    return (
        first_per_key(launches, ["day", "mid"], EVENT_ORDER)
        .groupBy("area", "day", clock.hour_of_day("ts").alias("hour"))
        .agg(count("*").alias("devices"))
    )


def forecast_counts(counts: DataFrame, week_start: int) -> DataFrame:
    """Return one week of ``hourly_counts`` with its ``forecast`` and ``week_before`` baseline."""
    counts = counts.withColumn("day", col("day") - week_start)
    history = (
        counts.filter(col("day") < 0).groupBy("day", "hour").sum("devices").collect()
    )
    # Skip weeks with no launches, so a very old outlier timestamp adds only one week to the array.
    weeks = sorted({day // TEST_DAYS for day, _, _ in history}) or [-1]
    days = [
        week * TEST_DAYS + weekday for week in weeks for weekday in range(TEST_DAYS)
    ]
    totals = np.zeros((len(days), 24))
    for day, hour, devices in history:
        totals[bisect_left(days, day), hour] = devices

    weights = _day_weights(totals)
    weight_by_day = map_from_arrays(
        lit(days).cast("array<bigint>"), lit(weights.tolist())
    )
    weighted = counts.withColumn("weight", try_element_at(weight_by_day, "day"))
    grid = _with_smoothed_history(
        _build_week_grid(weighted, _seasonal_profile(totals, weights))
    )
    scales = lit(_weekday_scales(totals, weights).tolist())
    return grid.select(
        "area",
        clock.format_day(week_start + col("weekday")).alias("log_date"),
        clock.format_hour("hour").alias("log_hour"),
        "devices",
        (col("smoothed") * scales[col("weekday")]).alias("forecast"),
        "week_before",
    )


def backtest_last_week(logs: DataFrame, path: str) -> DataFrame:
    """Return the last week's actual and forecast counts, saving the error metrics to ``path``."""
    counts = checkpoint(hourly_counts(logs))
    forecasts = checkpoint(forecast_counts(counts, first_test_day(counts)))
    report_metrics(Folder(logs.sparkSession, path), compute_forecast_errors(forecasts))
    return forecasts.drop("week_before")


def forecast_next_week(logs: DataFrame, as_of: str | None = None) -> DataFrame:
    """Forecast the seven days after ``as_of`` (default: the last day with regular traffic)."""
    counts = checkpoint(hourly_counts(logs))
    return forecast_counts(counts, first_forecast_day(counts, as_of)).drop(
        "devices", "week_before"
    )


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float]:
    """Compute error metrics for the forecast and a seasonal naive (previous week) baseline."""
    metrics = [F.sum("devices").alias("devices")]
    for name in ("forecast", "week_before"):
        error = col(name) - col("devices")
        metrics.append(F.sum(error**2).alias(f"{name}_squared_error"))
        metrics.append(F.sum(F.abs(error)).alias(f"{name}_absolute_error"))
    return forecasts.agg(*metrics).first().asDict()


def hourly_dau_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly device counts per area for the last week."""
    logs = read_table(spark, data_dir, "startup_logs")
    return backtest_last_week(logs, new_work_folder(spark, "forecast"))


def hourly_dau_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's hourly device counts per area for capacity planning."""
    return forecast_next_week(read_table(spark, data_dir, "startup_logs"))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.inf)


def _day_weights(totals: np.ndarray) -> np.ndarray:
    """Weight past days by recency and downweight anomalies, given global totals by day and hour."""
    daily = totals.sum(axis=1)
    active = daily > 0
    if not active.any():
        return daily
    expected = np.outer(daily, np.median(totals[active] / daily[active, None], axis=0))
    threshold = np.maximum(
        ANOMALY_SHARE * expected, ANOMALY_DEVIATIONS * np.sqrt(expected + 1)
    )
    is_anomalous = (np.abs(totals - expected) > threshold).any(axis=1)
    weeks_ago = np.arange(len(totals))[::-1] // TEST_DAYS
    return active * WEEKLY_DECAY**weeks_ago * np.where(is_anomalous, ANOMALY_WEIGHT, 1)


def _seasonal_profile(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted shares by weekday and hour, assuming one hourly profile for all weekdays."""
    history = (weights[:, None] * totals).reshape(-1, TEST_DAYS, 24).sum(axis=0)
    return _safe_divide(
        np.outer(history.sum(axis=1), history.sum(axis=0)), history.sum() ** 2
    )


def _weekday_scales(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return factors that scale each weekday's weighted history to one day at the latest level."""
    weights = weights.reshape(-1, TEST_DAYS)
    history = weights * totals.sum(axis=1).reshape(-1, TEST_DAYS)
    prev_levels, levels = np.zeros(len(history)), np.ones(len(history))
    while not np.allclose(levels, prev_levels, rtol=_LEVEL_TOLERANCE):
        weekday_factors = _safe_divide(history.sum(axis=0), levels @ weights)
        prev_levels, levels = levels, _safe_divide(
            history.sum(axis=1), weights @ weekday_factors
        )
    latest_level = next((level for level in reversed(levels) if level), 0)
    return _safe_divide(latest_level * weekday_factors, history.sum(axis=0))


def _build_week_grid(counts: DataFrame, seasonality: np.ndarray) -> DataFrame:
    """Build one row per known area and hour of the week, with its weighted history in ``past``."""
    day = col("day")

    def sum_week_devices(start_day: int) -> Column:
        in_week = day.between(start_day, start_day + TEST_DAYS - 1)
        return zeroifnull(F.sum(when(in_week, col("devices"))))

    areas = counts.filter(day < 0).select("area").distinct()
    grid = areas.select(
        "area", posexplode(lit(seasonality.tolist())).alias("weekday", "shares")
    )
    grid = grid.select("area", "weekday", posexplode("shares").alias("hour", "share"))
    by_weekday = counts.withColumn("weekday", pmod(day, lit(TEST_DAYS)).cast("int"))
    return (
        grid.unionByName(by_weekday, allowMissingColumns=True)
        .groupBy("area", "weekday", "hour")
        .agg(
            F.max("share").alias("share"),
            zeroifnull(F.sum(col("weight") * col("devices"))).alias("past"),
            sum_week_devices(0).alias("devices"),
            sum_week_devices(-TEST_DAYS).alias("week_before"),
        )
        .filter(col("share").isNotNull())
    )


def _with_smoothed_history(grid: DataFrame) -> DataFrame:
    """Smooth hierarchically: global seasonality, then each area's hour of day, then each cell."""
    history = col("past")
    smoothed = col("smoothed")

    def update_estimate(observed: Column, expected: Column) -> Column:
        return smoothed * (observed + PRIOR_DEVICES) / (expected + PRIOR_DEVICES)

    by_area = Window.partitionBy("area")
    by_area_hour = Window.partitionBy("area", "hour")
    return (
        grid.withColumn("smoothed", col("share") * F.sum(history).over(by_area))
        .withColumn(
            "smoothed",
            update_estimate(
                F.sum(history).over(by_area_hour), F.sum(smoothed).over(by_area_hour)
            ),
        )
        .withColumn("smoothed", update_estimate(history, smoothed))
    )
