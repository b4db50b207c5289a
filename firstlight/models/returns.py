"""Predict which recently active devices will launch the app again in the coming week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log,
    sequence,
    when,
    zeroifnull,
)

from firstlight.functions import clock
from firstlight.models.classifier import Classifier
from firstlight.models.evaluation import (
    TEST_DAYS,
    evaluate_classifier,
    first_forecast_day,
    first_test_day,
    report_metrics,
)
from firstlight.operators.logs import messages
from firstlight.session import checkpoint, new_work_folder
from firstlight.sources.files import Folder
from firstlight.sources.tables import read_table

# Lookback window: a device is scored if it was active within this many preceding weeks.
RECENT_WEEKS = 2


def _feature_expressions() -> dict[str, Column]:
    """Build a device's features as of the start of each ``week``, using only earlier weeks."""
    window = Window.partitionBy("mid").orderBy("week")
    history = window.rangeBetween(Window.unboundedPreceding, -1)
    recent_weeks = window.rangeBetween(-RECENT_WEEKS, -1)
    last_week = window.rangeBetween(-1, -1)
    idle_days = col("week") * TEST_DAYS - F.max("last_day").over(history)
    tenure_days = col("week") * TEST_DAYS - F.min("first_day").over(history)
    return {
        "idle_days": idle_days,
        "log_idle_days": log(idle_days),
        "log_known_for_days": log(tenure_days),
        "log_active_days": log(F.sum("days").over(history)),
        "log_launches": log(F.sum("launches").over(history)),
        "log_recent_days": log(F.sum("days").over(recent_weeks)),
        "days_last_week": zeroifnull(F.sum("days").over(last_week)),
    }


def _active_days(logs: DataFrame) -> DataFrame:
    return checkpoint(messages(logs, "day").groupBy("mid", "day").count())


def _score_week(active_days: DataFrame, week_start: int, folder: Folder) -> DataFrame:
    """Train on all weeks before ``week_start``, then score the week that starts on that day."""
    day_offset = col("day") - week_start
    features = _feature_expressions()
    weekly_activity = (
        active_days.filter(day_offset < TEST_DAYS)
        .groupBy("mid", clock.slot(day_offset, TEST_DAYS).alias("week"))
        .agg(
            count("*").alias("days"),
            F.sum("count").alias("launches"),
            F.min(day_offset).alias("first_day"),
            F.max(day_offset).alias("last_day"),
        )
    )
    # Each active week also emits a null-activity row for every later week whose lookback covers it.
    activity_cols = ("days", "launches", "first_day", "last_day")
    aggs = [
        F.max(when(col("ahead") == 0, col(name))).alias(name) for name in activity_cols
    ]
    examples = checkpoint(
        weekly_activity.withColumn(
            "ahead", explode(sequence(lit(0), lit(RECENT_WEEKS)))
        )
        .groupBy("mid", (col("week") + col("ahead")).alias("week"))
        .agg(*aggs)
        .withColumns({"came_back": col("days").isNotNull(), **features})
        .filter((col("week") <= 0) & col("log_recent_days").isNotNull())
    )
    is_target_week = col("week") == 0
    Classifier.fit(examples.filter(~is_target_week), list(features), "came_back").save(
        folder
    )
    probability = Classifier.load(folder).probability().alias("probability")
    return examples.filter(is_target_week).select("mid", probability, "came_back")


def predict_returns(logs: DataFrame, path: str) -> DataFrame:
    """Score devices active before the last week, and save the model and metrics to ``path``."""
    folder = Folder(logs.sparkSession, path)
    active_days = _active_days(logs)
    predictions = _score_week(active_days, first_test_day(active_days), folder)
    report_metrics(folder, evaluate_classifier(predictions, "probability", "came_back"))
    return predictions


def predict_churn(logs: DataFrame, path: str, as_of: str | None = None) -> DataFrame:
    """Predict each recently active device's churn ``risk`` for the week after ``as_of``.

    ``as_of`` defaults to the last regular day of ``logs``.
    """
    folder = Folder(logs.sparkSession, path)
    active_days = _active_days(logs)
    week_start = first_forecast_day(active_days.withColumn("devices", lit(1)), as_of)
    predictions = _score_week(active_days, week_start, folder)
    return predictions.select("mid", (1 - col("probability")).alias("risk"))


def device_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active device's return probability, alongside the actual outcome."""
    logs = read_table(spark, data_dir, "startup_logs")
    return predict_returns(logs, new_work_folder(spark, "return-model"))


def device_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn risk for the coming week, so at-risk devices can be re-engaged in time."""
    logs = read_table(spark, data_dir, "startup_logs")
    return predict_churn(logs, new_work_folder(spark, "churn-model"))
