"""Time-based holdout splits and the evaluation metrics saved with each model."""

import logging
from bisect import bisect_left
from itertools import accumulate
from typing import Any

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from firstlight.functions import clock
from firstlight.sources.files import Folder

logger = logging.getLogger(__name__)

TEST_DAYS = 7
QUALITY_FILE = "quality.json"

# Days below this fraction of the typical daily device count are attributed to clock skew.
REGULAR_DAY_SHARE = 0.1


def first_forecast_day(counts: DataFrame, as_of: str | None = None) -> int:
    """Return the epoch day after ``as_of`` (``yyyy-MM-dd``), given rows of ``day`` and ``devices``.

    ``as_of`` defaults to the last day with regular traffic, so a few far-future timestamps cannot
    shift it. Typical traffic is the device-weighted median of the daily totals.
    """
    if as_of:
        return clock.date_to_epoch_ms(as_of) // clock.DAY_MS + 1
    daily = sorted(
        counts.groupBy("day").sum("devices").collect(), key=lambda row: row[1]
    )
    totals = [total for _, total in daily] or [0]
    weighted_median = totals[bisect_left(list(accumulate(totals)), sum(totals) / 2)]
    min_devices = max(REGULAR_DAY_SHARE * weighted_median, min(2, weighted_median))
    return max((day for day, total in daily if total >= min_devices), default=0) + 1


def first_test_day(df: DataFrame) -> int:
    """Return the first day of the seven-day test period ending on the latest ``day``."""
    return (df.agg(F.max("day")).first()[0] or 0) + 1 - TEST_DAYS


def save_json(folder: Folder, name: str, content: Any) -> None:
    """Write a model artifact, failing if it exists. Each training run needs its own folder."""
    if not folder.publish_json(name, content):
        raise FileExistsError(f"{folder.path}/{name}")


def report_metrics(folder: Folder, metrics: dict[str, Any]) -> None:
    """Log a model's holdout metrics and save them to its folder."""
    logger.info("quality of %s: %s", folder.path, metrics)
    save_json(folder, QUALITY_FILE, metrics)


def evaluate_classifier(
    scored: DataFrame, probability: str, label: str
) -> dict[str, Any]:
    """Compute calibration, Brier score and, if both classes are present, ROC AUC."""
    predictions = scored.select(col(probability), col(label).cast("double")).toDF(
        "chance", "label"
    )
    metrics = predictions.agg(
        count("*").alias("rows"),
        avg("label").alias("observed_share"),
        avg("chance").alias("mean_probability"),
        avg((col("chance") - col("label")) ** 2).alias("brier_score"),
    ).first()
    has_both_classes = metrics.rows and 0 < metrics.observed_share < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="chance")
    return metrics.asDict() | {
        "roc_area": evaluator.evaluate(predictions) if has_both_classes else None
    }
