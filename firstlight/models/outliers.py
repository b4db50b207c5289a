"""Rank each day's most anomalous devices with unsupervised outlier detection.

Normal behaviour is modelled by the mean and covariance of the device-day features, and the anomaly
score is the Mahalanobis distance. This also detects unusual combinations of normal values, such as
many accounts with few launches.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    desc,
    expm1,
    greatest,
    lit,
    percentile_approx,
    rint,
    sqrt,
    when,
)

from firstlight.functions import clock
from firstlight.functions.fields import weighted_sum
from firstlight.models.behaviour import build_behaviour_features
from firstlight.models.classifier import MODEL_FILE
from firstlight.models.evaluation import save_json
from firstlight.operators.moments import inner_products
from firstlight.operators.ranking import top_per_key
from firstlight.session import new_work_folder
from firstlight.sources.files import Folder
from firstlight.sources.tables import read_feeds

OUTLIERS_PER_DAY = 20

# The model is refitted on this fraction of the rows so that abuse does not bias the baseline.
INLIER_FRACTION = 0.95

# Added to every variance so that a near-constant feature cannot dominate the distance.
MIN_VARIANCE = 0.003


@dataclass(frozen=True)
class Norm:
    """The mean vector and precision (inverse covariance) matrix of a set of feature columns."""

    features: list[str]
    means: list[float]
    precision: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Norm":
        """Estimate the means and the precision matrix in a single aggregation."""
        gram_matrix = inner_products(df.select(lit(1.0), *features))
        moments = gram_matrix / max(gram_matrix[0, 0], 1)
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)
        precision = np.linalg.inv(covariance + MIN_VARIANCE * np.eye(len(features)))
        return cls(list(features), means.tolist(), precision.tolist())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (Mahalanobis distance) and ``reason`` (the top contributing feature)."""
        offsets = {
            f"{name}_offset": col(name) - mean
            for name, mean in zip(self.features, self.means, strict=True)
        }
        terms = {
            f"{name}_part": col(name) * weighted_sum(offsets, weights)
            for name, weights in zip(offsets, self.precision, strict=True)
        }
        top_index = (array_position(array(*terms), greatest(*terms)) - 1).cast("int")
        direction = when(array(*offsets)[top_index] > 0, "high ").otherwise("low ")
        return (
            df.withColumns(offsets)
            .withColumns(terms)
            .select(
                *df.columns,
                sqrt(F.abs(sum(map(col, terms)))).alias("score"),
                concat(direction, lit(self.features)[top_index]).alias("reason"),
            )
        )


def detect_outlier_devices(
    startups: DataFrame, events: DataFrame, path: str, places: int = OUTLIERS_PER_DAY
) -> DataFrame:
    """Return each day's top ``places`` outliers with reasons, and save the model to ``path``."""
    device_days = build_behaviour_features(startups, events, "day", "mid")
    features = device_days.drop("day", "mid").columns

    initial_scores = Norm.fit(device_days, features).score(device_days)
    threshold = initial_scores.agg(percentile_approx("score", INLIER_FRACTION)).first()[
        0
    ]
    model = Norm.fit(initial_scores.filter(col("score") <= lit(threshold)), features)
    save_json(Folder(events.sparkSession, path), MODEL_FILE, asdict(model))

    def to_raw_count(log_col: str) -> Column:
        return rint(expm1(log_col)).cast("bigint")

    return top_per_key(
        model.score(device_days), ["day"], [desc("score"), "mid"], places
    ).select(
        clock.format_day("day").alias("log_date"),
        "place",
        "mid",
        "score",
        "reason",
        to_raw_count("log_launches").alias("launches"),
        to_raw_count("log_events").alias("event_count"),
        to_raw_count("log_accounts").alias("accounts"),
    )


def unusual_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 outlier devices, to detect abuse that no rule or label covers."""
    return detect_outlier_devices(
        *read_feeds(spark, data_dir), new_work_folder(spark, "outlier-model")
    )
