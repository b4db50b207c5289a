"""Classify devices as bots or humans with a model trained on manually labelled devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from firstlight.functions import clock
from firstlight.models.behaviour import build_behaviour_features
from firstlight.models.classifier import Classifier
from firstlight.models.evaluation import evaluate_classifier, report_metrics
from firstlight.operators.logs import device_days
from firstlight.session import checkpoint, new_work_folder
from firstlight.sources.files import Folder
from firstlight.sources.tables import read_feeds, read_table

# Labels are scarce and noisy, so regularisation is stronger than the default.
REGULARISATION = 0.1

# Minimum score at which an unlabelled device is classified as a bot.
BOT_THRESHOLD = 0.5


def score_bots(
    startups: DataFrame, events: DataFrame, labels: DataFrame, path: str
) -> DataFrame:
    """Train on the non-holdout labels, save the model to ``path`` and score all devices."""
    folder = Folder(labels.sparkSession, path)
    features = build_behaviour_features(startups, events, "mid")
    split = (
        when(col("is_bot").isNull(), "unlabelled")
        .when(col("holdout"), "holdout")
        .otherwise("train")
    )
    devices = checkpoint(
        features.join(labels, "mid", "left").withColumn("label_use", split)
    )

    training = devices.filter(col("label_use") == "train")
    Classifier.fit(
        training, features.drop("mid").columns, "is_bot", REGULARISATION
    ).save(folder)
    score = Classifier.load(folder).probability().alias("score")
    scored = devices.select("mid", "label_use", "is_bot", score)

    holdout = scored.filter(col("label_use") == "holdout")
    report_metrics(folder, evaluate_classifier(holdout, "score", "is_bot"))
    return scored


def bot_device_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's bot probability so that bots can be excluded from active counts."""
    labels = read_table(spark, data_dir, "device_labels")
    return score_bots(
        *read_feeds(spark, data_dir), labels, new_work_folder(spark, "bot-model")
    )


def count_daily_bots_and_humans(
    startups: DataFrame, scored: DataFrame, threshold: float = BOT_THRESHOLD
) -> DataFrame:
    """Count bot and human devices per day. Labels take precedence over model scores."""
    is_bot = coalesce("is_bot", col("score") >= threshold)
    bots = scored.filter(is_bot).select("mid", lit(True).alias("is_bot"))
    return (
        device_days(startups)
        .join(bots, "mid", "left")
        .groupBy(clock.format_day("day").alias("log_date"))
        .agg(count("*").alias("devices"), count("is_bot").alias("bot_devices"))
        .withColumn("human_devices", col("devices") - col("bot_devices"))
    )


def dau_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices with and without those labelled or classified as bots."""
    startups = read_table(spark, data_dir, "startup_logs")
    return count_daily_bots_and_humans(startups, bot_device_classifier(spark, data_dir))
