"""Segment devices by activity level and shopping behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, lit, log

from firstlight.functions.fields import fraction_where
from firstlight.operators.logs import messages
from firstlight.schemas import CART, COUPON
from firstlight.session import checkpoint, new_work_folder
from firstlight.sources.tables import read_table

NUM_SEGMENTS = 5
NUM_RESTARTS = 3
FEATURE_COLUMNS = ("log_events", "log_days", "cart_share", "coupon_share")


def _build_shopping_features(events: DataFrame) -> DataFrame:
    return (
        messages(events, "day", "evid")
        .groupBy("mid")
        .agg(
            count("*").alias("event_count"),
            count_distinct("day").alias("active_days"),
            fraction_where(col("evid") == CART).alias("cart_share"),
            fraction_where(col("evid") == COUPON).alias("coupon_share"),
        )
    )


def _with_segment(devices: DataFrame, k: int) -> DataFrame:
    """Add ``segment`` using k-means on standardised features, keeping the lowest-cost restart."""
    if devices.isEmpty():
        return devices.withColumn("segment", lit(0))
    assembled = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="raw"
    ).transform(devices)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    models = (
        KMeans(k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="segment").fit(
            scaled
        )
        for seed in range(NUM_RESTARTS)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(scaled)


def segment_devices(
    events: DataFrame, path: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each device's features and segment, and write centroids and sizes to ``path``."""
    features = checkpoint(_build_shopping_features(events))
    log_features = {"log_events": log("event_count"), "log_days": log("active_days")}
    devices = _with_segment(features.withColumns(log_features), num_segments)
    centroid_cols = [avg(name).alias(name) for name in FEATURE_COLUMNS]
    devices.groupBy("segment").agg(
        count("*").alias("devices"), *centroid_cols
    ).write.parquet(path)
    return devices.select(*features.columns, "segment")


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five segments by activity level and shopping behaviour."""
    events = read_table(spark, data_dir, "event_logs")
    return segment_devices(events, new_work_folder(spark, "segments"))
