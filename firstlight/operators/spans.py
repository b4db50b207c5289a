"""Sessionization: group each device's rows into spans separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from firstlight.functions import clock


def merge_spans(
    spans: DataFrame, gap_ms: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each ``mid``'s spans (``start_ts``, ``end_ts``) that are less than ``gap_ms`` apart.

    A single event is a zero-length span, and the output can be merged again with new rows.
    ``sum_cols`` are summed. Spans that start in the same ``gap_ms`` time bucket always merge, so
    they are pre-aggregated before the shuffle, reducing even a hot device to one row per bucket.
    """
    agg_exprs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    device_window = Window.partitionBy("mid").orderBy("start_ts")
    previous_end = F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("mid", clock.slot("start_ts", gap_ms))
        .agg(*agg_exprs)
        .withColumn("_after_pause", col("start_ts") - previous_end >= gap_ms)
        .withColumn("_span", count_if("_after_pause").over(device_window))
        .groupBy("mid", "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )
