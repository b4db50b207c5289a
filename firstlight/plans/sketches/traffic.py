"""Daily heavy hitters and lag percentiles, computed in one pass that shuffles only sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_millis,
)

from firstlight.functions import clock
from firstlight.functions.fields import null_if_empty
from firstlight.operators.logs import has_valid_timestamp
from firstlight.schemas import EVENT, STARTUP
from firstlight.sources.tables import read_feeds, read_table

# This many counters keeps the estimation error below 0.1% of the total. A 0.75% threshold thus
# finds every value with a share of at least 1% and none below 0.5%, so fewer than 200 can qualify.
MAX_TRACKED_VALUES = 3000
MIN_REPORTED_SHARE = 0.0075
MAX_REPORTED_VALUES = 200

LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
QUANTILE_ACCURACY = 10_000


def heavy_hitters(events: DataFrame) -> DataFrame:
    """Find the devices, products and pages that account for about 1% or more of a day's events."""

    def aggregate_top_k(name: str, column: Column) -> Column:
        top_k = call_function(
            "approx_top_k", column, lit(MAX_REPORTED_VALUES), lit(MAX_TRACKED_VALUES)
        )
        return struct(
            lit(name).alias("field_name"),
            top_k.cast("array<struct<field_value string, estimate bigint>>").alias(
                "top"
            ),
            count(column).alias("total"),
        )

    fields = {"mid": null_if_empty("mid"), "itemid": col("itemid"), "pgid": col("pgid")}
    return (
        events.filter(has_valid_timestamp())
        .groupBy(clock.epoch_day("ts").alias("day"))
        .agg(
            array(
                *(aggregate_top_k(name, column) for name, column in fields.items())
            ).alias("fields")
        )
        .select(clock.format_day("day").alias("log_date"), inline("fields"))
        .select("log_date", "field_name", inline("top"), "total")
        .filter(col("field_value").isNotNull())
        .filter(col("estimate") >= MIN_REPORTED_SHARE * col("total"))
    )


def heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that account for a disproportionate share of each day's events."""
    return heavy_hitters(read_table(spark, data_dir, "event_logs"))


def lag_quantiles(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Compute approximate percentiles of collector-to-topic lag per feed and day."""

    def compute_lags(feed: str, logs: DataFrame) -> DataFrame:
        return logs.filter(has_valid_timestamp()).select(
            lit(feed).alias("feed"),
            clock.epoch_day("ts").alias("day"),
            (unix_millis("arrived_at") - col("ts")).alias("lag"),
        )

    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        compute_lags(STARTUP, startups)
        .unionByName(compute_lags(EVENT, events))
        .groupBy("feed", "day")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
            F.max("lag").alias("max_ms"),
        )
        .withColumn("day", clock.format_day("day"))
        .withColumnRenamed("day", "log_date")
    )


def arrival_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival lag percentiles, for choosing streaming watermark delays."""
    return lag_quantiles(*read_feeds(spark, data_dir))
