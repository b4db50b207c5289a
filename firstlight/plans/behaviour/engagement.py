"""Engagement reports that combine events with their preceding launches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit, zeroifnull

from firstlight.functions import clock
from firstlight.functions.fields import fraction_where
from firstlight.operators.logs import (
    EVENT_ORDER,
    select_message_rows,
    messages,
    filter_valid_logs,
)
from firstlight.operators.ordered import asof_join
from firstlight.schemas import CART
from firstlight.sources.tables import read_feeds

LAUNCH_LOOKBACK_MS = clock.DAY_MS


def _with_launch(startups: DataFrame, events: DataFrame) -> DataFrame:
    launch_rows = select_message_rows(startups, "ch", "vs")
    event_rows = select_message_rows(events, "evid")
    return asof_join(
        event_rows, launch_rows, "mid", EVENT_ORDER, "launch", LAUNCH_LOOKBACK_MS
    )


def attribute_events(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich events with the channel and version of the device's latest launch within a day."""
    return _with_launch(startups, events).select(
        "log_id",
        "mid",
        "evid",
        "ts",
        col("launch.log_id").alias("startup_log_id"),
        "launch.ch",
        "launch.vs",
        (col("ts") - col("launch.ts")).alias("since_launch_ms"),
    )


def events_with_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events enriched with the channel and app version of the preceding launch."""
    return attribute_events(*read_feeds(spark, data_dir))


def engagement_by_channel(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Compute launch, bounce, add-to-cart and visit metrics per channel and version."""
    visits = (
        _with_launch(startups, events)
        .filter(col("launch").isNotNull())
        .groupBy("launch.log_id", "launch.ch", "launch.vs")
        .agg(
            count("*").alias("events"),
            bool_or(col("evid") == CART).alias("carted"),
            F.max(col("ts") - col("launch.ts")).alias("visit_ms"),
        )
    )
    # Aggregate the union of launches and visits to avoid a join on the launch ID.
    launch_count = count_if(col("events").isNull())
    return (
        messages(startups, "ch", "vs")
        .unionByName(visits, allowMissingColumns=True)
        .groupBy("ch", "vs")
        .agg(
            launch_count.alias("launches"),
            (launch_count - count("events")).alias("bounces"),
            count_if("carted").alias("cart_launches"),
            zeroifnull(F.sum("events")).alias("event_count"),
            avg("visit_ms").alias("mean_visit_ms"),
        )
    )


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post-launch engagement by channel and app version."""
    return engagement_by_channel(*read_feeds(spark, data_dir))


def launch_coverage(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Count each day's devices that appear in only the launch feed, only the event feed or both."""
    activity = (
        filter_valid_logs(startups)
        .select("day", "mid", lit(True).alias("is_launch"))
        .unionByName(
            filter_valid_logs(events).select(
                "day", "mid", lit(False).alias("is_launch")
            )
        )
    )
    has_launch = col("launched")
    has_event = col("acted")
    return (
        activity.groupBy("day", "mid")
        .agg(
            bool_or("is_launch").alias("launched"),
            bool_or(~col("is_launch")).alias("acted"),
        )
        .groupBy(clock.format_day("day").alias("log_date"))
        .agg(
            count_if(~has_event).alias("startup_only"),
            count_if(~has_launch).alias("event_only"),
            count_if(has_launch & has_event).alias("in_both"),
            fraction_where(~has_launch).alias("missed_share"),
        )
    )


def active_without_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many active devices are missed by launch-based DAU."""
    return launch_coverage(*read_feeds(spark, data_dir))
