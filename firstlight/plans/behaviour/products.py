"""Product engagement reports: conversion funnel, top products and next-click rankings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    when,
)

from firstlight.functions import clock
from firstlight.operators.logs import (
    EVENT_ORDER,
    SESSION_GAP_MS,
    device_timelines,
    product_actions,
)
from firstlight.operators.ranking import top_per_key
from firstlight.operators.skew import salted_join
from firstlight.schemas import CART, CLICK, COUPON, FAVOR
from firstlight.session import checkpoint
from firstlight.sources.tables import read_table

TOP_ITEMS_PER_AREA = 10
TOP_NEXT_ITEMS = 5

_JOURNEY_KEYS = ["day", "mid", "itemid"]


def journey_steps(events: DataFrame) -> DataFrame:
    """Return each journey's first click and last coupon in one row, plus a row per cart event."""

    def order_key_for(action: str) -> Column:
        return when(col("evid") == action, struct(*EVENT_ORDER))

    return (
        product_actions(events, CLICK, CART, COUPON)
        .groupBy(*_JOURNEY_KEYS, order_key_for(CART).alias("cart"))
        .agg(
            F.min(order_key_for(CLICK)).alias("first_click"),
            F.max(order_key_for(COUPON)).alias("last_coupon"),
        )
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Count daily journeys (device and product) at each funnel stage: click, cart, then coupon.

    A cart event counts if it follows the journey's first click, and completes the journey if it
    also precedes the last coupon. This needs only one pass over the events and a join, not a sort.
    """
    steps = checkpoint(journey_steps(events))
    clicked = steps.filter(col("first_click").isNotNull()).drop("cart")
    cart_events = steps.filter(col("cart").isNotNull()).select(*_JOURNEY_KEYS, "cart")
    carted = (
        salted_join(cart_events, clicked, _JOURNEY_KEYS)
        .filter(col("cart") > col("first_click"))
        .groupBy(*_JOURNEY_KEYS)
        .agg((count_if(col("cart") < col("last_coupon")) > 0).alias("is_complete"))
    )
    return (
        clicked.select("day")
        .unionByName(carted, allowMissingColumns=True)
        .groupBy(clock.format_day("day").alias("log_date"))
        .agg(
            count_if(col("is_complete").isNull()).alias("clicked"),
            count("is_complete").alias("carted"),
            count_if("is_complete").alias("completed"),
        )
        .withColumn("completion_rate", col("completed") / col("clicked"))
    )


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily conversion funnel from click to cart to coupon."""
    return daily_funnel(read_table(spark, data_dir, "event_logs"))


def rank_items_by_area(events: DataFrame, top_n: int = TOP_ITEMS_PER_AREA) -> DataFrame:
    """Rank the top products per day and area by distinct devices, so no one device dominates."""
    metric_actions = {
        "click_devices": CLICK,
        "cart_devices": CART,
        "favor_devices": FAVOR,
    }
    device_counts = (
        product_actions(events, *metric_actions.values())
        .groupBy("day", "area", "itemid", "mid")
        .agg(
            *(
                bool_or(col("evid") == action).alias(name)
                for name, action in metric_actions.items()
            )
        )
        .groupBy("day", "area", "itemid")
        .agg(*(count_if(name).alias(name) for name in metric_actions))
        .filter(col("click_devices") > 0)
    )
    order_by = [*(desc(name) for name in metric_actions), "itemid"]
    return top_per_key(device_counts, ["day", "area"], order_by, top_n).select(
        clock.format_day("day").alias("log_date"),
        "area",
        "place",
        "itemid",
        *metric_actions
    )


def top_items_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most popular products per day and area."""
    return rank_items_by_area(read_table(spark, data_dir, "event_logs"))


def rank_next_clicked_items(
    events: DataFrame, top_n: int = TOP_NEXT_ITEMS
) -> DataFrame:
    """For each product, rank the other products clicked next in a session by distinct devices."""
    is_same_session = col("next.ts") - col("ts") <= SESSION_GAP_MS
    transitions = checkpoint(
        device_timelines(product_actions(events, CLICK), "itemid")
        .filter(is_same_session & (col("next.itemid") != col("itemid")))
        .groupBy("itemid", col("next.itemid").alias("next_itemid"))
        .agg(count_distinct("mid").alias("devices"), count("*").alias("moves"))
    )
    totals = transitions.groupBy("itemid").agg(F.sum("moves").alias("total"))
    order_by = [desc("devices"), desc("moves"), "next_itemid"]
    share = (col("moves") / col("total")).alias("share")
    return (
        top_per_key(transitions, ["itemid"], order_by, top_n)
        .join(totals, "itemid")
        .select("itemid", "place", "next_itemid", "devices", "moves", share)
    )


def items_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five products clicked after each product."""
    return rank_next_clicked_items(read_table(spark, data_dir, "event_logs"))
