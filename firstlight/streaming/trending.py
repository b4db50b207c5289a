"""Rank products by hour-over-hour growth in distinct viewers.

The state store tracks which devices viewed each product in recent hours. Each batch adds its new
viewers to a count per hour and product, and the ranking is computed from those counts alone.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.operators.logs import (
    ALLOWED_DELAY_MS,
    is_late,
    is_product_action,
    product_actions,
)
from firstlight.operators.ranking import top_per_key
from firstlight.schemas import CLICK
from firstlight.sources.lookups import Extent, increment_counters, apply_diff
from firstlight.sources.store import Changes, Table
from firstlight.sources.tables import read_table
from firstlight.streaming.firsts import WatermarkDeduplicator
from firstlight.streaming.job import Job, with_unusable
from firstlight.streaming.replay import Replay

TOP_TRENDING_ITEMS = 5

VIEWERS = Table(
    "item_viewers",
    "hour_start BIGINT, itemid BIGINT, mid STRING, log_date STRING",
    key=("hour_start", "itemid", "mid"),
)
AUDIENCES = Table(
    "item_audiences",
    "hour_start BIGINT, itemid BIGINT, devices BIGINT",
    day_column=None,
    key=("hour_start", "itemid"),
    time="hour_start",
)
TRENDING_RANKING = Table(
    "trending_chart",
    "hour_start BIGINT, place INT, itemid BIGINT, devices BIGINT, previous_devices BIGINT, "
    "gain BIGINT",
    day_column=None,
    key=("hour_start", "place"),
    time="hour_start",
)

_VIEW_DEDUPLICATOR = WatermarkDeduplicator(
    VIEWERS, VIEWERS.key, period=lambda: col("hour_start"), memory="4 hours"
)


def start_trending(events: DataFrame, job: Job) -> StreamingQuery:
    """Maintain the hourly ranking, deleting entries that a delayed click invalidates."""
    view_cols = [
        clock.floor_to_multiple("ts", clock.HOUR_MS).alias("hour_start"),
        "itemid",
        "mid",
        clock.log_date("ts").alias("log_date"),
        "ts",
        "arrived_at",
    ]
    clicks = product_actions(events.filter(~is_late()), CLICK)
    inputs = with_unusable("trending", events, is_product_action(CLICK) & ~is_late())
    stream = _VIEW_DEDUPLICATOR.follow(
        clicks.select(*view_cols), job, inputs.select(*view_cols, "unusable")
    )
    return job.start_on_feed("trending", events, stream, _update_ranking)


def trending_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per hour by hour-over-hour audience growth.

    A product's audience is the distinct devices that clicked it, so one device cannot inflate it.
    """
    events = read_table(spark, data_dir, "event_logs")
    events = events.select("log_id", "mid", "evid", "itemid", "ts", "arrived_at")
    return Replay(events).run(start_trending).read(TRENDING_RANKING)


def _update_ranking(batch: DataFrame, changes: Changes) -> None:
    viewers = _VIEW_DEDUPLICATOR.save(batch, changes).as_counts(
        AUDIENCES.key, "devices"
    )
    deltas = changes.cached(_sum_audiences(viewers).filter(col("devices") != 0))
    extent = Extent.of(deltas, "hour_start")
    if not extent.rows:
        return
    _add_to_audiences(deltas, extent, changes)

    # A click affects the ranking for its own hour and the next, and each needs a one-hour lookback.
    hours = extent.widened(after=clock.HOUR_MS)
    stored_counts = hours.widened(before=clock.HOUR_MS).stored(changes.store, AUDIENCES)
    ranking = _rank_by_growth(stored_counts.unionByName(deltas)).filter(
        hours.holds("hour_start")
    )
    apply_diff(
        changes,
        TRENDING_RANKING,
        hours.stored(changes.store, TRENDING_RANKING),
        ranking,
    )


def _add_to_audiences(deltas: DataFrame, extent: Extent, changes: Changes) -> None:
    """Apply ``deltas`` to the stored audience counts.

    Hours that open and close within one batch go to separate files that later batches can skip.
    An out-of-order click for such an hour is still added to its count.
    """
    files = changes.store.files(AUDIENCES, since=extent.low)
    first_new = max((file.until + 1 for file in files), default=extent.low)
    last_closed = extent.high - ALLOWED_DELAY_MS - clock.HOUR_MS
    if first_new <= last_closed:
        is_complete = col("hour_start").between(first_new, last_closed)
        changes.append(AUDIENCES, deltas.filter(is_complete), until=last_closed)
        deltas = deltas.filter(~is_complete)
    increment_counters(changes, AUDIENCES, deltas)


def _sum_audiences(audiences: DataFrame) -> DataFrame:
    return audiences.groupBy(*AUDIENCES.key).agg(F.sum("devices").alias("devices"))


def _rank_by_growth(audiences: DataFrame) -> DataFrame:
    previous_hour = (
        Window.partitionBy("itemid")
        .orderBy("hour_start")
        .rangeBetween(-clock.HOUR_MS, -1)
    )
    gains = (
        _sum_audiences(audiences)
        .withColumn(
            "previous_devices", zeroifnull(F.sum("devices").over(previous_hour))
        )
        .withColumn("gain", col("devices") - col("previous_devices"))
        .filter(col("gain") > 0)
    )
    order_by = [desc("gain"), desc("devices"), "itemid"]
    return top_per_key(gains, ["hour_start"], order_by, TOP_TRENDING_ITEMS)
