"""Windowed aggregations on the event feed: exact counts per action and an online-device gauge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    timestamp_millis,
    unix_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.operators.logs import is_late, is_valid_log
from firstlight.outputs import ARRIVAL_MS
from firstlight.plans.sketches.audiences import SKETCH_BITS
from firstlight.schemas import EVENT, EVENT_SCHEMA
from firstlight.session import alongside
from firstlight.sources.lookups import (
    Extent,
    increment_counters,
    deduplicate_deliveries,
    receipts_table,
    filter_by_batch_keys,
)
from firstlight.sources.store import Changes, Table
from firstlight.sources.tables import read_table
from firstlight.streaming.job import Job
from firstlight.streaming.replay import Replay

COUNT_WINDOW_MS = 10 * clock.MINUTE_MS
GAUGE_WINDOW = "60 minutes"
GAUGE_SLIDE = "15 minutes"

WINDOW_COUNTS = Table(
    "event_window_counts",
    "window_start BIGINT, evid STRING, event_count BIGINT, devices BIGINT, late_events BIGINT",
    day_column=None,
    key=("window_start", "evid"),
    time="window_start",
)
WINDOW_DEVICES = Table(
    "event_window_devices",
    "window_start BIGINT, evid STRING, mid STRING, log_date STRING",
    time="window_start",
)
WINDOW_RECEIPTS = receipts_table("event_window_receipts")
LATE_EVENTS = Table(
    "late_events", EVENT_SCHEMA, day_column=None, key=("log_id",), time=ARRIVAL_MS
)
ONLINE_DEVICES = Table(
    "online_devices",
    "window_start BIGINT, devices BIGINT",
    day_column=None,
    key=("window_start",),
    time="window_start",
)


def _new_window_devices(on_time_events: DataFrame, changes: Changes) -> DataFrame:
    """Store and return the devices not yet counted for each window and action."""
    devices = on_time_events.select(*WINDOW_COUNTS.key, "mid")
    extent = Extent.of(devices, "window_start")
    stored = filter_by_batch_keys(
        extent.stored(changes.store, WINDOW_DEVICES), devices, "mid"
    )
    new_devices = changes.cached(devices.distinct().subtract(stored.drop("log_date")))
    with_log_date = new_devices.withColumn("log_date", clock.log_date("window_start"))
    changes.append(WINDOW_DEVICES, with_log_date, extent.high)
    return new_devices


def _store_late_events(late: DataFrame, changes: Changes) -> None:
    changes.merge(LATE_EVENTS, late.distinct())


def _count_batch(batch: DataFrame, changes: Changes) -> None:
    events = batch.select(
        lit(EVENT).alias("feed"),
        "log_id",
        "arrived_at",
        "mid",
        "evid",
        clock.floor_to_multiple("ts", COUNT_WINDOW_MS).alias("window_start"),
        is_late().alias("late"),
    )
    late = col("late")
    with alongside(_store_late_events, batch.filter(is_late()), changes):
        new_events = deduplicate_deliveries(events, changes, WINDOW_RECEIPTS)
        devices = _new_window_devices(new_events.filter(~late), changes)
        deltas = new_events.select(
            *WINDOW_COUNTS.key,
            (~late).cast("int").alias("event_count"),
            late.cast("int").alias("late_events"),
        ).unionByName(
            devices.select(*WINDOW_COUNTS.key, lit(1).alias("devices")),
            allowMissingColumns=True,
        )
        increment_counters(changes, WINDOW_COUNTS, deltas)


def start_window_counts(events: DataFrame, job: Job) -> StreamingQuery:
    """Maintain exact event and distinct device counts per ten-minute window and action.

    Late events go to ``LATE_EVENTS``.
    """
    return job.start_on_feed(
        "window-counts", events, events.filter(is_valid_log()), _count_batch
    )


def event_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and devices per action in ten-minute tumbling windows to monitor live traffic.

    Events that arrive over an hour late are stored and counted separately, as ``late_events``.
    """
    store = Replay(read_table(spark, data_dir, "event_logs")).run(start_window_counts)
    return store.read(WINDOW_COUNTS)


def start_online_gauge(
    events: DataFrame, job: Job, forget_after: str | None = None
) -> StreamingQuery:
    """Estimate distinct devices over a one-hour window that slides every 15 minutes.

    State is one HyperLogLog sketch per window, at most 3 MB per day, so by default it is never
    evicted and the result does not depend on read order. ``forget_after`` (such as ``"2 days"``)
    sets a watermark that evicts older windows and drops rows that belong to them.
    """
    on_time = events.filter(is_valid_log() & ~is_late()).withColumn(
        "time", timestamp_millis("ts")
    )
    if forget_after:
        on_time = on_time.withWatermark("time", forget_after)
    gauge = (
        on_time.groupBy(window("time", GAUGE_WINDOW, GAUGE_SLIDE))
        .agg(hll_sketch_estimate(hll_sketch_agg("mid", SKETCH_BITS)).alias("devices"))
        .select(unix_millis("window.start").alias("window_start"), "devices")
    )
    return job.start_on_feed(
        "online-gauge",
        events,
        gauge,
        lambda batch, changes: changes.merge(ONLINE_DEVICES, batch),
    )


def online_devices_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of devices active in the past hour, refreshed every 15 minutes."""
    events = read_table(spark, data_dir, "event_logs").select("mid", "ts", "arrived_at")
    return Replay(events).run(start_online_gauge).read(ONLINE_DEVICES)
