"""The end-to-end pipeline in one application: collect requests, then consume the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.plans.actives.hourly import hourly_from_detail
from firstlight.schemas import EVENT, STARTUP
from firstlight.sources.feeds import TOPIC_SCHEME, read_feed
from firstlight.sources.lookups import (
    increment_counters,
    deduplicate_deliveries,
    receipts_table,
)
from firstlight.sources.store import Changes, Store, Table
from firstlight.sources.tables import read_for_parsing
from firstlight.streaming import coupon_abuse, visits
from firstlight.streaming.collector import Collector, build_replay_collector
from firstlight.streaming.job import Job
from firstlight.streaming.recorder import EARLIEST_DETAIL, record_topic
from firstlight.streaming.replay import Replay, split_by_arrival

# Launch and event counts per device and minute, used to enrich alerts.
MINUTE_ACTIVITY = Table(
    "minute_activity",
    "mid STRING, minute BIGINT, log_date STRING, launches BIGINT, event_count BIGINT",
    key=("mid", "minute", "log_date"),
    time="minute",
)
ACTIVITY_RECEIPTS = receipts_table("activity_receipts")


def start_system(collector: Collector, job: Job) -> list[StreamingQuery]:
    """Start the collector, then the recorder on its startup topic. Return both queries in order.

    Request files can arrive out of timestamp order, so the recorder keeps the earliest launch.
    """
    collector_query = collector.start(job.store.spark)
    topic = collector.address(STARTUP)
    return [
        collector_query,
        record_topic(topic, job, collector.time_zone, "earliest", rule="earliest"),
    ]


def start_event_side(collector: Collector, job: Job) -> list[StreamingQuery]:
    """Start the collector, then the session and coupon alert jobs that consume its two topics."""
    spark = job.store.spark
    collector_query = collector.start(spark)
    launches, events = (
        read_feed(spark, name, TOPIC_SCHEME + collector.address(name), job.checkpoint)
        for name in (STARTUP, EVENT)
    )
    return [
        collector_query,
        visits.start_sessions(
            launches, events, job.part("sessions"), also=_count_activity
        ),
        coupon_abuse.start_coupon_alerts(events, job.part("alerts")),
    ]


def sessions_and_alerts(store: Store) -> DataFrame:
    """Return the union of stored sessions and alerts, each with its launch and event counts."""
    counters = ("launches", "event_count")
    sessions = store.read(visits.SESSIONS).select(
        lit("session").alias("kind"), "mid", "start_ts", "end_ts", *counters
    )
    start = col("window_start")
    alerts = (
        store.read(coupon_abuse.ALERTS)
        .withColumn("minute", coupon_abuse.explode_window_minutes(start))
        .join(store.read(MINUTE_ACTIVITY), ["mid", "minute"])
        .groupBy("mid", start)
        .agg(*(F.sum(name).alias(name) for name in counters))
    )
    end = start + coupon_abuse.WINDOW_MINUTES * clock.MINUTE_MS
    return sessions.union(alerts.select(lit("alert"), "mid", start, end, *counters))


def requests_to_hourly_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw requests to active device counts per day and hour."""
    replay = Replay(read_for_parsing(spark, data_dir, "log_requests"))
    store = replay.run(
        lambda _, job: start_system(build_replay_collector(replay), job)[-1],
        split_by_arrival(replay.feeds, "received_at"),
    )
    return hourly_from_detail(store.read(EARLIEST_DETAIL))


def requests_to_sessions_and_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event pipeline from raw requests to device sessions and coupon alerts."""
    replay = Replay(read_for_parsing(spark, data_dir, "log_requests"))
    collector = build_replay_collector(replay)
    store = replay.run(
        lambda _, job: start_event_side(collector, job),
        split_by_arrival(replay.feeds, "received_at", pieces=2),
    )
    collector.check_delivery(spark)
    return sessions_and_alerts(store)


def _count_activity(batch: DataFrame, changes: Changes) -> None:
    increments = deduplicate_deliveries(
        batch.drop("evid"), changes, ACTIVITY_RECEIPTS
    ).select(
        "mid",
        clock.floor_to_multiple("ts", clock.MINUTE_MS).alias("minute"),
        clock.log_date("ts").alias("log_date"),
        *visits.feed_counters(),
    )
    increment_counters(changes, MINUTE_ACTIVITY, increments)
