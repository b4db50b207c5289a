"""Alerts on devices that claim coupons under multiple accounts without viewing a product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.functions.fields import null_if_empty
from firstlight.operators.logs import is_late, is_valid_log
from firstlight.operators.skew import salted_join
from firstlight.schemas import CLICK, COUPON
from firstlight.sources.lookups import Extent, apply_diff, filter_by_batch_keys
from firstlight.sources.store import Changes, Table
from firstlight.sources.tables import read_table
from firstlight.streaming.job import Job
from firstlight.streaming.replay import Replay

WINDOW_MINUTES = 5
MIN_ACCOUNTS = 3

_EVENT_COLUMNS = ("log_id", "mid", "uid", "evid", "itemid", "ts", "arrived_at")

# Offset between the first and last minute of a window.
_WINDOW_LOOKBACK_MS = (WINDOW_MINUTES - 1) * clock.MINUTE_MS

ALERTS = Table(
    "coupon_alerts",
    "mid STRING, window_start BIGINT, accounts BIGINT, coupons BIGINT, coupon_items BIGINT",
    day_column=None,
    key=("mid", "window_start"),
    time="window_start",
)
# One row per coupon claim, plus one with a null ``claim`` per minute in which a device clicked.
EVIDENCE = Table(
    "coupon_evidence",
    "mid STRING, minute BIGINT, claim BIGINT, uid STRING, itemid BIGINT, log_date STRING",
    time="minute",
)


def _extract_evidence(events: DataFrame) -> DataFrame:
    is_claim = col("evid") == COUPON
    return events.filter(
        is_valid_log() & ~is_late() & col("evid").isin(COUPON, CLICK)
    ).select(
        "mid",
        clock.floor_to_multiple("ts", clock.MINUTE_MS).alias("minute"),
        when(is_claim, col("log_id")).alias("claim"),
        when(is_claim, null_if_empty("uid")).alias("uid"),
        when(is_claim, col("itemid")).alias("itemid"),
        clock.log_date("ts").alias("log_date"),
    )


def explode_window_minutes(window_start: Column) -> Column:
    """Generate one row per minute of the window beginning at ``window_start``."""
    return explode(
        sequence(window_start, window_start + _WINDOW_LOOKBACK_MS, lit(clock.MINUTE_MS))
    )


def _find_candidate_windows(evidence: DataFrame) -> DataFrame:
    """Find windows with multiple accounts and no clicks, using small per-minute aggregates."""
    uid_hash = when(col("uid").isNotNull(), xxhash64("uid"))
    agg_exprs = [
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        bool_or("browsed").alias("browsed"),
    ]
    return (
        evidence.withColumns(
            {"lowest": uid_hash, "highest": uid_hash, "browsed": isnull("claim")}
        )
        .groupBy("mid", "minute")
        .agg(*agg_exprs)
        .withColumn(
            "window_start", explode_window_minutes(col("minute") - _WINDOW_LOOKBACK_MS)
        )
        .groupBy(*ALERTS.key)
        .agg(*agg_exprs)
        .filter(~col("browsed") & (col("lowest") != col("highest")))
        .select(*ALERTS.key)
    )


def _find_alerts(evidence: DataFrame) -> DataFrame:
    """Compute alerts from distinct counts, so duplicate evidence does not affect the result."""
    candidates = _find_candidate_windows(evidence).withColumn(
        "minute", explode_window_minutes(col("window_start"))
    )
    claims = evidence.filter(col("claim").isNotNull()).drop("log_date")
    return (
        salted_join(claims, candidates, ["mid", "minute"])
        .groupBy(*ALERTS.key)
        .agg(
            count_distinct("uid").alias("accounts"),
            count_distinct("claim").alias("coupons"),
            count_distinct("itemid").alias("coupon_items"),
        )
        .filter(col("accounts") >= MIN_ACCOUNTS)
    )


def _update_alerts(batch: DataFrame, changes: Changes) -> None:
    new_evidence = changes.cached(_extract_evidence(batch).distinct())
    extent = Extent.of(new_evidence, "minute")
    if not extent.rows:
        return
    changes.append(EVIDENCE, new_evidence, extent.high)
    window_extent = extent.widened(before=_WINDOW_LOOKBACK_MS)
    stored_evidence = window_extent.widened(after=_WINDOW_LOOKBACK_MS).stored(
        changes.store, EVIDENCE
    )
    evidence = changes.cached(
        filter_by_batch_keys(stored_evidence, new_evidence, "mid").unionByName(
            new_evidence
        )
    )
    stored_alerts = filter_by_batch_keys(
        window_extent.stored(changes.store, ALERTS), new_evidence, "mid"
    )
    apply_diff(
        changes,
        ALERTS,
        stored_alerts,
        _find_alerts(evidence).filter(window_extent.holds("window_start")),
    )


def start_coupon_alerts(events: DataFrame, job: Job) -> StreamingQuery:
    """Maintain one alert per device and sliding five-minute window with 3+ accounts and no clicks.

    An alert is emitted once a claim reaches the threshold, and retracted by a delayed click.
    """
    return job.start_on_columns("coupon-alerts", events, _EVENT_COLUMNS, _update_alerts)


def coupon_abuse_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that claim coupons under 3+ accounts in five minutes without viewing a product.

    Returns one row per device and window. Windows slide by a minute, so a burst can match five.
    """
    events = read_table(spark, data_dir, "event_logs").select(*_EVENT_COLUMNS)
    return Replay(events).run(start_coupon_alerts).read(ALERTS)
