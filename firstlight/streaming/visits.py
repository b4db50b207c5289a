"""Sessionization and first-event matching on the combined launch and event streams."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.operators.logs import EVENT_ORDER, SESSION_GAP_MS, is_late
from firstlight.operators.spans import merge_spans
from firstlight.outputs import ARRIVAL_MS
from firstlight.schemas import EVENT, STARTUP
from firstlight.session import alongside
from firstlight.sources.lookups import (
    Extent,
    deduplicate_deliveries,
    receipts_table,
    apply_diff,
    filter_by_batch_keys,
)
from firstlight.sources.store import Changes, Table
from firstlight.sources.tables import read_feeds
from firstlight.streaming.job import Job, Step
from firstlight.streaming.replay import Replay

FIRST_EVENT_WAIT_MS = 10 * clock.MINUTE_MS

_FEED_COLUMNS = ("log_id", "mid", "ts", "arrived_at")

LATE_ROWS = Table(
    "late_rows",
    "job STRING, feed STRING, log_id BIGINT, mid STRING, evid STRING, ts BIGINT, "
    "arrived_at TIMESTAMP",
    day_column="job",
    key=("job", "feed", "log_id"),
    time=ARRIVAL_MS,
)
# Partitioned by end date, so open sessions are always in the latest files.
SESSIONS = Table(
    "sessions",
    "mid STRING, start_ts BIGINT, end_ts BIGINT, launches BIGINT, event_count BIGINT, "
    "end_date STRING",
    day_column="end_date",
    key=("mid", "start_ts", "end_ts"),
    time="end_ts",
)
SESSION_RECEIPTS = receipts_table("session_receipts")
FIRST_EVENTS = Table(
    "first_events",
    "log_id BIGINT, mid STRING, ts BIGINT, event_log_id BIGINT, evid STRING, wait_ms BIGINT, "
    "log_date STRING",
    key=("mid", "ts", "log_id"),
    time="ts",
)
MATCHABLE_EVENTS = Table(
    "matchable_events",
    "log_id BIGINT, mid STRING, ts BIGINT, evid STRING, log_date STRING",
    time="ts",
)


def union_feeds(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Union launches and events, tagging each row with its source in ``feed``."""
    return events.withColumn("feed", lit(EVENT)).unionByName(
        launches.withColumn("feed", lit(STARTUP)), allowMissingColumns=True
    )


def feed_counters() -> list[Column]:
    """Return 0/1 indicator columns ``launches`` and ``event_count`` for ``union_feeds`` rows."""
    counters = {"launches": STARTUP, "event_count": EVENT}
    return [
        (col("feed") == feed).cast("bigint").alias(name)
        for name, feed in counters.items()
    ]


def start_sessions(
    launches: DataFrame, events: DataFrame, job: Job, also: Step | None = None
) -> StreamingQuery:
    """Maintain a table of sessions with a 30-minute inactivity gap, including open sessions.

    The table serves as the state: each batch is merged into the stored sessions close to it in
    time, so a delayed row can extend a session or merge two. The optional step ``also`` receives
    the same on-time rows of both feeds, which avoids a second read.
    """

    def run_both_steps(batch: DataFrame, changes: Changes) -> None:
        with alongside(also, batch, changes):
            _extend_sessions(batch, changes)

    step = run_both_steps if also else _extend_sessions
    return _start_combined_stream("sessions", launches, events, job, step)


def device_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's launches and events with a 30-minute inactivity gap.

    Returns one row per session, open or closed. Rows over an hour late go to ``LATE_ROWS``.
    """
    return (
        _replay_feeds(spark, data_dir)
        .run(start_sessions)
        .read(SESSIONS)
        .drop("end_date")
    )


def match_first_events(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Join each launch to its device's first event within the next ten minutes, if any.

    Time is bucketed into slots as long as the maximum wait, so the match is either in the launch's
    slot or the first event of the next. Rows are pre-aggregated to one per millisecond, which
    bounds the size of a slot however active the device is.
    """
    slot = clock.slot("ts", FIRST_EVENT_WAIT_MS)
    candidates = events.select(
        "mid", slot.alias("slot"), "ts", struct(*EVENT_ORDER, "evid").alias("event")
    )
    # Replicate each event into the previous slot, where they all share the boundary timestamp.
    lookahead = candidates.withColumns(
        {"slot": slot - 1, "ts": slot * FIRST_EVENT_WAIT_MS}
    )
    launch_markers = launches.select(
        "mid", slot.alias("slot"), "ts", lit(True).alias("is_asked")
    )
    desc_window = Window.partitionBy("mid", "slot").orderBy(desc("ts"))
    matches = (
        candidates.union(lookahead)
        .unionByName(launch_markers, allowMissingColumns=True)
        .groupBy("mid", "slot", "ts")
        .agg(F.min("event").alias("event"), F.max("is_asked").alias("is_asked"))
        .withColumn("event", F.min("event").over(desc_window))
        .filter(col("is_asked") & (col("event.ts") - col("ts") <= FIRST_EVENT_WAIT_MS))
        .select("mid", "ts", "event")
    )
    return launches.join(matches, ["mid", "ts"], "left").select(
        *launches.columns,
        col("event.log_id").alias("event_log_id"),
        "event.evid",
        (col("event.ts") - col("ts")).alias("wait_ms"),
    )


def start_first_events(
    launches: DataFrame, events: DataFrame, job: Job
) -> StreamingQuery:
    """Maintain a table of launches and their first events, regardless of arrival order.

    A launch is written immediately and updated when a matching event, or an earlier one, arrives.
    """
    return _start_combined_stream("first-events", launches, events, job, _match_batch)


def startup_first_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch's first event and wait time, or nulls if none is within ten minutes."""
    store = _replay_feeds(spark, data_dir).run(start_first_events)
    return store.read(FIRST_EVENTS).drop("log_date")


def _start_combined_stream(
    name: str, launches: DataFrame, events: DataFrame, job: Job, step: Step
) -> StreamingQuery:
    """Run ``step`` on the on-time rows of both feeds and upsert late rows into ``LATE_ROWS``."""

    def store_late_rows(late_rows: DataFrame, changes: Changes) -> None:
        changes.merge(LATE_ROWS, late_rows.withColumn("job", lit(name)).distinct())

    def process_batch(batch: DataFrame, changes: Changes) -> None:
        with alongside(store_late_rows, batch.filter(is_late()), changes):
            step(batch.filter(~is_late()), changes)

    combined = union_feeds(launches, events)
    return job.start_on_columns(
        name, combined, ["feed", *_FEED_COLUMNS, "evid"], process_batch
    )


def _replay_feeds(spark: SparkSession, data_dir: str) -> Replay:
    launches, events = read_feeds(spark, data_dir)
    return Replay(
        launches.select(*_FEED_COLUMNS), events.select(*_FEED_COLUMNS, "evid")
    )


def _extend_sessions(batch: DataFrame, changes: Changes) -> None:
    new_rows = deduplicate_deliveries(batch.drop("evid"), changes, SESSION_RECEIPTS)
    extent = Extent.of(new_rows)
    if not extent.rows:
        return
    # A row can only join a session that ends after its timestamp minus the gap (no upper bound).
    lookup_range = extent.widened(before=SESSION_GAP_MS).open_ended()
    stored = filter_by_batch_keys(
        lookup_range.stored(changes.store, SESSIONS), new_rows, "mid"
    )
    new_spans = new_rows.select(
        "mid", col("ts").alias("start_ts"), col("ts").alias("end_ts"), *feed_counters()
    )
    spans = new_spans.unionByName(stored.drop("end_date"))
    merged = merge_spans(spans, SESSION_GAP_MS, ["launches", "event_count"])
    apply_diff(
        changes,
        SESSIONS,
        stored,
        merged.withColumn("end_date", clock.log_date("end_ts")),
    )


def _match_batch(batch: DataFrame, changes: Changes) -> None:
    rows = batch.withColumn("log_date", clock.log_date("ts"))
    extent = Extent.of(rows)
    if not extent.rows:
        return
    new_events = rows.filter(col("feed") == EVENT).select(MATCHABLE_EVENTS.columns)
    changes.append(MATCHABLE_EVENTS, new_events, extent.high)

    def look_up(table: Table, lookup_range: Extent) -> DataFrame:
        return filter_by_batch_keys(
            lookup_range.stored(changes.store, table), rows, "mid"
        )

    # The batch can only affect launches that were still waiting as of its minimum timestamp.
    wait_end_ts = col("ts") + coalesce("wait_ms", lit(FIRST_EVENT_WAIT_MS))
    recent_launches = look_up(FIRST_EVENTS, extent.widened(before=FIRST_EVENT_WAIT_MS))
    stored = recent_launches.filter(wait_end_ts >= extent.low)
    events = look_up(MATCHABLE_EVENTS, extent.widened(after=FIRST_EVENT_WAIT_MS)).union(
        new_events
    )
    columns = [*FIRST_EVENTS.key, "log_date"]
    launches = (
        rows.filter(col("feed") == STARTUP)
        .select(*columns)
        .union(stored.select(*columns))
    )
    apply_diff(changes, FIRST_EVENTS, stored, match_first_events(launches, events))
