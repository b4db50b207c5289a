"""Track daily active devices from the launch feed, with a lateness limit or with live counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, unix_date, unix_millis
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.operators.dedup import valid_dated_launches
from firstlight.operators.logs import ARRIVAL_ORDER
from firstlight.operators.parsing import add_log_date_hour
from firstlight.outputs import ARRIVAL_MS, DETAIL
from firstlight.schemas import DEVICE_DAY, LAUNCH_SCHEMA
from firstlight.sources.lookups import increment_counters
from firstlight.sources.store import Changes, Store, Table
from firstlight.sources.tables import read_table
from firstlight.streaming.firsts import Deduplicator, WatermarkDeduplicator
from firstlight.streaming.job import Job, with_unusable
from firstlight.streaming.replay import Replay

LATE_LAUNCHES = Table(
    "late_launches",
    f"{LAUNCH_SCHEMA}, log_date STRING",
    None,
    key=("log_id",),
    time=ARRIVAL_MS,
)
LIVE_COUNTS = Table(
    "live_counts",
    "log_date STRING, log_hour STRING, area STRING, devices BIGINT",
    key=("log_date", "log_hour", "area"),
)


def start_late_limit(
    launches: DataFrame, job: Job, time_zone: str = clock.UTC, max_days_late: int = 1
) -> StreamingQuery:
    """Record daily active devices, routing late launches to a separate table.

    A launch is late if it arrives more than ``max_days_late`` days after its event date. Days that
    can no longer receive launches are evicted from the state store and can be expired.
    """
    arrival_day = clock.epoch_day(unix_millis("arrived_at"), time_zone)
    is_late = arrival_day - clock.epoch_day("ts", time_zone) > max_days_late
    deduplicator = WatermarkDeduplicator(
        DETAIL,
        DEVICE_DAY,
        ARRIVAL_ORDER,
        period=_day_start_ms,
        memory=f"{max_days_late + 2} days",
    )

    def process_batch(batch: DataFrame, changes: Changes) -> None:
        deduplicator.save(batch.filter(~is_late.eqNullSafe(True)), changes)
        changes.merge(
            LATE_LAUNCHES,
            batch.filter(is_late).select(LATE_LAUNCHES.columns).distinct(),
        )

    dated_df = _with_batch_start(launches, job, time_zone)
    # Pass on-time, late and invalid rows to process_batch in a single scan.
    input_df = with_unusable("late-limit", launches, is_late.isNotNull())
    input_df = add_log_date_hour(input_df, time_zone).withColumn(
        "batch_start", clock.batch_start(job.pace.interval_seconds)
    )
    stream = deduplicator.follow(dated_df.filter(~is_late), job, input_df)
    return job.start_on_feed("late-limit", launches, stream, process_batch)


def summarize_late_launches(store: Store) -> DataFrame:
    """Count recorded devices, late launches and devices seen only in late launches, per day."""
    recorded_df = store.read(DETAIL).select(*DEVICE_DAY, lit(False).alias("late"))
    late_df = store.read(LATE_LAUNCHES).select(*DEVICE_DAY, lit(True).alias("late"))
    return (
        recorded_df.unionByName(late_df)
        .groupBy(*DEVICE_DAY)
        .agg(count_if("late").alias("late_rows"), bool_and("late").alias("lost"))
        .groupBy("log_date")
        .agg(
            count_if(~col("lost")).alias("devices"),
            F.sum("late_rows").alias("late_rows"),
            count_if("lost").alias("lost_devices"),
        )
    )


def dau_stream_late_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay launches with a one-day lateness limit and report the data lost by bounding state.

    Return one row per day with counts of recorded devices, late launches and missed devices.
    """
    return summarize_late_launches(
        Replay(read_table(spark, data_dir, "startup_logs")).run(start_late_limit)
    )


def start_live_counts(
    launches: DataFrame, job: Job, time_zone: str = clock.UTC
) -> StreamingQuery:
    """Maintain live device counts per day, hour and area.

    Counts change only for rows that the same step adds to or replaces in the detail table, so
    reprocessing input never double-counts.
    """
    deduplicator = Deduplicator(DETAIL, DEVICE_DAY, ARRIVAL_ORDER)

    def process_batch(batch: DataFrame, changes: Changes) -> None:
        update = deduplicator.save(batch, changes)
        increment_counters(
            changes, LIVE_COUNTS, update.as_counts(LIVE_COUNTS.key, "devices")
        )

    dated_df = _with_batch_start(launches, job, time_zone).select(
        *DETAIL.columns, "batch_start", "log_id"
    )
    return job.start_on_feed(
        "live-counts", launches, deduplicator.track(dated_df, job), process_batch
    )


def dau_live_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay launches and return the live dashboard's active devices per day, hour and area."""
    store = Replay(read_table(spark, data_dir, "startup_logs")).run(start_live_counts)
    return store.read(LIVE_COUNTS)


def _with_batch_start(launches: DataFrame, job: Job, time_zone: str) -> DataFrame:
    batch_start = clock.batch_start(job.pace.interval_seconds)
    return valid_dated_launches(launches, time_zone).withColumn(
        "batch_start", batch_start
    )


def _day_start_ms() -> Column:
    return unix_date(col("log_date").try_cast("date")).cast("bigint") * clock.DAY_MS
