"""Dormancy notices for devices that have not launched the app for seven days.

An active period gets a notice once the feed's latest launch is more than seven days past its end.
Periods are partitioned by end date, and therefore by when their notice is due. A batch reads only
the past week's periods: a launch cannot invalidate an older notice, only set its ``returned_ts``.

A returning device can update a notice of any age, so the notices table is an append-only changelog.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, least, lit, struct
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.operators.logs import is_valid_log
from firstlight.operators.spans import merge_spans
from firstlight.sources.lookups import Extent, diff_rows, filter_by_batch_keys
from firstlight.sources.store import REMOVED_COLUMN, Changes, Store, Table
from firstlight.sources.tables import read_table
from firstlight.streaming.job import Job
from firstlight.streaming.replay import Replay

DORMANT_AFTER_MS = 7 * clock.DAY_MS

# Written per batch. Periods from different batches may overlap and are merged on read.
ACTIVE_PERIODS = Table(
    "active_stretches",
    "mid STRING, start_ts BIGINT, end_ts BIGINT, end_date STRING",
    day_column="end_date",
    time="end_ts",
)
_NOTICE = Table(
    "notice",
    "mid STRING, last_ts BIGINT, dormant_at BIGINT, returned_ts BIGINT",
    key=("mid", "last_ts"),
)
NOTICES = Table(
    "dormancy_notices",
    f"{_NOTICE.schema}, withdrawn BOOLEAN, revision BIGINT",
    day_column=None,
    time="revision",
)


def start_dormancy_notices(launches: DataFrame, job: Job) -> StreamingQuery:
    """Emit notices, update them when devices return and retract any a late launch invalidates."""
    valid_launches = launches.filter(is_valid_log()).select("mid", "ts")
    return job.start_on_feed("dormancy", launches, valid_launches, _update_notices)


def get_active_notices(changelog: DataFrame) -> DataFrame:
    """Return the latest revision of each notice, excluding retracted notices."""
    entry = struct("revision", "withdrawn", "dormant_at", "returned_ts")
    latest = changelog.groupBy(*_NOTICE.key).agg(F.max(entry).alias("entry"))
    return latest.filter("NOT entry.withdrawn").select(
        *_NOTICE.key, "entry.dormant_at", "entry.returned_ts"
    )


def dormant_devices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a notice for each time a device was inactive for seven days, with its return time.

    Inactivity is measured in event time, up to the feed's latest launch, not in wall-clock time.
    """
    launches = read_table(spark, data_dir, "startup_logs").select(
        "log_id", "mid", "ts", "arrived_at"
    )
    return get_active_notices(
        Replay(launches).run(start_dormancy_notices).read(NOTICES)
    )


def _update_notices(batch: DataFrame, changes: Changes) -> None:
    extent, store = Extent.of(batch), changes.store
    if not extent.rows:
        return
    prev_max_ts = _latest_launch_ts(store, default=extent.high)
    max_ts = max(prev_max_ts, extent.high)
    launch_spans = batch.select(
        "mid", col("ts").alias("start_ts"), col("ts").alias("end_ts")
    )
    new_periods = changes.cached(merge_spans(launch_spans, DORMANT_AFTER_MS + 1))
    changes.append(
        ACTIVE_PERIODS,
        new_periods.withColumn("end_date", clock.log_date("end_ts")),
        extent.high,
    )

    due_extent = Extent(
        extent.rows, prev_max_ts - DORMANT_AFTER_MS, max_ts - DORMANT_AFTER_MS - 1
    )
    devices = new_periods.select("mid").union(
        due_extent.stored(store, ACTIVE_PERIODS).select("mid")
    )
    devices = changes.cached(devices.distinct())
    lookback = Extent(
        extent.rows, min(extent.low, prev_max_ts) - DORMANT_AFTER_MS, max_ts
    )
    stored_periods = filter_by_batch_keys(
        lookback.stored(store, ACTIVE_PERIODS), devices, "mid"
    ).drop("end_date")
    active_notices = changes.cached(
        get_active_notices(filter_by_batch_keys(store.read(NOTICES), devices, "mid"))
    )
    notices = _build_notices(
        stored_periods.unionByName(new_periods), max_ts
    ).unionByName(
        _with_returned_ts(
            active_notices.filter(col("last_ts") < lookback.low), new_periods
        )
    )

    revision = max((file.until for file in store.files(NOTICES)), default=0) + 1
    entries = diff_rows(_NOTICE, active_notices, notices).withColumnRenamed(
        REMOVED_COLUMN, "withdrawn"
    )
    changes.append(NOTICES, entries.withColumn("revision", lit(revision)), revision)


def _latest_launch_ts(store: Store, default: int) -> int:
    last_day = sorted(store.day_folders(ACTIVE_PERIODS))[-1:]
    return max(
        (file.until for file in store.files(ACTIVE_PERIODS, last_day)), default=default
    )


def _build_notices(periods: DataFrame, max_ts: int) -> DataFrame:
    next_start = lead("start_ts").over(Window.partitionBy("mid").orderBy("start_ts"))
    notices = merge_spans(periods, DORMANT_AFTER_MS + 1).select(
        "mid",
        col("end_ts").alias("last_ts"),
        (col("end_ts") + DORMANT_AFTER_MS).alias("dormant_at"),
        next_start.alias("returned_ts"),
    )
    return notices.filter(col("dormant_at") < max_ts)


def _with_returned_ts(old_notices: DataFrame, new_periods: DataFrame) -> DataFrame:
    return_times = new_periods.groupBy("mid").agg(F.min("start_ts").alias("back_at"))
    return (
        old_notices.join(return_times, "mid", "left")
        .withColumn("returned_ts", least("returned_ts", "back_at"))
        .drop("back_at")
    )
