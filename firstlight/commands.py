"""CLI commands. Each starts a job from paths and settings and blocks until it finishes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firstlight import catalog
from firstlight.functions.clock import BATCH_SECONDS, UTC
from firstlight.maintenance import (
    compaction,
    erasure,
    expiry,
    loading,
    merging,
    profiles,
)
from firstlight.maintenance.export import export_detail
from firstlight.maintenance.redrive import redrive_quarantine
from firstlight.outputs import DETAIL
from firstlight.plans.actives.hourly import hourly_from_detail, hourly_report
from firstlight.schemas import (
    EVENT,
    LAUNCH_SCHEMA,
    ORDER_LINE_SCHEMA,
    ORDER_SCHEMA,
    REQUEST_SCHEMA,
    STARTUP,
)
from firstlight.sources.archive import read_archive
from firstlight.sources.feeds import read_feed
from firstlight.sources.store import Store, Table
from firstlight.sources.tables import read_table
from firstlight.sources.topics import read_folder
from firstlight.sources.warehouse import Warehouse
from firstlight.streaming import (
    actives,
    coupon_abuse,
    dormancy,
    new_devices,
    retries,
    sales,
    trending,
    visits,
    windows,
)
from firstlight.streaming.access_logs import LANDED_REQUESTS, start_landing
from firstlight.streaming.collector import Collector
from firstlight.streaming.end_to_end import start_event_side, start_system
from firstlight.streaming.job import Job, TriggerConfig, await_all
from firstlight.streaming.landing import land_topic
from firstlight.streaming.recorder import RULES, record_topic

PREVIEW_ROWS = 50

# Maps each job name to its start function and input feeds.
FEED_JOBS = {
    "late-limit": (actives.start_late_limit, [STARTUP]),
    "live-counts": (actives.start_live_counts, [STARTUP]),
    "new-devices": (new_devices.start_new_devices, [STARTUP]),
    "dormancy": (dormancy.start_dormancy_notices, [STARTUP]),
    "window-counts": (windows.start_window_counts, [EVENT]),
    "online-gauge": (windows.start_online_gauge, [EVENT]),
    "coupon-alerts": (coupon_abuse.start_coupon_alerts, [EVENT]),
    "trending": (trending.start_trending, [EVENT]),
    "sessions": (visits.start_sessions, [STARTUP, EVENT]),
    "first-events": (visits.start_first_events, [STARTUP, EVENT]),
}

# Pipelines that can run downstream of the collector in the same application.
PIPELINE_STARTERS = {
    "launches": start_system,
    "events": start_event_side,
    "requests": start_landing,
}


def collect(
    spark: SparkSession,
    source: str,
    topics: str,
    archive: str,
    checkpoint: str,
    source_format: str = "parquet",
    time_zone: str = UTC,
    routing_rule: str = "text",
    kafka_servers: str | None = None,
    kafka_topics: Sequence[str] = (STARTUP, EVENT),
    interval: int = BATCH_SECONDS,
    catch_up: bool = False,
) -> None:
    """Timestamp raw requests, route them to the startup and event topics and archive by day."""
    collector = Collector(
        source,
        topics,
        archive,
        checkpoint,
        source_format=source_format,
        time_zone=time_zone,
        routing_rule=routing_rule,
        pace=TriggerConfig(interval, catch_up),
        kafka_servers=kafka_servers,
        kafka_topics=dict(zip((STARTUP, EVENT), kafka_topics, strict=True)),
    )
    collector.start(spark).awaitTermination()


def record(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    time_zone: str = UTC,
    starting: str = "latest",
    rule: str = "first-arrival",
    warehouse: Warehouse | None = None,
    interval: int = BATCH_SECONDS,
    catch_up: bool = False,
) -> None:
    """Read the startup topic and record each device once per day."""
    job = Job(Store(spark, store), checkpoint, TriggerConfig(interval, catch_up))
    record_topic(source, job, time_zone, starting, rule, warehouse).awaitTermination()


def system(
    spark: SparkSession,
    source: str,
    topics: str,
    archive: str,
    store: str,
    checkpoint: str,
    side: str = "launches",
    source_format: str = "parquet",
    time_zone: str = UTC,
    kafka_servers: str | None = None,
    kafka_topics: Sequence[str] = (STARTUP, EVENT),
    interval: int = BATCH_SECONDS,
    catch_up: bool = False,
) -> None:
    """Run the collector and the launch, event or request-landing pipeline in one application.

    Launches are recorded with the 'earliest' rule. Events produce sessions and coupon alerts.
    """
    trigger = TriggerConfig(interval, catch_up)
    collector = Collector(
        source,
        topics,
        archive,
        f"{checkpoint}/collector",
        source_format=source_format,
        time_zone=time_zone,
        pace=trigger,
        kafka_servers=kafka_servers,
        kafka_topics=dict(zip((STARTUP, EVENT), kafka_topics, strict=True)),
    )
    await_all(
        PIPELINE_STARTERS[side](
            collector, Job(Store(spark, store), f"{checkpoint}/{side}", trigger)
        )
    )


def land(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    starting: str = "latest",
    interval: int = BATCH_SECONDS,
    catch_up: bool = False,
) -> None:
    """Store a topic's payloads unchanged, with their partition and offset."""
    job = Job(Store(spark, store), checkpoint, TriggerConfig(interval, catch_up))
    land_topic(source, job, starting).awaitTermination()


def stream(
    spark: SparkSession,
    job: str,
    feeds: Sequence[str],
    store: str,
    checkpoint: str,
    starting: str = "earliest",
    time_zone: str | None = None,
    max_days_late: int | None = None,
    forget_after: str | None = None,
    interval: int = BATCH_SECONDS,
    catch_up: bool = False,
) -> None:
    """Run one of the streaming jobs on the launch and event feeds.

    Only late-limit and live-counts accept a time zone.
    """
    start_job, feed_names = FEED_JOBS[job]
    if len(feeds) != len(feed_names):
        raise ValueError(f"{job} reads {len(feed_names)} feeds, not {len(feeds)}")
    sources = zip(feed_names, feeds, strict=True)
    streams = [
        read_feed(spark, name, source, checkpoint, starting) for name, source in sources
    ]
    options = {
        "time_zone": time_zone,
        "max_days_late": max_days_late,
        "forget_after": forget_after,
    }
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    trigger = TriggerConfig(interval, catch_up)
    start_job(
        *streams, Job(Store(spark, store), checkpoint, trigger), **job_kwargs
    ).awaitTermination()


def drop_retries(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    interval: int = BATCH_SECONDS,
    catch_up: bool = False,
) -> None:
    """Deduplicate a directory of requests, keeping the first request of each upload."""
    job = Job(Store(spark, store), checkpoint, TriggerConfig(interval, catch_up))
    retries.start_retry_dedup(
        read_folder(spark, source, REQUEST_SCHEMA), job
    ).awaitTermination()


def join_sales(
    spark: SparkSession,
    orders: str,
    lines: str,
    data: str,
    store: str,
    checkpoint: str,
    interval: int = BATCH_SECONDS,
    catch_up: bool = False,
) -> None:
    """Join the order and order-line streams with the 'customer' and 'part' dimension tables."""
    streams = read_folder(spark, orders, ORDER_SCHEMA), read_folder(
        spark, lines, ORDER_LINE_SCHEMA
    )
    dimensions = read_table(spark, data, "customer"), read_table(spark, data, "part")
    job = Job(Store(spark, store), checkpoint, TriggerConfig(interval, catch_up))
    sales.start_sale_details(*streams, job, *dimensions).awaitTermination()


def hourly(
    spark: SparkSession,
    logs: str,
    time_zone: str = UTC,
    first_day: str | None = None,
    last_day: str | None = None,
    output: str | None = None,
) -> None:
    """Count daily active devices by hour from launch logs."""
    report = hourly_report(_read_launches(spark, logs), time_zone, first_day, last_day)
    _write_or_show(report.counts.orderBy("log_date", "log_hour"), output)


def recorded_hourly(
    spark: SparkSession,
    store: str,
    rule: str = "first-arrival",
    first_day: str | None = None,
    last_day: str | None = None,
    output: str | None = None,
) -> None:
    """Count daily active devices by hour from the given rule's detail table."""
    table_store = Store(spark, store)
    table = RULES[rule].table
    detail_df = table_store.read(
        table, _list_days_between(table_store, table, first_day, last_day)
    )
    _write_or_show(
        hourly_from_detail(detail_df).orderBy("log_date", "log_hour"), output
    )


def backfill(
    spark: SparkSession, archive: str, store: str, time_zone: str = UTC
) -> None:
    """Rebuild the detail table's daily partitions covered by the text archive."""
    loading.backfill_detail(archive, Store(spark, store), time_zone)


def load_events(
    spark: SparkSession, archive: str, store: str, time_zone: str = UTC
) -> None:
    """Load the archive's event lines into the typed event table."""
    loading.load_events(read_archive(spark, archive), Store(spark, store), time_zone)


def upsert(spark: SparkSession, logs: str, store: str, time_zone: str = UTC) -> None:
    """Upsert launches into the detail table, keeping the earliest per device and day."""
    merging.upsert_detail(_read_launches(spark, logs), Store(spark, store), time_zone)


def mark_seen(spark: SparkSession, logs: str, store: str, time_zone: str = UTC) -> None:
    """Add the devices in the launch logs to the daily seen-device sets."""
    merging.add_seen_devices(
        _read_launches(spark, logs), Store(spark, store), time_zone
    )


def profile(spark: SparkSession, logs: str, store: str) -> None:
    """Merge a batch of launches into the device profiles."""
    profiles.merge_profiles(_read_launches(spark, logs), Store(spark, store))


def compact(spark: SparkSession, store: str) -> None:
    """Compact all tables' closed daily partitions and print the detail table's compacted days."""
    table_store = Store(spark, store)
    print(*compaction.compact_detail(table_store), sep="\n")
    for table in catalog.discover_tables().values():
        # Skip the landed requests because the collector tracks them by file.
        if table != LANDED_REQUESTS:
            compaction.gather_files(table_store, table)


def expire(spark: SparkSession, store: str, keep_days: int = expiry.KEEP_DAYS) -> None:
    """Replace expired detail and seen-device partitions with daily counts and print their dates."""
    print(*expiry.expire_history(Store(spark, store), keep_days), sep="\n")


def forget(spark: SparkSession, store: str, before_day: str) -> None:
    """Drop old partitions of feed job state or collector topics. Results are retained."""
    expiry.forget_working_state(Store(spark, store), before_day)


def redrive(spark: SparkSession, store: str, time_zone: str = UTC) -> None:
    """Reprocess quarantined launches using their arrival time and record any missed devices."""
    redrive_quarantine(Store(spark, store), time_zone)


def erase(
    spark: SparkSession, devices: str, store: str, archive: str, request: str
) -> None:
    """Erase devices from the detail table, seen-device sets and archive, and print the counts."""
    devices_df = spark.read.schema("mid STRING").parquet(devices)
    _write_or_show(
        erasure.erase_devices(devices_df, Store(spark, store), archive, request), None
    )


def export(
    spark: SparkSession,
    store: str,
    warehouse: Warehouse,
    first_day: str | None = None,
    last_day: str | None = None,
) -> None:
    """Upsert daily partitions of the detail table into an external table."""
    table_store = Store(spark, store)
    export_detail(
        table_store,
        warehouse,
        _list_days_between(table_store, DETAIL, first_day, last_day),
    )


def show(
    spark: SparkSession, store: str, table: str, output: str | None = None
) -> None:
    """Preview a stored table or write it out as Parquet."""
    _write_or_show(Store(spark, store).read(catalog.discover_tables()[table]), output)


def sql(
    spark: SparkSession, store: str, statement: str, output: str | None = None
) -> None:
    """Run a Spark SQL statement on the stored tables."""
    Store(spark, store).create_views(catalog.discover_tables().values())
    _write_or_show(spark.sql(statement), output)


def run(spark: SparkSession, query: str, data: str, output: str | None = None) -> None:
    """Run a query on a directory of input tables."""
    _write_or_show(catalog.discover_queries()[query](spark, data), output)


COMMANDS = (
    collect,
    record,
    system,
    land,
    stream,
    drop_retries,
    join_sales,
    hourly,
    recorded_hourly,
    backfill,
    load_events,
    upsert,
    mark_seen,
    profile,
    compact,
    expire,
    forget,
    redrive,
    erase,
    export,
    show,
    sql,
    run,
)


def _read_launches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LAUNCH_SCHEMA).parquet(path)


def _list_days_between(
    store: Store, table: Table, first_day: str | None, last_day: str | None
) -> list[str]:
    return [
        day
        for day in store.day_folders(table)
        if (first_day or day) <= day <= (last_day or day)
    ]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(PREVIEW_ROWS)
