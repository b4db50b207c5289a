"""Merge late-arriving launches into the detail table and the seen sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from firstlight.functions import clock
from firstlight.operators.dedup import (
    valid_dated_launches,
    earliest_launches,
    deduplicate_device_days,
    with_seen_set_date,
)
from firstlight.operators.logs import is_valid_log
from firstlight.outputs import ARRIVAL_MS, DETAIL, SEEN_SETS
from firstlight.schemas import DEVICE_DAY, LAUNCH_SCHEMA, SEEN_SET_PREFIX
from firstlight.session import checkpoint, scratch
from firstlight.sources.lookups import read_batch_partitions
from firstlight.sources.store import Store, Table
from firstlight.sources.tables import read_table
from firstlight.streaming.firsts import register_external_keys

INVALID_LAUNCHES = Table(
    "unusable_launches", LAUNCH_SCHEMA, None, ("log_id",), ARRIVAL_MS
)


def upsert_detail(
    logs: DataFrame,
    store: Store,
    time_zone: str = clock.UTC,
    tidy_other_days: bool = False,
) -> None:
    """Upsert the earliest launch per device and day, keeping the existing row on ties.

    Only the date partitions in ``logs`` are read and rewritten. With ``tidy_other_days``, any
    other partition containing duplicate devices is also deduplicated.
    """
    with scratch(store.spark) as stage, store.step() as changes:
        incoming = stage(earliest_launches(logs, time_zone))
        days = incoming.select("log_date")
        if tidy_other_days:
            key_counts = store.read(DETAIL).groupBy(*DEVICE_DAY).count()
            days = days.union(key_counts.filter(col("count") > 1).select("log_date"))
        days = [row.log_date for row in days.distinct().collect()]
        existing = store.read(DETAIL, days)
        combined = existing.withColumn("incoming", lit(False)).unionByName(
            incoming.withColumn("incoming", lit(True))
        )
        changes.replace_days(
            DETAIL, days, deduplicate_device_days(combined, "incoming")
        )
        register_external_keys(changes, DETAIL, incoming)
        changes.merge(INVALID_LAUNCHES, logs.filter(~is_valid_log()).distinct())


def with_outcome(after: DataFrame, before: DataFrame) -> DataFrame:
    """Mark each row of a merged detail table as inserted, updated or kept."""
    previous = before.groupBy(*DEVICE_DAY).agg(F.min("ts").alias("stored_ts"))
    outcome = (
        when(col("stored_ts").isNull(), "inserted")
        .when(col("ts") < col("stored_ts"), "updated")
        .otherwise("kept")
    )
    joined = after.join(previous, list(DEVICE_DAY), "left")
    return joined.select(*after.columns, outcome.alias("outcome"))


def dau_detail_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving launches into the detail table, keeping the earliest per device and day.

    Returns one row per device and day, with an ``outcome`` of inserted, updated or kept.
    """
    store = Store.in_work_folder(spark, "upsert")
    before = read_table(spark, data_dir, "dau_history")
    store.append(DETAIL, before)
    upsert_detail(
        read_table(spark, data_dir, "startup_logs"), store, tidy_other_days=True
    )
    return with_outcome(store.read(DETAIL), before)


def add_seen_devices(
    logs: DataFrame, store: Store, time_zone: str = clock.UTC
) -> DataFrame:
    """Add the devices in ``logs`` to the daily seen sets and return the new members."""
    with store.step() as changes:
        active = changes.cached(
            valid_dated_launches(logs, time_zone).select(*DEVICE_DAY).distinct()
        )
        existing = read_batch_partitions(store, SEEN_SETS, active, *DEVICE_DAY)
        unseen = active.join(existing, list(DEVICE_DAY), "left_anti")
        added = checkpoint(
            unseen.withColumn("set_key", concat(lit(SEEN_SET_PREFIX), "log_date"))
        )
        changes.append(SEEN_SETS, added)
    return added


def seen_sets_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly active devices to the daily seen sets and return all members, flagging new ones."""
    store = Store.in_work_folder(spark, "seen-sets")
    store.append(
        SEEN_SETS,
        with_seen_set_date(read_table(spark, data_dir, "seen_sets").distinct()),
    )
    before = store.read(SEEN_SETS)
    added = add_seen_devices(read_table(spark, data_dir, "startup_logs"), store)
    return before.select("set_key", "mid", lit(False).alias("added")).union(
        added.select("set_key", "mid", lit(True))
    )
