"""Deduplicate launches to one per device and day, within a batch and against history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr, when

from firstlight.functions import clock
from firstlight.operators.logs import EVENT_ORDER, is_valid_log
from firstlight.operators.parsing import add_log_date_hour
from firstlight.operators.ranking import first_per_key
from firstlight.operators.skew import salted_join
from firstlight.schemas import DETAIL_COLUMNS, DEVICE_DAY, SEEN_SET_PREFIX


def valid_dated_launches(logs: DataFrame, time_zone: str = clock.UTC) -> DataFrame:
    """Return the valid launches with ``log_date`` and ``log_hour`` added."""
    return add_log_date_hour(logs.filter(is_valid_log()), time_zone)


def drop_seen(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop launches whose device is already in ``seen`` for the same day."""
    unseen = salted_join(launches, seen.select(*DEVICE_DAY), DEVICE_DAY, "left_anti")
    return unseen.select(*launches.columns)


def first_unseen_launches(
    launches: DataFrame, seen: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first launch by ``order_by`` for each device and day not in ``seen``.

    Seen devices are unioned in as null-padded rows, which sort before any launch. One aggregation
    thus both deduplicates and filters, and reduces hot keys in either input before the shuffle.
    """
    candidates = launches.unionByName(
        seen.select(*DEVICE_DAY), allowMissingColumns=True
    )
    return first_per_key(candidates, DEVICE_DAY, order_by).filter(
        col(order_by[0]).isNotNull()
    )


def earliest_launches(logs: DataFrame, time_zone: str = clock.UTC) -> DataFrame:
    """Return the detail row of the earliest launch per device and day, by event time."""
    launches = valid_dated_launches(logs, time_zone).select(*DETAIL_COLUMNS, "log_id")
    return first_per_key(launches, DEVICE_DAY, EVENT_ORDER).drop("log_id")


def deduplicate_device_days(detail: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the earliest row per device and day.

    Ties are broken by ``tie_breakers``, then by the remaining columns.
    """
    return first_per_key(detail, DEVICE_DAY, ["ts", *tie_breakers])


def with_seen_set_date(seen_sets: DataFrame) -> DataFrame:
    """Add ``log_date`` parsed from ``set_key``, or null for keys without the seen-set prefix."""
    key = col("set_key")
    log_date = substr(key, lit(len(SEEN_SET_PREFIX) + 1))
    return seen_sets.withColumn(
        "log_date", when(key.startswith(SEEN_SET_PREFIX), log_date)
    )


def seen_devices(seen_sets: DataFrame) -> DataFrame:
    """Return the ``log_date`` and ``mid`` of every member of a daily seen set."""
    daily_sets = seen_sets.filter(col("set_key").startswith(SEEN_SET_PREFIX))
    return with_seen_set_date(daily_sets).select(*DEVICE_DAY)
