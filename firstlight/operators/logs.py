"""Common preprocessing for the typed launch and event feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unix_millis

from firstlight.functions import clock
from firstlight.functions.fields import is_non_empty
from firstlight.operators.ordered import with_adjacent_rows

ALLOWED_DELAY_MS = clock.HOUR_MS
SESSION_GAP_MS = 30 * clock.MINUTE_MS
EVENT_ORDER = ("ts", "log_id")
ARRIVAL_ORDER = ("batch_start", *EVENT_ORDER)


def has_valid_timestamp() -> Column:
    """Check that ``ts`` is in range, rejecting nulls, sentinels and nanosecond timestamps."""
    return col("ts").isNotNull() & col("ts").between(clock.FIRST_MS, clock.LAST_MS)


def is_valid_log() -> Column:
    """Check that a row has a device id and a valid timestamp."""
    return is_non_empty("mid") & has_valid_timestamp()


def is_late(allowed_delay_ms: int = ALLOWED_DELAY_MS) -> Column:
    """Check whether a row reached its topic more than ``allowed_delay_ms`` after its ``ts``.

    Lateness depends only on the row itself, so it is independent of read order.
    """
    arrival_ms_ceil = unix_millis(col("arrived_at") + expr("INTERVAL 999 MICROSECONDS"))
    return arrival_ms_ceil - allowed_delay_ms > col("ts")


def filter_valid_logs(logs: DataFrame) -> DataFrame:
    """Keep rows with a device id and a valid timestamp, and add their UTC epoch ``day``."""
    return logs.filter(is_valid_log()).withColumn("day", clock.epoch_day("ts"))


def select_message_rows(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``log_id``, ``mid``, ``ts`` and ``columns`` from valid rows, keeping duplicates."""
    return filter_valid_logs(logs).select("log_id", "mid", "ts", *columns)


def messages(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``log_id``, ``mid``, ``ts`` and ``columns`` from valid rows, and deduplicate.

    Rows that share a ``log_id`` are duplicates, so a distinct over the selected columns removes
    them, and does so before the shuffle however many there are.
    """
    return select_message_rows(logs, *columns).distinct()


def device_timelines(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated messages with the device's ``previous`` and ``next`` one as structs."""
    df = select_message_rows(logs, *columns)
    return with_adjacent_rows(
        df, "mid", EVENT_ORDER, df.drop("mid", *EVENT_ORDER).columns
    )


def device_days(logs: DataFrame) -> DataFrame:
    """Return the distinct (``mid``, ``day``) pairs with activity."""
    return filter_valid_logs(logs).select("mid", "day").distinct()


def is_product_action(*actions: str) -> Column:
    """Check whether an event is one of ``actions`` and has a non-null ``itemid``."""
    return col("evid").isin(*actions) & col("itemid").isNotNull()


def product_actions(events: DataFrame, *actions: str) -> DataFrame:
    """Return the valid events that match one of ``actions`` and have a non-null ``itemid``."""
    return filter_valid_logs(events).filter(is_product_action(*actions))
