"""Date and time arithmetic on epoch milliseconds, independent of the session time zone.

Reports group by integer day and hour, and format them as strings in the final step.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_millis,
    unix_millis,
)

from firstlight.functions.fields import column

UTC = "UTC"
SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
BATCH_SECONDS = 5

_EPOCH = date(1970, 1, 1).toordinal()

# Inclusive epoch-millisecond bounds of the years 1 to 9999.
FIRST_MS = (date.min.toordinal() - _EPOCH) * DAY_MS
LAST_MS = (date.max.toordinal() + 1 - _EPOCH) * DAY_MS - 1


def floor_to_multiple(value: Column | str, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return column(value) - pmod(value, lit(width))


def slot(value: Column | str, width: int) -> Column:
    """Return the index of the zero-aligned bucket of size ``width`` that contains ``value``."""
    return call_function("div", floor_to_multiple(value, width), lit(width))


def to_local_ms(ms: Column | str, time_zone: str = UTC) -> Column:
    """Shift a timestamp so that its UTC date and hour match the local time in ``time_zone``."""
    if time_zone == UTC:
        return column(ms)
    return unix_millis(from_utc_timestamp(timestamp_millis(ms), time_zone))


def epoch_day(ms: Column | str, time_zone: str = UTC) -> Column:
    """Return the number of days since 1970-01-01."""
    return slot(to_local_ms(ms, time_zone), DAY_MS)


def hour_of_day(ms: Column | str, time_zone: str = UTC) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return pmod(slot(to_local_ms(ms, time_zone), HOUR_MS), lit(24)).cast("int")


def format_day(day: Column | str) -> Column:
    """Format an epoch day as ``yyyy-MM-dd``, or return null if it is out of range."""
    return date_from_unix_date(column(day).try_cast("int")).cast("string")


def format_hour(hour: Column | str) -> Column:
    """Format an hour as ``HH``."""
    return lpad(column(hour).cast("string"), 2, "0")


def log_date(ms: Column | str, time_zone: str = UTC) -> Column:
    """Return the date of a timestamp as ``yyyy-MM-dd``."""
    return format_day(epoch_day(ms, time_zone))


def log_hour(ms: Column | str, time_zone: str = UTC) -> Column:
    """Return the hour of a timestamp as ``HH``."""
    return format_hour(hour_of_day(ms, time_zone))


def batch_start(seconds: int = BATCH_SECONDS) -> Column:
    """Return the start of the epoch-aligned interval containing a row's topic arrival time."""
    return floor_to_multiple(unix_millis("arrived_at"), seconds * SECOND_MS)


def date_to_epoch_ms(day: str) -> int:
    """Convert a ``yyyy-MM-dd`` date to epoch milliseconds at midnight UTC."""
    return (date.fromisoformat(day).toordinal() - _EPOCH) * DAY_MS


def epoch_ms_to_date(ms: int) -> str:
    """Convert epoch milliseconds to a UTC date, clamped to the years 1 to 9999."""
    return date.fromordinal(
        _EPOCH + min(max(ms, FIRST_MS), LAST_MS) // DAY_MS
    ).isoformat()
