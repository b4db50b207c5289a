"""Parse JSON text into typed launches and events. These operators never fail on malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, transform, when

from firstlight.functions import clock
from firstlight.functions.fields import column, epoch_ms, is_non_empty, whole_number
from firstlight.functions.json_text import parse_with_checksum, extract_verified_fields
from firstlight.schemas import EVENT_FIELDS, LAUNCH_FIELDS

OK = "ok"

_COLUMN_NAMES = {"type": "log_type"}
_NUMERIC_PARSERS = {
    "ts": epoch_ms,
    "pgid": whole_number,
    "npgid": whole_number,
    "itemid": whole_number,
}


def with_json_body(rows: DataFrame, text: str, fields: Sequence[str]) -> DataFrame:
    """Add ``body``: the top-level ``fields`` as strings; null unless ``text`` is one JSON object."""
    parsed = array(parse_with_checksum(col(text), fields))
    bodies = transform(
        parsed, lambda record: extract_verified_fields(record, col(text), fields)
    )
    # Using explode stops the optimizer from inlining either step into every downstream filter.
    return rows.withColumn("body", explode(bodies))


def _parse(
    rows: DataFrame, text: str, fields: Sequence[str], fallback_ts: Column | None = None
) -> DataFrame:
    body = col("body")
    values = {name: _NUMERIC_PARSERS.get(name, column)(body[name]) for name in fields}
    if fallback_ts is not None:
        values["ts"] = coalesce(values["ts"], fallback_ts)
    status = (
        when(body.isNull(), "bad_json")
        .when(~is_non_empty(body["mid"]), "no_mid")
        .when(values["ts"].isNull(), "bad_ts")
        .otherwise(OK)
    )
    typed_cols = {
        _COLUMN_NAMES.get(name, name): when(is_valid(), value)
        for name, value in values.items()
    }
    return (
        with_json_body(rows, text, fields)
        .withColumn("status", explode(array(status)))
        .withColumns(typed_cols)
        .drop("body")
    )


def is_valid() -> Column:
    """Check whether a row was parsed successfully."""
    return col("status") == OK


def only_if_invalid(text: str) -> Column:
    """Return the raw text of invalid rows for quarantine, and null for valid rows."""
    return when(~is_valid(), col(text))


def add_log_date_hour(rows: DataFrame, time_zone: str = clock.UTC) -> DataFrame:
    """Add ``log_date`` and ``log_hour``, derived from ``ts`` in ``time_zone``."""
    return rows.withColumns(
        {
            "log_date": clock.log_date("ts", time_zone),
            "log_hour": clock.log_hour("ts", time_zone),
        }
    )


def parse_launches(
    rows: DataFrame,
    text: str,
    time_zone: str = clock.UTC,
    fallback_ts: Column | None = None,
) -> DataFrame:
    """Add ``status`` and the eleven detail columns, which are null unless the status is ``ok``.

    The error statuses, in order of precedence, are ``bad_json``, ``no_mid`` and ``bad_ts``.
    If given, ``fallback_ts`` replaces a missing or invalid timestamp.
    """
    return add_log_date_hour(_parse(rows, text, LAUNCH_FIELDS, fallback_ts), time_zone)


def parse_events(rows: DataFrame, text: str, time_zone: str = clock.UTC) -> DataFrame:
    """Add ``status``, the event columns and ``log_date``, by the same rules as for launches."""
    return _parse(rows, text, EVENT_FIELDS).withColumn(
        "log_date", clock.log_date("ts", time_zone)
    )
