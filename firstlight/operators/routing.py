"""Collector request handling: add the server timestamp and route each request to a topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, unix_millis, when

from firstlight.functions import clock
from firstlight.functions.json_text import is_json_object, set_number_field
from firstlight.schemas import EVENT, REJECTED, STARTUP

ROUTING_RULES = ("text", "type")


def stamp_requests(requests: DataFrame, time_zone: str = clock.UTC) -> DataFrame:
    """Add ``ts`` and ``log_date`` from ``received_at``, and the timestamped ``message``.

    The server timestamp overwrites any ``ts`` that the client sent, since device clocks can be
    decades off. ``message`` is null if the request is not a single JSON object.
    """
    payload = col("log_string")
    message = when(is_json_object(payload), set_number_field(payload, "ts", col("ts")))
    return (
        requests.withColumn("ts", unix_millis("received_at")).withColumn(
            "log_date", clock.log_date("ts", time_zone)
        )
        # Use explode so the expression is evaluated once, not again in every downstream filter.
        .withColumn("message", explode(array(message)))
    )


def resolve_topic(message: Column, rule: str = "text") -> Column:
    """Return the topic for a timestamped message, or ``rejected`` if the message is null.

    The ``text`` rule treats any message containing "startup" as a launch; the ``type`` rule
    requires an exact match on the type field. Everything else is an event.
    """
    if rule == "text":
        is_launch = message.contains(STARTUP)
    elif rule == "type":
        is_launch = from_json(message, "type STRING")["type"] == STARTUP
    else:
        raise ValueError(
            f"the routing rule must be one of {ROUTING_RULES}, not {rule!r}"
        )
    return when(message.isNull(), REJECTED).when(is_launch, STARTUP).otherwise(EVENT)


def route_requests(
    requests: DataFrame, time_zone: str = clock.UTC, rule: str = "text"
) -> DataFrame:
    """Timestamp requests and add their ``topic``. Supports batch and streaming DataFrames."""
    return stamp_requests(requests, time_zone).withColumn(
        "topic", resolve_topic(col("message"), rule)
    )
