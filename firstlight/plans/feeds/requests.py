"""Audits of client requests to the collector, which accepts any JSON object."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    posexplode_outer,
    try_subtract,
    unix_millis,
    when,
    zeroifnull,
)

from firstlight.functions import clock
from firstlight.functions.fields import is_non_empty
from firstlight.functions.json_text import (
    get_field_types,
    is_json_object,
    get_string_field,
)
from firstlight.operators.medians import lower_median
from firstlight.operators.parsing import with_json_body
from firstlight.operators.routing import route_requests
from firstlight.schemas import EVENT, EVENT_FIELDS, LAUNCH_FIELDS, REJECTED, STARTUP
from firstlight.session import checkpoint, staged
from firstlight.sources.tables import read_for_parsing

CLOCK_SKEW_THRESHOLD_MS = clock.MINUTE_MS


def compare_routing_rules(requests: DataFrame) -> DataFrame:
    """Count accepted requests by day, declared type and the topic each routing rule selects."""
    type_topic = when(col("log_type") == STARTUP, STARTUP).otherwise(EVENT)
    return (
        route_requests(requests)
        .filter(col("topic") != REJECTED)
        .groupBy(
            "log_date",
            get_string_field(col("message"), "type").alias("log_type"),
            col("topic").alias("text_topic"),
        )
        .count()
        .select(
            "log_date",
            "log_type",
            "text_topic",
            type_topic.alias("type_topic"),
            (type_topic != col("text_topic")).alias("misrouted"),
            col("count").alias("requests"),
        )
    )


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often routing by the keyword "startup" differs from routing by type."""
    return compare_routing_rules(read_for_parsing(spark, data_dir, "log_requests"))


def profile_fields(requests: DataFrame) -> DataFrame:
    """Compute the frequency and first and last seen dates per top-level field and JSON type."""
    # Count each request once, using its first field or the null row of an empty object.
    is_first_row = zeroifnull("position") == 0
    profile = checkpoint(
        requests.filter(is_json_object(col("log_string")))
        .select(
            clock.epoch_day(unix_millis("received_at")).alias("day"),
            posexplode_outer(get_field_types(col("log_string"))).alias(
                "position", "field"
            ),
        )
        .groupBy(col("field.name").alias("field_name"), "field.json_type")
        .agg(
            count("*").alias("requests"),
            count_if(is_first_row).alias("objects"),
            clock.format_day(F.min("day")).alias("first_date"),
            clock.format_day(F.max("day")).alias("last_date"),
        )
    )
    return profile.filter(col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "requests",
        (col("requests") / profile.agg(F.sum("objects")).scalar()).alias("share"),
        "first_date",
        "last_date",
        col("field_name").isin(*LAUNCH_FIELDS, *EVENT_FIELDS).alias("declared"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in client payloads to detect schema drift."""
    return profile_fields(read_for_parsing(spark, data_dir, "log_requests"))


def clock_skew(requests: DataFrame) -> DataFrame:
    """Compute clock skew (client minus collector) per device, flagging by the exact median."""
    skew_ms = try_subtract("client_time", unix_millis("received_at"))
    skew_counts = staged(
        with_json_body(requests.filter(skew_ms.isNotNull()), "log_string", ["mid"])
        .select("body.mid", skew_ms.alias("skew"))
        .filter(is_non_empty("mid"))
        .groupBy("mid", "skew")
        .count()
    )
    device_stats = skew_counts.groupBy("mid").agg(
        F.sum("count").alias("requests"),
        F.min("skew").alias("min_skew_ms"),
        F.max("skew").alias("max_skew_ms"),
    )
    return device_stats.join(lower_median(skew_counts, "mid", "skew"), "mid").select(
        "mid",
        "requests",
        "min_skew_ms",
        col("median").alias("median_skew_ms"),
        "max_skew_ms",
        (
            ~col("median").between(-CLOCK_SKEW_THRESHOLD_MS, CLOCK_SKEW_THRESHOLD_MS)
        ).alias("wrong_clock"),
    )


def client_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's clock skew from the collector and whether it exceeds one minute."""
    return clock_skew(read_for_parsing(spark, data_dir, "log_requests"))
