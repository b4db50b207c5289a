"""Streaming readers for the launch and event feeds, from Parquet files or topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from firstlight.operators.parsing import only_if_invalid, parse_events, parse_launches
from firstlight.schemas import EVENT, EVENT_SCHEMA, LAUNCH_SCHEMA, STARTUP
from firstlight.sources.topics import KAFKA_SCHEME, read_folder, read_topic

TOPIC_SCHEME = "topic:"

_SCHEMAS = {STARTUP: LAUNCH_SCHEMA, EVENT: EVENT_SCHEMA}
_PARSERS = {STARTUP: parse_launches, EVENT: parse_events}
_OFFSET_BITS = 48


def read_feed(
    spark: SparkSession,
    feed: str,
    source: str,
    checkpoint_dir: str,
    starting: str = "earliest",
) -> DataFrame:
    """Read the ``startup`` or ``event`` feed as a streaming DataFrame.

    ``source`` is ``kafka://host:port/name``, ``topic:FOLDER`` for a topic written by the
    collector, or a landing directory for Parquet files with the feed's schema.
    """
    if not source.startswith((KAFKA_SCHEME, TOPIC_SCHEME)):
        return read_folder(spark, source, _SCHEMAS[feed])
    topic = source.removeprefix(TOPIC_SCHEME)
    return parse_feed(
        read_topic(spark, topic, f"{checkpoint_dir}/{feed}", starting), feed
    )


def parse_feed(messages: DataFrame, feed: str) -> DataFrame:
    """Parse topic messages, deriving ``log_id`` from the partition and offset.

    Invalid messages have null fields and retain ``status`` and ``payload`` for quarantining.
    """
    log_id = shiftleft("topic_partition", _OFFSET_BITS).bitwiseXOR(col("topic_offset"))
    columns = [field.split()[0] for field in _SCHEMAS[feed].split(",")]
    return (
        _PARSERS[feed](messages, "payload")
        .withColumn("log_id", log_id)
        .select(*columns, "status", only_if_invalid("payload").alias("payload"))
    )
