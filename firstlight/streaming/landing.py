"""Ingest a topic's raw payloads into a landing table, with their partition and offset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    timestamp_millis,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.outputs import ARRIVAL_MS
from firstlight.schemas import MESSAGE_ID, MESSAGE_SCHEMA
from firstlight.sources.store import Changes, Table
from firstlight.sources.tables import read_table
from firstlight.sources.topics import read_topic
from firstlight.streaming.job import Job
from firstlight.streaming.replay import Replay, split_by_arrival

LANDED = Table(
    "landed_messages",
    f"{MESSAGE_SCHEMA}, arrival_date STRING",
    day_column="arrival_date",
    key=MESSAGE_ID,
    time=ARRIVAL_MS,
)


def _land_batch(batch: DataFrame, changes: Changes) -> None:
    arrival_date = clock.log_date(unix_millis("arrived_at"))
    changes.merge(LANDED, batch.distinct().withColumn("arrival_date", arrival_date))


def land_topic(source: str, job: Job, starting: str = "latest") -> StreamingQuery:
    """Subscribe to ``source``, a Kafka topic or a folder, and store each message exactly once."""
    return job.start(
        read_topic(job.store.spark, source, job.checkpoint, starting), _land_batch
    )


def summarize_consumption(topic: DataFrame, landed: DataFrame) -> DataFrame:
    """Return skipped and consumed counts, consumed offset range and payload bytes per partition."""
    published = topic.select(*MESSAGE_ID).distinct().groupBy("topic_partition").count()
    consumed = landed.groupBy("topic_partition").agg(
        count("*").alias("consumed"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )
    return published.join(consumed, "topic_partition", "left").select(
        "topic_partition",
        (col("count") - zeroifnull("consumed")).alias("skipped"),
        zeroifnull("consumed").alias("consumed"),
        "first_offset",
        "last_offset",
        zeroifnull("payload_bytes").alias("payload_bytes"),
    )


def topic_read_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the startup topic from its latest offsets, resuming after a restart.

    The consumer subscribes after the topic's first day. Returns one row per partition, with counts
    of consumed messages and of those skipped as backlog.
    """
    topic = read_table(spark, data_dir, "startup_topic")
    first_day = (
        topic.agg(clock.epoch_day(unix_millis(F.min("arrived_at")))).first()[0] or 0
    )
    is_backlog = col("arrived_at") < timestamp_millis(
        lit((first_day + 1) * clock.DAY_MS)
    )
    delivery_filters = split_by_arrival([topic.filter(~is_backlog)], pieces=2)

    replay = Replay(topic)
    store = replay.run(
        lambda _, job: land_topic(replay.inboxes[0], job),
        [is_backlog, *(condition & ~is_backlog for condition in delivery_filters)],
    )
    return summarize_consumption(topic, store.read(LANDED))
