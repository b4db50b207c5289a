"""Topics as streams of ``topic_partition``, ``topic_offset``, ``arrived_at`` and ``payload``.

A topic is either ``kafka://host:port[,host:port]/name`` or a directory that receives Parquet files
with those columns. Kafka requires the ``spark-sql-kafka`` package on the classpath. Both accept
Spark reader options as a query string, as in ``inbox?maxBytesPerTrigger=200g``.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from firstlight.schemas import MESSAGE_SCHEMA
from firstlight.sources.addresses import split_options
from firstlight.sources.files import Folder

KAFKA_SCHEME = "kafka://"
STARTING_POSITIONS = ("latest", "earliest")

# Split a hot Kafka partition across tasks that each read at most this many messages.
MESSAGES_PER_TASK = 200_000

_POSITION_FILE = "backlog.json"


def read_topic(
    spark: SparkSession, source: str, checkpoint: str, starting: str = "latest"
) -> DataFrame:
    """Subscribe to a topic.

    ``starting`` applies only if ``checkpoint`` has no saved position. On restart, the consumer
    resumes from the checkpoint, so messages that arrived while it was down are not skipped.
    """
    if starting not in STARTING_POSITIONS:
        raise ValueError(
            f"starting must be one of {STARTING_POSITIONS}, not {starting!r}"
        )
    if source.startswith(KAFKA_SCHEME):
        reader = spark.readStream.format("kafka").options(
            **kafka_options(source, starting)
        )
        return from_kafka_records(reader.load())
    stream = read_folder(spark, source, MESSAGE_SCHEMA)
    backlog = _get_initial_backlog(spark, source, checkpoint, starting)
    if backlog is None:
        return stream
    with_file_path = stream.select("*", "_metadata.file_path")
    return with_file_path.join(backlog, "file_path", "left_anti").drop("file_path")


def read_folder(spark: SparkSession, source: str, schema: str) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    path, options = split_options(source)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(**options).parquet(path)


def _get_initial_backlog(
    spark: SparkSession, source: str, checkpoint: str, starting: str
) -> DataFrame | None:
    """Return the files that existed when the consumer first subscribed at ``latest``.

    Return None if it subscribed at ``earliest``. Files added later are always read, regardless
    of their messages' timestamps and offsets.
    """
    checkpoint_dir = Folder(spark, checkpoint)
    if not checkpoint_dir.exists(_POSITION_FILE):
        name = f"backlog-{uuid.uuid4().hex}" if starting == "latest" else None
        if name:
            reader = spark.read.schema(MESSAGE_SCHEMA).option(
                "recursiveFileLookup", True
            )
            files = reader.parquet(split_options(source)[0]).select(
                "_metadata.file_path"
            )
            files.distinct().write.parquet(f"{checkpoint_dir.path}/{name}")
        checkpoint_dir.publish_json(_POSITION_FILE, name)
    name = checkpoint_dir.read_json(_POSITION_FILE)
    return (
        spark.read.schema("file_path STRING").parquet(f"{checkpoint_dir.path}/{name}")
        if name
        else None
    )


def kafka_options(source: str, starting: str) -> dict[str, str]:
    """Build the reader options for a ``kafka://`` address."""
    address, options = split_options(source.removeprefix(KAFKA_SCHEME))
    servers, _, topic = address.partition("/")
    if not (servers and topic):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {source!r}")
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        **options,
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the value as the payload and ignoring the key."""
    return records.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(routed_df: DataFrame, topic_names: Mapping[str, str]) -> DataFrame:
    """Convert routed messages to Kafka records, unkeyed to avoid skew from high-volume devices."""
    topic_map = create_map(
        *(lit(name) for pair in topic_names.items() for name in pair)
    )
    return routed_df.filter(col("topic").isin(*topic_names)).select(
        topic_map[col("topic")].alias("topic"), col("message").alias("value")
    )
