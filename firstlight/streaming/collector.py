"""The collector: timestamp raw requests, route them to a topic and archive them by day.

Each request is parsed once and written to exactly one of the folders ``startup``, ``event`` and
``rejected``, all partitioned by day. The first two are topics that any job can subscribe to.
Requests already written are skipped, so restarts and lost checkpoints do not create duplicates.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.operators.routing import route_requests
from firstlight.outputs import ARRIVAL_MS
from firstlight.schemas import EVENT, MESSAGE_SCHEMA, REJECTED, STARTUP
from firstlight.session import alongside
from firstlight.sources.archive import ARCHIVE
from firstlight.sources.requests import read_requests, with_request_ids
from firstlight.sources.store import Changes, Scope, Store, Table
from firstlight.sources.tables import read_for_parsing
from firstlight.sources.topics import KAFKA_SCHEME, to_kafka_records
from firstlight.streaming.firsts import batch_timestamp_ms
from firstlight.streaming.job import Job, TriggerConfig
from firstlight.streaming.replay import Replay, split_by_arrival

# A folder-backed topic has a single partition and uses request ids as offsets.
TOPICS = {
    name: Table(name, f"{MESSAGE_SCHEMA}, log_date STRING", time=ARRIVAL_MS)
    for name in (STARTUP, EVENT)
}
REJECTED_REQUESTS = Table(
    REJECTED,
    "request_id BIGINT, ts BIGINT, log_date STRING, collector STRING, log_string STRING, "
    "line STRING",
    time="ts",
)


@dataclass(frozen=True)
class Collector:
    """The collector's paths and settings.

    ``source`` receives request files in ``source_format``. If ``kafka_servers`` is set, both
    topics are also published to ``kafka_topics`` with at-least-once delivery.
    """

    source: str
    topics: str
    archive: str
    checkpoint: str
    source_format: str = "parquet"
    time_zone: str = clock.UTC
    routing_rule: str = "text"
    pace: TriggerConfig = TriggerConfig()
    kafka_servers: str | None = None
    kafka_topics: Mapping[str, str] = field(
        default_factory=lambda: {STARTUP: STARTUP, EVENT: EVENT}
    )

    def start(self, spark: SparkSession) -> StreamingQuery:
        """Start the query. In catch-up mode, block until it ends so consumers see all output."""
        store = Store(spark, self.topics)
        for table in TOPICS.values():
            store.folder_of(table)
        requests = read_requests(spark, self.source, self.source_format)
        job = Job(store, self.checkpoint, self.pace)
        query = job.start(
            requests.withColumn("read_at", batch_timestamp_ms()), self._collect_batch
        )
        if self.pace.catch_up:
            query.awaitTermination()
        return query

    def address(self, topic: str) -> str:
        """Return the address of ``startup`` or ``event``: Kafka if configured, else its folder."""
        if self.kafka_servers:
            return f"{KAFKA_SCHEME}{self.kafka_servers}/{self.kafka_topics[topic]}"
        return f"{self.topics}/{topic}"

    def routed(self, spark: SparkSession) -> DataFrame:
        """Return all requests routed so far, including rejected ones with their original text."""
        return _read_routed_requests(Store(spark, self.topics))

    def check_delivery(self, spark: SparkSession) -> None:
        """Raise unless every accepted request is in exactly one topic and once in the archive."""
        routed = self.routed(spark)
        if (
            duplicate := routed.groupBy("request_id", "ts")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise RuntimeError(
                f"request {duplicate.request_id} was routed {duplicate['count']} times"
            )
        sent = routed.filter(col("topic") != REJECTED).select(
            "message", lit(1).alias("sign")
        )
        archived = Store(spark, self.archive).read(ARCHIVE).select("line_text", lit(-1))
        count_diffs = (
            sent.union(archived).groupBy("message").agg(F.sum("sign").alias("balance"))
        )
        if mismatch := count_diffs.filter("balance <> 0").first():
            raise RuntimeError(
                f"the topics and the archive disagree on {mismatch.message!r}"
            )

    def _collect_batch(self, batch: DataFrame, changes: Changes) -> None:
        ts = unix_millis("received_at")
        days = collect_set(clock.log_date(ts, self.time_zone))
        batch_stats = batch.agg(
            count("*"), days, F.min(ts), F.max(ts), F.max("read_at")
        )
        *scope_args, read_at = batch_stats.first()
        scope = Scope(*scope_args)
        if not scope.rows:
            return
        existing = _read_routed_requests(changes.store, scope.days, scope.since)
        requests = with_request_ids(batch).withColumn("ts", ts)
        new_requests = requests.join(existing, ["request_id", "ts"], "left_anti")
        routed = changes.cached(
            route_requests(new_requests, self.time_zone, self.routing_rule)
        )
        # Materialize the cache so the four writers don't reparse requests or block each other.
        routed.count()
        accepted = routed.filter(col("topic") != REJECTED)

        def publish(df: DataFrame, table: Table) -> None:
            changes.append(table, df.filter(col("topic") == table.name), scope.until)

        messages = routed.withColumnsRenamed(
            {
                "request_id": "topic_offset",
                "received_at": "arrived_at",
                "message": "payload",
            }
        ).withColumn("topic_partition", lit(0))
        with (
            alongside(publish, messages, TOPICS[STARTUP]),
            alongside(publish, messages, TOPICS[EVENT]),
            alongside(publish, routed, REJECTED_REQUESTS),
        ):
            self._archive(accepted, scope.days, read_at)
        if self.kafka_servers:
            writer = to_kafka_records(accepted, self.kafka_topics).write.format("kafka")
            writer.option("kafka.bootstrap.servers", self.kafka_servers).save()

    def _archive(
        self, accepted: DataFrame, days: Collection[str], read_at: int
    ) -> None:
        """Archive a batch once. Lines have no ids, so ``read_at`` in file names detects retries."""
        with Store(accepted.sparkSession, self.archive).step() as changes:
            if all(
                file.until != read_at for file in changes.store.files(ARCHIVE, days)
            ):
                changes.append(
                    ARCHIVE, accepted.withColumnRenamed("message", "line_text"), read_at
                )


def build_replay_collector(replay: Replay) -> Collector:
    """Build a collector that drains a replay's inbox and writes to the replay folder."""
    return Collector(
        source=replay.inboxes[0],
        topics=f"{replay.folder}/topics",
        archive=f"{replay.folder}/archive",
        checkpoint=f"{replay.folder}/collector-progress",
        pace=replay.job.pace,
    )


def collect_logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the server timestamp to raw requests, archive them and route them to their topic.

    Returns one row per request. Those that aren't JSON objects get topic ``rejected``, no message.
    """
    replay = Replay(read_for_parsing(spark, data_dir, "log_requests"))
    collector = build_replay_collector(replay)
    replay.run(
        lambda *_: collector.start(spark), split_by_arrival(replay.feeds, "received_at")
    )
    return collector.routed(spark).drop("rejected_text")


def _read_routed_requests(
    store: Store, days: Collection[str] | None = None, since: int | None = None
) -> DataFrame:
    null_string = lit(None).cast("string")
    topic_dfs = [
        store.read(table, days, since).select(
            "topic_offset",
            lit(name),
            expr(ARRIVAL_MS),
            "log_date",
            "payload",
            null_string,
        )
        for name, table in TOPICS.items()
    ]
    rejected = store.read(REJECTED_REQUESTS, days, since)
    topic_dfs.append(
        rejected.select(
            "request_id", lit(REJECTED), "ts", "log_date", null_string, "log_string"
        )
    )
    return reduce(DataFrame.union, topic_dfs).toDF(
        "request_id", "topic", "ts", "log_date", "message", "rejected_text"
    )
