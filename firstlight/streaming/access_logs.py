"""Ingest web server request logs into a landing table, one row per line, and run the collector.

The collector can read these files directly. Landing them first also preserves the raw requests
and their IDs in a table, which is used for audits and for deduplicating retries.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.sources.lookups import Extent
from firstlight.sources.requests import read_requests, with_request_ids
from firstlight.sources.store import Changes, Store, Table
from firstlight.streaming.collector import Collector
from firstlight.streaming.job import Job

LANDED_REQUESTS = Table(
    "landed_requests",
    "request_id BIGINT, received_at TIMESTAMP, collector STRING, log_string STRING, line STRING, "
    "receipt_date STRING",
    day_column="receipt_date",
    time="unix_millis(received_at)",
)


def start_landing(collector: Collector, job: Job) -> list[StreamingQuery]:
    """Ingest the collector's text source into the landing table and start the collector on it."""
    spark = job.store.spark
    landing_path = job.store.folder_of(LANDED_REQUESTS)
    landing_query = job.start(
        read_requests(spark, collector.source, collector.source_format), _land_batch
    )
    if job.pace.catch_up:
        landing_query.awaitTermination()
    return [
        landing_query,
        replace(collector, source=landing_path, source_format="parquet").start(spark),
    ]


def landed_lines(collector: Collector, store: Store) -> DataFrame:
    """Return each landed line's ID, time, destination topic and message text."""
    requests = store.read(LANDED_REQUESTS).withColumn("ts", unix_millis("received_at"))
    return requests.join(collector.routed(store.spark), ["request_id", "ts"]).select(
        format_string("%d-%016x", "ts", "request_id").alias("line_id"),
        "ts",
        "log_date",
        clock.log_hour("ts", collector.time_zone).alias("log_hour"),
        "topic",
        "log_string",
    )


def _land_batch(batch: DataFrame, changes: Changes) -> None:
    lines = batch.withColumn("ts", unix_millis("received_at"))
    extent = Extent.of(lines)
    stored_df = extent.stored(changes.store, LANDED_REQUESTS)
    new_df = with_request_ids(lines).join(
        stored_df, ["request_id", "received_at"], "left_anti"
    )
    # The raw line is only needed when no message could be parsed from it.
    unparsed_line = when(col("log_string").isNull(), col("line"))
    dated_df = new_df.withColumns(
        {"line": unparsed_line, "receipt_date": clock.log_date("ts")}
    )
    changes.append(LANDED_REQUESTS, dated_df, extent.high)
