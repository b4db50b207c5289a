"""Deduplicate client retries: requests on the same day with the same client time and payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    unhex,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions import clock
from firstlight.sources.store import Changes, Store, Table
from firstlight.sources.tables import read_table
from firstlight.streaming.firsts import (
    Deduplicator,
    is_passthrough,
    with_passthrough_rows,
)
from firstlight.streaming.job import Job
from firstlight.streaming.replay import Replay, split_by_arrival

UPLOADS = Table(
    "uploads",
    "log_date STRING, upload BINARY, received_at TIMESTAMP, request_id BIGINT, collector STRING, "
    "client_time BIGINT, log_string STRING",
    key=("log_date", "upload"),
)
# Maps each request to its upload. One row per request, even if it is read more than once.
UPLOAD_REQUESTS = Table(
    "upload_requests",
    "log_date STRING, upload BINARY, received_at TIMESTAMP, request_id BIGINT",
    key=("request_id",),
    time="unix_millis(received_at)",
)

_UPLOAD_DEDUPLICATOR = Deduplicator(UPLOADS, UPLOADS.key, ("received_at", "request_id"))


def start_retry_dedup(requests: DataFrame, job: Job) -> StreamingQuery:
    """Store each upload's earliest request and payload, and map every request to its upload.

    Uploads are keyed by a SHA-256 digest. A request with a null client time or payload cannot be
    identified as a retry, so it counts as a separate upload.
    """
    content = concat(col("client_time").cast("string"), lit(" "), "log_string")
    dedup_key = coalesce(content, col("request_id").cast("string"))
    keyed = requests.withColumns(
        {
            "log_date": clock.log_date(unix_millis("received_at")),
            "upload": unhex(sha2(dedup_key, 256)),
        }
    )
    stream = with_passthrough_rows(
        _UPLOAD_DEDUPLICATOR.track(keyed, job), keyed.select(UPLOAD_REQUESTS.columns)
    )
    return job.start(stream, _upsert_uploads)


def upload_report(store: Store) -> DataFrame:
    """Return each upload's earliest request, with its distinct request count as ``copies``."""
    counts = (
        store.read(UPLOAD_REQUESTS)
        .groupBy(*UPLOADS.key)
        .agg(count("*").alias("copies"))
    )
    ts = unix_millis("received_at").alias("ts")
    uploads = store.read(UPLOADS).join(counts, list(UPLOADS.key))
    return uploads.select("request_id", "log_date", ts, "copies")


def request_retry_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate client retries so that they do not inflate launch and event counts.

    Returns one row per upload, with its earliest request and its request count (``copies``).
    """
    replay = Replay(read_table(spark, data_dir, "log_requests"))
    return upload_report(
        replay.run(start_retry_dedup, split_by_arrival(replay.feeds, "received_at"))
    )


def _upsert_uploads(batch: DataFrame, changes: Changes) -> None:
    _UPLOAD_DEDUPLICATOR.save(batch, changes)
    changes.merge(
        UPLOAD_REQUESTS,
        batch.filter(is_passthrough()).select(UPLOAD_REQUESTS.columns).distinct(),
    )
