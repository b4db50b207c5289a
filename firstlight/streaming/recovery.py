"""Recovery scenarios for the recorder: a mid-batch crash, a lost checkpoint, a repeated export."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firstlight.maintenance.export import validate_export, cached_detail, export_detail
from firstlight.operators.dedup import deduplicate_device_days
from firstlight.outputs import DETAIL, detail_with_origin
from firstlight.sources.store import Store
from firstlight.sources.tables import read_for_parsing, read_table
from firstlight.sources.warehouse import FolderWarehouse
from firstlight.streaming.job import Job, Step
from firstlight.streaming.recorder import batch_report, record_topic, replay_topic
from firstlight.streaming.replay import Replay, split_by_arrival


class PlannedCrash(RuntimeError):
    """Raised deliberately to simulate a crash."""


class CrashingJob(Job):
    """A job that fails after writing a batch but before committing it to the checkpoint."""

    @classmethod
    def like(cls, job: Job) -> "CrashingJob":
        """Return a crashing copy of ``job`` with the same tables and checkpoint."""
        return cls(job.store, job.checkpoint, job.pace)

    def apply(self, step: Step, batch: DataFrame, batch_id: int) -> None:
        """Write the batch, then fail before Spark can commit it."""
        super().apply(step, batch, batch_id)
        raise PlannedCrash(f"stopping after the rows of batch {batch_id}")


def await_crash(query: StreamingQuery) -> None:
    """Wait for a ``CrashingJob`` query to hit its injected crash. Re-raise any other failure."""
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if PlannedCrash.__name__ not in str(exc):
            raise


def check_recorded_counts(store: Store) -> None:
    """Raise unless the row count reported by the recorder matches the detail table."""
    reported_count = batch_report(store).agg(F.sum("recorded")).first()[0] or 0
    stored_count = store.read(DETAIL).count()
    if reported_count != stored_count:
        raise RuntimeError(
            f"{reported_count} rows were reported, but the detail table has {stored_count}"
        )


def dau_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the recorder mid-stream to verify that no rows are lost or duplicated.

    Returns one row per arrival batch, with counts of messages, invalid messages and recorded rows.
    """
    replay = Replay(read_for_parsing(spark, data_dir, "startup_topic"))
    store = _run_with_crash(
        replay, partial(record_topic, replay.inboxes[0], starting="earliest")
    )
    check_recorded_counts(store)
    return batch_report(store)


def dau_stream_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into an existing detail table, simulating a lost checkpoint.

    Returns the table, where ``origin`` distinguishes existing rows from those added by the stream.
    The topic is replayed twice, and the second run adds no rows.
    """
    replay = Replay(read_for_parsing(spark, data_dir, "startup_topic"))
    store = replay.job.store
    store.append(DETAIL, read_table(spark, data_dir, "dau_history"))
    existing_files = store.files(DETAIL)

    replay_topic(replay)
    reset_job = replace(replay.job, checkpoint=f"{replay.folder}/fresh-progress")
    record_topic(replay.inboxes[0], reset_job, starting="earliest").awaitTermination()
    return detail_with_origin(store, existing_files, "stream")


def warehouse_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recorder's output into a warehouse table, so resent rows create no duplicates.

    The warehouse is seeded with historical rows, and the recorder starts with empty state. It
    crashes once after sending a batch, and its full table is re-exported at the end. Returns the
    warehouse table.
    """
    replay = Replay(read_for_parsing(spark, data_dir, "startup_topic"))
    warehouse = FolderWarehouse(f"{replay.folder}/warehouse")
    warehouse.send(deduplicate_device_days(read_table(spark, data_dir, "dau_history")))
    start_query = partial(
        record_topic, replay.inboxes[0], starting="earliest", warehouse=warehouse
    )
    store = _run_with_crash(replay, start_query)
    with cached_detail(store):
        validate_export(store, warehouse)
        export_detail(store, warehouse)
    return warehouse.read(spark)


def _run_with_crash(
    replay: Replay, start_query: Callable[[Job], StreamingQuery]
) -> Store:
    delivery_filters = split_by_arrival(replay.feeds)
    for index, condition in enumerate(delivery_filters):
        replay.deliver(condition)
        if index == len(delivery_filters) // 2:
            await_crash(start_query(CrashingJob.like(replay.job)))
        start_query(replay.job).awaitTermination()
    return replay.job.store
