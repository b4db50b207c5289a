"""Run a streaming query whose micro-batches update stored tables.

Spark retries a micro-batch that was in progress when the job stopped. A step's changes are
committed atomically, and every step is idempotent.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, to_json, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firstlight.functions import clock
from firstlight.functions.fields import is_non_empty
from firstlight.operators.logs import is_valid_log
from firstlight.outputs import ARRIVAL_MS
from firstlight.session import alongside
from firstlight.sources.files import Folder
from firstlight.sources.store import Changes, Scope, Store, Table

logger = logging.getLogger(__name__)

Step = Callable[[DataFrame, Changes], None]

# Per-job quarantine for feed rows with no device id or a null or out-of-range timestamp, as JSON.
UNUSABLE_ROWS = Table(
    "unusable_rows",
    "job STRING, reason STRING, arrived_at TIMESTAMP, content STRING",
    day_column="job",
    key=("job", "content"),
    time=ARRIVAL_MS,
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. With ``catch_up``, the stream processes all available data and stops."""

    interval_seconds: int = clock.BATCH_SECONDS
    catch_up: bool = False

    def writer(self, stream: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer for ``stream`` with this trigger and the given checkpoint location."""
        writer = stream.writeStream.option("checkpointLocation", checkpoint)
        if self.catch_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.interval_seconds} seconds")


@dataclass(frozen=True)
class Job:
    """A streaming job's table store, checkpoint location and trigger settings."""

    store: Store
    checkpoint: str
    pace: TriggerConfig = TriggerConfig()

    def part(self, name: str) -> "Job":
        """Return a sub-job that shares this job's tables but has its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def identity(self) -> str:
        """Return the started job's alphanumeric query id, stable for the life of its checkpoint."""
        metadata = Folder(self.store.spark, self.checkpoint).read_json("metadata")
        return metadata["id"].replace("-", "")

    def start(self, stream: DataFrame, step: Step) -> StreamingQuery:
        """Run ``step`` on each micro-batch. For aggregations, it receives the updated groups."""
        writer = self.pace.writer(stream, self.checkpoint).outputMode("update")
        return writer.foreachBatch(
            lambda batch, batch_id: self.apply(step, batch, batch_id)
        ).start()

    def start_on_feed(
        self, job_name: str, feed: DataFrame, stream: DataFrame, step: Step
    ) -> StreamingQuery:
        """Like ``start``, for a stream derived from the valid rows of ``feed``.

        Invalid rows are counted and quarantined under ``job_name``. Finding them takes an extra
        scan, unless the stream already includes them via ``with_unusable``.
        """
        if "unusable" not in stream.columns:
            invalid_rows = feed.filter(~is_valid_log()).select(
                _quarantine_record(job_name, feed).alias("unusable")
            )
            stream = stream.unionByName(invalid_rows, allowMissingColumns=True)
        return self.start(stream, partial(_run_step_with_quarantine, step))

    def start_on_columns(
        self, job_name: str, feed: DataFrame, columns: Sequence[str], step: Step
    ) -> StreamingQuery:
        """Like ``start_on_feed``, for selected ``columns`` of valid rows. Scans the feed once."""
        quarantine_record = when(
            ~is_valid_log(), _quarantine_record(job_name, feed)
        ).alias("unusable")
        return self.start(
            feed.select(*columns, quarantine_record),
            partial(_run_step_with_quarantine, step),
        )

    def apply(self, step: Step, batch: DataFrame, batch_id: int) -> None:
        """Cache a micro-batch, run ``step`` on it and commit the changes."""
        # A batch straight from an aggregation can report an output ordering on columns that it
        # lacks, which Spark cannot cache. Adding a projection clears that ordering.
        projected = batch.withColumn("_batch", lit(batch_id))
        with self.store.step() as changes:
            step(changes.cached(projected).drop("_batch"), changes)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def with_unusable(job_name: str, feed: DataFrame, condition: Column) -> DataFrame:
    """Return the valid rows of ``feed`` matching ``condition``, plus all invalid rows, in one scan.

    Invalid rows carry a quarantine record in ``unusable``. Their ``ts`` is set to null because
    converting it to a date could overflow.
    """
    quarantine_record = when(~is_valid_log(), _quarantine_record(job_name, feed))
    rows = feed.filter(when(is_valid_log(), condition).otherwise(True))
    return rows.withColumns(
        {"unusable": quarantine_record, "ts": when(is_valid_log(), col("ts"))}
    )


def _quarantine_record(job_name: str, feed: DataFrame) -> Column:
    reason = (
        when(~is_non_empty("mid"), "no_mid")
        .when(isnull("ts"), "no_ts")
        .otherwise("ts_out_of_range")
    )
    return struct(
        lit(job_name).alias("job"),
        reason.alias("reason"),
        "arrived_at",
        to_json(struct(*feed.columns), {"timeZone": clock.UTC}).alias("content"),
    )


def _run_step_with_quarantine(step: Step, batch: DataFrame, changes: Changes) -> None:
    invalid_rows = batch.filter("unusable IS NOT NULL").select("unusable.*")
    # Compute the scope first to materialize the cache, so concurrent jobs don't recompute the batch.
    scope = Scope.of(invalid_rows, UNUSABLE_ROWS)
    with alongside(_quarantine, invalid_rows, scope, changes):
        step(batch.filter("unusable IS NULL").drop("unusable"), changes)


def _quarantine(rows: DataFrame, scope: Scope, changes: Changes) -> None:
    if scope.rows:
        logger.info("set aside %d rows without a device or a usable time", scope.rows)
        changes.merge(UNUSABLE_ROWS, rows.distinct(), scope)
