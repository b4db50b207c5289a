"""Deduplicate a stream into a table with the first row per key, regardless of batching or order.

The first row is computed as a minimum, so read order and duplicates do not affect it. It is
maintained by a streaming aggregation: Spark pre-aggregates hot keys before the shuffle, and a
micro-batch looks up only its own keys in the state store, regardless of the table size.

Rows carry their micro-batch timestamp, which is stable across retries. A key's first row is new if
it has the current batch's timestamp. Any row that an earlier batch wrote for that key is in a file
written since the key was first read, so only those files are scanned.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from firstlight.functions import clock
from firstlight.operators.ranking import first_per_key
from firstlight.sources.files import Folder
from firstlight.sources.lookups import filter_by_batch_keys
from firstlight.sources.store import MAX_TIME, Changes, Scope, Table
from firstlight.sources.topics import read_folder
from firstlight.streaming.job import Job


class DeduplicationUpdate(NamedTuple):
    """The rows that a batch added to a table, and the existing rows they replaced."""

    added: DataFrame
    displaced: DataFrame

    def as_counts(self, keys: Sequence[str], count_column: str) -> DataFrame:
        """Return ``keys`` with a count delta: +1 per added row and -1 per replaced row."""
        increments = self.added.select(*keys, lit(1).alias(count_column))
        return increments.union(self.displaced.select(*keys, lit(-1)))


@dataclass(frozen=True)
class Deduplicator:
    """Maintains the first row per ``keys``, sorted by ``order``, in ``table``.

    When a job starts without a checkpoint, existing rows are ranked by the ``order`` columns that
    the table has. Missing columns are null and sort first, so such rows are never replaced.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str] = ()

    def track(
        self,
        df: DataFrame,
        job: Job,
        known: DataFrame | None = None,
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Return a stream of the first row for each key in a batch, with ``is_news`` set if new.

        Keys in ``known`` are never flagged as new. ``extra_keys`` distinguish rows that are not
        meant for the table, and are null in all other rows.
        """
        return self._compete(df, self._inherited(job, known), [*self.keys, *extra_keys])

    def scope(self, new_rows: DataFrame) -> Scope:
        """Return the scope of the table that may hold earlier rows for the keys in ``new_rows``."""
        return Scope.of(new_rows, self.table, since="first_read_at", until="read_at")

    def save(self, batch: DataFrame, changes: Changes) -> DeduplicationUpdate:
        """Upsert the new rows of a batch produced by ``track``."""
        new_rows = batch.filter("is_news")
        return DeduplicationUpdate(
            new_rows, changes.merge(self.table, new_rows, self.scope(new_rows))
        )

    def _compete(
        self, df: DataFrame, seed_rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        # Otherwise the state schema would depend on whether a batch contains seed rows.
        if not all(field.nullable for field in df.schema):
            raise ValueError("all columns of the rows must be nullable")
        candidates = df.withColumn("read_at", batch_timestamp_ms()).unionByName(
            seed_rows.withColumn("read_at", lit(0)), allowMissingColumns=True
        )
        first_rows = first_per_key(
            candidates,
            keys,
            [*self.order, "read_at"],
            first_read_at=F.min("read_at"),
            was_read=F.max("read_at") > 0,
        )
        is_new = col("read_at") == batch_timestamp_ms()
        return (
            first_rows.filter("was_read").drop("was_read").withColumn("is_news", is_new)
        )

    def _inherited(self, job: Job, known: DataFrame | None) -> DataFrame:
        """Return a stream of stored rows not written by this job, used to seed its state."""
        seed_table = _handover(self.table, [*self.keys, *self.order])
        if not Folder(job.store.spark, job.checkpoint).names_in("offsets"):
            with job.store.step() as changes:
                stored = job.store.read(self.table).select(seed_table.columns)
                if known is not None:
                    stored = stored.unionByName(
                        known.select(*self.keys), allowMissingColumns=True
                    )
                if known is not None or job.store.day_folders(self.table):
                    changes.replace_days(seed_table, [None], stored)
        source = f"{job.store.folder_of(seed_table)}?ignoreMissingFiles=true"
        return read_folder(job.store.spark, source, seed_table.schema)


@dataclass(frozen=True, kw_only=True)
class WatermarkDeduplicator(Deduplicator):
    """A ``Deduplicator`` that evicts state for keys whose ``period`` is older than ``memory``.

    ``period`` derives the start of the day or hour from the keys, in epoch milliseconds. Late rows
    for an evicted period are deduplicated against the table rather than dropped. So are
    future-dated rows, which would otherwise advance the watermark and evict current state.
    """

    period: Callable[[], Column]
    memory: str

    def follow(
        self, df: DataFrame, job: Job, passthrough_df: DataFrame | None = None
    ) -> DataFrame:
        """Union the tracked stream with ``df`` itself, which must have ``ts`` and ``arrived_at``.

        A step that needs more of the feed can avoid an extra scan by passing ``passthrough_df``, a
        superset of ``df``. It must filter out the extra rows before calling ``save``.
        """
        period = timestamp_millis(self.period())
        is_plausible_ts = col("ts") <= unix_millis("arrived_at") + clock.HOUR_MS
        period_columns = {"period": when(is_plausible_ts, period)}
        watermarked = (
            df.withColumns(period_columns)
            .filter(is_plausible_ts)
            .withWatermark("period", self.memory)
        )
        seed_rows = self._inherited(job, None).withColumn("period", period)
        tracked = self._compete(watermarked, seed_rows, [*self.keys, "period"])
        return with_passthrough_rows(
            tracked,
            (df if passthrough_df is None else passthrough_df).withColumns(
                period_columns
            ),
        )

    def save(self, batch: DataFrame, changes: Changes) -> DeduplicationUpdate:
        """Write the new rows of a batch produced by ``follow``."""
        # Collect one row per hour or day. A join on period would skew most of a batch to one task.
        period = unix_millis("period")
        periods = batch.groupBy(period).agg(bool_or(~is_passthrough())).collect()
        if not periods:
            empty_df = changes.store.read(self.table, days=[])
            return DeduplicationUpdate(empty_df, empty_df)
        added, replaced = super().save(batch, changes)
        untracked_periods = [
            start for start, is_tracked in periods if start is None or not is_tracked
        ]
        if not untracked_periods:
            return DeduplicationUpdate(added, replaced)
        untracked_rows = batch.filter(
            is_passthrough() & (period.isNull() | period.isin(untracked_periods))
        )
        scope = Scope.of(untracked_rows, self.table)
        stored = filter_by_batch_keys(
            changes.store.read(self.table, scope.days), untracked_rows, *self.keys
        )
        existing_keys = stored.select(*self.keys).union(added.select(*self.keys))
        first_rows = first_per_key(untracked_rows, self.keys, self.order)
        new_rows = changes.cached(
            first_rows.join(existing_keys, list(self.keys), "left_anti")
        )
        changes.append(self.table, new_rows, until=MAX_TIME)
        return DeduplicationUpdate(added.unionByName(new_rows), replaced)


def batch_timestamp_ms() -> Column:
    """Return the start time of the current micro-batch's first attempt, in epoch milliseconds."""
    return unix_millis(current_timestamp())


def with_passthrough_rows(tracked: DataFrame, df: DataFrame) -> DataFrame:
    """Union the unaggregated rows of ``df`` with the tracked stream so a step receives both."""
    return tracked.unionByName(
        df.withColumn("read_at", batch_timestamp_ms()), allowMissingColumns=True
    )


def is_passthrough() -> Column:
    """Return whether a row was added by ``with_passthrough_rows``."""
    return col("is_news").isNull()


def register_external_keys(changes: Changes, table: Table, df: DataFrame) -> None:
    """Register keys added by another job with the stream that maintains ``table``, if any."""
    seed_table = _handover(table, table.key)
    if changes.store.day_folders(seed_table):
        changes.append(seed_table, df)


def _handover(table: Table, columns: Sequence[str]) -> Table:
    fields = (
        f"{f.name} {f.dataType.simpleString()}"
        for f in table.fields
        if f.name in columns
    )
    return Table(f"{table.name}_handover", ", ".join(fields), day_column=None)
