"""Look up and update the stored rows that a micro-batch can affect.

Jobs that must be exact for any input order cannot bound their state with a watermark, which would
drop late data. Jobs that recompute time ranges keep their state in tables instead. A batch's cost
depends on the range it touches rather than the full history: days are pruned by partition, times
by file name and devices by a semi-join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    forall,
    inline,
    struct,
    unix_millis,
    zeroifnull,
)

from firstlight.functions import clock
from firstlight.sources.store import (
    MAX_TIME,
    REMOVED_COLUMN,
    Changes,
    Scope,
    Store,
    Table,
)


def filter_by_batch_keys(
    stored_df: DataFrame, batch: DataFrame, *keys: str
) -> DataFrame:
    """Return the stored rows whose ``keys`` occur in the batch.

    Spark chooses the join strategy by size.
    """
    keys_df = batch.select(struct(*keys).alias("_wanted")).distinct()
    return stored_df.join(keys_df, struct(*keys) == col("_wanted"), "left_semi")


def read_batch_partitions(
    store: Store, table: Table, batch: DataFrame, *keys: str
) -> DataFrame:
    """Read the partitions of ``table`` that the batch touches, filtered to the batch's ``keys``."""
    return filter_by_batch_keys(
        store.read(table, Scope.of(batch, table).days), batch, *keys
    )


@dataclass(frozen=True)
class Extent:
    """The row count and inclusive time range of a batch."""

    rows: int
    low: int
    high: int

    @classmethod
    def of(cls, batch: DataFrame, time_column: str = "ts") -> "Extent":
        """Compute a batch's extent. An empty batch yields zero rows and an empty range."""
        row_count, low, high = batch.agg(
            count("*"), F.min(time_column), F.max(time_column)
        ).first()
        return cls(row_count, low, high) if row_count else cls(0, 0, -1)

    def widened(self, before: int = 0, after: int = 0) -> "Extent":
        """Return a copy with the range padded by ``before`` and ``after``."""
        return Extent(self.rows, self.low - before, self.high + after)

    def open_ended(self) -> "Extent":
        """Return a copy with no upper bound."""
        return Extent(self.rows, self.low, MAX_TIME)

    def holds(self, time_expr: str) -> Column:
        """Return a predicate that checks whether ``time_expr`` is within the range."""
        return expr(time_expr).between(self.low, self.high)

    def stored(self, store: Store, table: Table) -> DataFrame:
        """Read the rows of ``table`` within the time range.

        The table's day partitions must be derived from its time expression.
        """
        days = None if self.low <= self.high else []
        if table.day_column and days is None:
            first_day = clock.epoch_ms_to_date(self.low)
            last_day = clock.epoch_ms_to_date(self.high)
            days = [
                day for day in store.day_folders(table) if first_day <= day <= last_day
            ]
        return store.read(table, days, self.low).filter(self.holds(table.time))


def diff_rows(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows inserted or updated in ``after``, plus deleted rows flagged as ``_removed``."""
    row = struct(*table.columns)
    old, new = col("old"), col("new")
    old_df = table.conform(before).select(*table.key, row.alias("old"))
    new_df = table.conform(after).select(*table.key, row.alias("new"))
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(inline(array(coalesce(new, old))), new.isNull().alias(REMOVED_COLUMN))
    )


def apply_diff(
    changes: Changes, table: Table, before: DataFrame, after: DataFrame
) -> None:
    """Replace the stored rows ``before`` with ``after``, merging only the rows that differ."""
    changes.merge(table, diff_rows(table, before, after))


def receipts_table(name: str) -> Table:
    """Define a table of the messages a job has processed, partitioned by arrival date."""
    schema = "feed STRING, log_id BIGINT, arrived BIGINT, arrival_date STRING"
    return Table(name, schema, day_column="arrival_date", time="arrived")


def deduplicate_deliveries(
    batch: DataFrame, changes: Changes, receipts: Table
) -> DataFrame:
    """Return the batch's distinct unprocessed messages and record them in ``receipts``.

    Messages are matched on ``feed`` and ``log_id``. Duplicates share an arrival time, so only
    receipts in the batch's arrival time range are read. For in-order input, there are very few.
    """
    messages = batch.withColumn("arrived", unix_millis("arrived_at")).drop("arrived_at")
    extent = Extent.of(messages, "arrived")
    processed_df = extent.stored(changes.store, receipts)
    new_df = changes.cached(
        messages.distinct().join(processed_df, ["feed", "log_id"], "left_anti")
    )
    changes.append(
        receipts,
        new_df.withColumn("arrival_date", clock.log_date("arrived")),
        extent.high,
    )
    return new_df


def increment_counters(changes: Changes, table: Table, deltas: DataFrame) -> None:
    """Add ``deltas`` to a keyed table's counters, deleting rows whose counters all become zero."""
    counters = [name for name in table.columns if name not in table.key]
    sums = [zeroifnull(F.sum(name)).alias(name) for name in counters]
    deltas = changes.cached(deltas.groupBy(*table.key).agg(*sums))
    scope = Scope.of(deltas, table)
    stored_df = filter_by_batch_keys(
        changes.store.read(table, scope.days, scope.since), deltas, *table.key
    )
    totals = deltas.unionByName(stored_df).groupBy(*table.key).agg(*sums)
    is_zero = forall(array(*counters), lambda total: total == 0)
    changes.merge(
        table, changes.cached(totals.withColumn(REMOVED_COLUMN, is_zero)), scope
    )
