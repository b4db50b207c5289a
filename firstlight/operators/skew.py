"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from firstlight.session import cached, checkpoint

ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 400_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for ``rows``: up to one per core, or more to limit task size."""
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(2, usable_cores, math.ceil(rows / MAX_ROWS_PER_TASK))


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the key columns, with a salt bucket count for each.

    The target bucket size is the larger of ``rows_per_salt`` and the total row count divided by
    ``MAX_HOT_KEYS``. Every key that needs multiple buckets is listed, and this sizing limits them
    to ``MAX_HOT_KEYS``. Keys are stored as hashes, so the table takes 16 bytes per row and is
    safe to broadcast.
    """

    keys: Sequence[str]
    table: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], rows_per_salt: int) -> "HotKeys":
        """Detect hot keys in ``rows``, reading only key columns and shuffling only counts."""
        counts = rows.groupBy(xxhash64(*keys).alias("_key_hash")).count()
        min_bucket_size = counts.agg(F.sum("count") / MAX_HOT_KEYS).scalar()
        num_salts = ceil(col("count") / greatest(lit(rows_per_salt), min_bucket_size))
        table = counts.select("_key_hash", num_salts.alias("_salts")).filter(
            col("_salts") > 1
        )
        return cls(keys, table)

    def condition(self) -> Column | None:
        """Return a predicate matching rows with a hot key, or ``None`` if there are none."""
        hashes = [key_hash for key_hash, _ in self.table.collect()]
        return xxhash64(*self.keys).isin(hashes) if hashes else None

    def deal(self, rows: DataFrame, *salt_cols: str) -> DataFrame:
        """Assign each row a ``_salt`` by hashing ``salt_cols``, or the whole row by default."""
        # Include the partition ID so that identical rows can get different salts.
        hash_cols = salt_cols or (*rows.columns, spark_partition_id())
        salt = pmod(xxhash64(*hash_cols), "_salts")
        return self._with_salts(rows).select(
            *rows.columns, zeroifnull(salt).alias("_salt")
        )

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every ``_salt`` of its key."""
        salts = sequence(lit(0), zeroifnull(col("_salts") - 1))
        return self._with_salts(rows).select(
            *rows.columns, explode(salts).alias("_salt")
        )

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        join_condition = xxhash64(*self.keys) == col("_key_hash")
        return rows.join(broadcast(self.table), join_condition, "left")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    most_rows: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` that has few rows per key.

    Rows with a hot key are salted, and their lookup rows are replicated once per salt; other keys
    are not split. The result matches an unsalted join. ``most_rows`` is an optional upper bound
    on the row count, used to skip hot key detection when the input is too small to have any.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    if most_rows is not None and most_rows <= ROWS_PER_SALT:
        return rows.join(lookup, list(keys), how)
    hot_keys = HotKeys.of(rows, keys, ROWS_PER_SALT)
    return _join_on_salted_keys(hot_keys.deal(rows), lookup, hot_keys, how)


@contextmanager
def joined_often(
    rows: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache ``rows`` and yield a function that inner-joins them to a lookup with few rows per key.

    The rows are salted if skewed, partitioned and sorted once, so each join shuffles only the
    lookup side.
    """
    hot_keys = HotKeys([key], checkpoint(HotKeys.of(rows, [key], rows_per_salt).table))
    is_skewed = not hot_keys.table.isEmpty()
    df, keys = (hot_keys.deal(rows), [key, "_salt"]) if is_skewed else (rows, [key])
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with cached(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    ) as partitioned:
        if is_skewed:
            yield lambda lookup: _join_on_salted_keys(
                partitioned, lookup, hot_keys, "inner"
            )
        else:
            yield lambda lookup: partitioned.join(lookup, key)


def _join_on_salted_keys(
    salted: DataFrame, lookup: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    if salted.select(*hot_keys.keys).dtypes != lookup.select(*hot_keys.keys).dtypes:
        raise TypeError(
            f"{hot_keys.keys} must have the same types on both sides to hash alike"
        )
    return salted.join(hot_keys.repeat(lookup), [*hot_keys.keys, "_salt"], how).drop(
        "_salt"
    )
