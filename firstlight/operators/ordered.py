"""Ordered window operators that never sort a hot key in a single task.

A regular key is one window partition. Rows of hot keys are sorted across the cluster and split
into equal-sized slices, regardless of skew in time, and each slice is its own window partition.
State needed from other slices is computed from one summary row per slice, and added to the slice
as a boundary row that is dropped afterwards.

The ``order_by`` columns must be non-null. Rows with the same key and ordering values must be exact
duplicates, and are deduplicated. The input is read more than once, so it should be cheap to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from firstlight.functions import clock
from firstlight.operators.skew import HotKeys
from firstlight.session import staged

ROWS_PER_SLICE = 50_000


def with_adjacent_rows(
    rows: DataFrame, key: str, order_by: Sequence[str], fields: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the adjacent rows' ``order_by`` and ``fields``.

    ``previous`` is null for a key's first row, and ``next`` for its last.
    """
    hot_rows, regular_rows = _range_partition_hot_keys(rows, key, order_by)
    record = struct(*order_by, *fields)
    by_slice = Window.partitionBy(key).orderBy("_slice")
    boundary_rows = (
        hot_rows.groupBy(key, "_slice")
        .agg(F.min(record).alias("first"), F.max(record).alias("last"))
        .withColumn(
            "guests", array(lag("last").over(by_slice), lead("first").over(by_slice))
        )
        .select(key, "_slice", inline("guests"), lit(True).alias("_guest"))
        .filter(col(order_by[0]).isNotNull())
    )
    window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    adjacent_cols = {
        "previous": lag(record).over(window),
        "next": lead(record).over(window),
    }
    return (
        _drop_duplicates(
            _union_all(hot_rows, regular_rows, boundary_rows), order_by, window
        )
        .withColumns(adjacent_cols)
        .filter(col("_guest").isNull())
        .select(*rows.columns, "previous", "next")
    )


def with_running_sums(
    rows: DataFrame, key: str, order_by: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add a per-key running sum of each named expression, including the current row."""
    hot_rows, regular_rows = _range_partition_hot_keys(
        rows.withColumns(dict(sums)), key, order_by
    )
    # A boundary row holds the totals of earlier slices. Its null ordering columns sort first.
    boundary_rows = (
        hot_rows.groupBy(key, "_slice")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumns(
            {name: F.sum(name).over(_preceding_slices_window(key)) for name in sums}
        )
    )
    window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        _drop_duplicates(
            _union_all(hot_rows, regular_rows, boundary_rows), order_by, window
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in sums})
        .filter(col(order_by[0]).isNotNull())
        .drop("_slice")
    )


def asof_join(
    rows: DataFrame,
    candidates: DataFrame,
    key: str,
    order_by: Sequence[str],
    name: str,
    tolerance: int,
    forward: bool = False,
) -> DataFrame:
    """Add the struct ``name`` holding the key's nearest candidate within ``tolerance``, or null.

    ``order_by`` must start with the time column. By default the match is the last candidate by
    ``order_by`` at or before the row's time; with ``forward``, it is the first at or after it.
    Rows and candidates are unioned and sorted into one timeline, which avoids a many-to-many join.
    """
    time_col, *tie_breakers = order_by
    nearest_agg, direction = (F.min, desc) if forward else (F.max, asc)
    candidate = struct(*order_by, *candidates.drop(key, *order_by).columns).alias(
        "_candidate"
    )
    is_left_row = col("_candidate").isNull()
    sort_cols = [direction(time_col), is_left_row, *tie_breakers]
    timeline = _union_all(rows, candidates.select(key, *order_by, candidate))
    hot_rows, regular_rows = _range_partition_hot_keys(timeline, key, sort_cols)
    boundary_rows = (
        hot_rows.groupBy(key, "_slice")
        .agg(nearest_agg("_candidate").alias("_candidate"))
        .withColumn(
            "_candidate", nearest_agg("_candidate").over(_preceding_slices_window(key))
        )
        .filter(~is_left_row)
        .withColumn(time_col, col("_candidate")[time_col])
    )

    window = Window.partitionBy(key, "_slice").orderBy(*sort_cols)
    match = nearest_agg("_candidate").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_tolerance = F.abs(col(name)[time_col] - col(time_col)) <= tolerance
    return (
        _union_all(hot_rows, regular_rows, boundary_rows)
        .withColumns(
            {name: match, "_copy": _is_duplicate([is_left_row, *order_by], window)}
        )
        .filter(is_left_row & ~col("_copy"))
        .select(*rows.columns, when(is_within_tolerance, col(name)).alias(name))
    )


def _range_partition_hot_keys(
    rows: DataFrame, key: str, order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Return distinct hot-key rows with a ``_slice`` increasing by ``order_by``, and the rest.

    A distributed sort picks its partition boundaries by sampling, so the slices are materialised
    once to keep them stable.
    """
    is_hot = HotKeys.of(rows, [key], ROWS_PER_SLICE).condition()
    if is_hot is None:
        return rows.limit(0).withColumn("_slice", lit(0)), rows
    slice_id = clock.slot(col("_position"), ROWS_PER_SLICE)
    sorted_rows = rows.filter(is_hot).distinct().orderBy(key, *order_by)
    indexed = sorted_rows.withColumn("_position", monotonically_increasing_id())
    return staged(indexed.select(*rows.columns, slice_id.alias("_slice"))), rows.filter(
        ~is_hot
    )


def _preceding_slices_window(key: str) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    for df in others:
        first = first.unionByName(df, allowMissingColumns=True)
    return first


def _is_duplicate(dedup_cols: Sequence[Column | str], window: WindowSpec) -> Column:
    return struct(*dedup_cols).eqNullSafe(lag(struct(*dedup_cols)).over(window))


def _drop_duplicates(
    rows: DataFrame, order_by: Sequence[str], window: WindowSpec
) -> DataFrame:
    return (
        rows.withColumn("_copy", _is_duplicate(order_by, window))
        .filter(~col("_copy"))
        .drop("_copy")
    )
