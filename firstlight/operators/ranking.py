"""First-row and top-N selection per group. Both reduce groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return each group's first row by ``order_by``, nulls first, plus any named ``aggregates``.

    Ties are broken by the remaining columns, so the result is deterministic across task retries.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    return (
        rows.groupBy(*keys)
        .agg(
            F.min(struct(*order_by, *other_cols)).alias("_first"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(
            *(name if name in keys else f"_first.{name}" for name in rows.columns),
            *aggregates,
        )
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, numbered from 1 in ``place``.

    Spark plans a partial group limit, so each task shuffles at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)
