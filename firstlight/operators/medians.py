"""Exact medians of groups too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firstlight.operators.ordered import with_running_sums


def lower_median(histogram: DataFrame, key: str, value: str) -> DataFrame:
    """Compute each key's lower ``median`` from a histogram with one ``count`` per key and value.

    A running sum starts at minus the key's total count and adds twice each value's count in sorted
    order. The median is the first value at which the sum is non-negative. Nulls are ignored.
    """
    counts = histogram.filter(col(value).isNotNull())
    offsets = counts.groupBy(key).agg(
        F.min(value).alias(value), (-F.sum("count")).alias("step")
    )
    deltas = offsets.union(counts.select(key, value, 2 * col("count")))
    return (
        with_running_sums(deltas, key, [value, "step"], {"balance": col("step")})
        .filter(col("balance") >= 0)
        .groupBy(key)
        .agg(F.min(value).alias("median"))
    )
