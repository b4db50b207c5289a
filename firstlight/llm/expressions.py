"""Building blocks for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, log2, sequence, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced many times."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum or max) in O(log n) passes."""

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), array, apply_pass
        )

    def apply_pass(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(values, scan)
