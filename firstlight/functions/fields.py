"""Predicates and conversions for individual fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    expr,
    lit,
    nullif,
    when,
)


def column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name."""
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. Whitespace counts as content."""
    return column(text).isNotNull() & (column(text) != "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(column(text), lit(""))


def epoch_ms(text: Column) -> Column:
    """Parse 1 to 14 digits as epoch milliseconds; return null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,14}\z"), text.try_cast("bigint"))


def whole_number(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint; return null for anything else."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the lowest six bits of ``position``."""
    one = lit(1).cast("bigint")
    return call_function("shiftleft", one, position.bitwiseAND(63).cast("int"))


def weighted_sum(columns: Iterable[str], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the named columns."""
    terms = (
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(columns, weights, strict=True)
    )
    return expr(" + ".join(terms))


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows matching ``condition``."""
    return count_if(condition) / count("*")
