"""Null-safe arithmetic that returns null instead of raising when a result is undefined."""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, size, sort_array, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = _to_column(value)
    return when(value > 0, value)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two columns, returning null unless the divisor is positive."""
    return _to_column(dividend) / positive_or_null(divisor)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``, preserving nulls."""
    value = _to_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def array_median(values: Column) -> Column:
    """Return the exact median of an array, or null if it is empty.

    For an even length, this is the mean of the two middle values.
    """
    sorted_values = sort_array(values)
    length = size(values)
    lower_idx = ((length - 1) / 2).cast("int")
    upper_idx = (length / 2).cast("int")
    return (get(sorted_values, lower_idx) + get(sorted_values, upper_idx)) / 2
