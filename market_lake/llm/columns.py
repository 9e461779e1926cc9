"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    transform,
    translate,
    when,
)


def to_valid_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(translated)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline an ordinary column's expression into every lambda that references it,
    where it would be re-evaluated for each array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def slice_array(values: Column, start: Column, end: Column) -> Column:
    """Return the zero-based slice ``[start, end)``, clamped to the array bounds."""
    clamped_start = greatest(start, lit(0))
    return F.slice(values, clamped_start + 1, greatest(end - clamped_start, lit(0)))


def in_fold(key: Column | str, num_folds: int, fold: int) -> Column:
    """Check whether the key hashes to ``fold``. Null keys belong to no fold.

    The fold is the CRC-32 of the key as a string, modulo ``num_folds``.
    """
    key = col(key) if isinstance(key, str) else key
    return (crc32(key.cast("string")) % num_folds).eqNullSafe(fold)
