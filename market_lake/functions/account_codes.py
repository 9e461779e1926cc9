"""Helpers for hierarchical, dot-separated account codes.

Codes are compared as exact strings: ``3.10`` is not a child of ``3.1``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    left,
    length,
    lit,
    octet_length,
    replace,
    substring_index,
    when,
)


def code_depth(code: Column | str) -> Column:
    """Return the code's depth in the hierarchy: the number of dots plus one."""
    return octet_length(code) - octet_length(replace(code, lit("."))) + 1


def parent_code(code: Column | str) -> Column:
    """Return the prefix before the code's last dot, or null if it has no dot."""
    prefix_length = length(code) - length(substring_index(code, ".", -1)) - 1
    return when(prefix_length >= 0, left(code, prefix_length))


def code_at_depth(code: Column | str, depth: Column | str) -> Column:
    """Return the code's ancestor at ``depth``, or the code itself if it is no deeper than that."""
    return call_function("substring_index", code, lit("."), depth)
