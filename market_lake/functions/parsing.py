"""Parse the text of landed files into records, fields and typed values.

Spark's CSV reader can't read inside archives, binds columns by position and doesn't expose a
record's field count. These expressions parse the same format from a text column instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType

from market_lake.schemas import DATE, DOUBLE, LONG

_QUOTED_TEXT_PATTERN = r'(?:[^"]+|"")*+'

# Matches one non-empty record. A quote opens a quoted field only at the start of a field; inside
# one, delimiters and line breaks are literal. The pattern behaves the same in Java and Python.
RECORD_PATTERN = rf'(?:(?<![^;\r\n])"{_QUOTED_TEXT_PATTERN}"?|[^"\r\n]+|")++'

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Required format for each type. A cast alone would also accept "2023", " 12", "1d" and "NaN".
_TYPE_PATTERNS = {
    DATE: ISO_DATE_PATTERN,
    LONG: r"-?\d+",
    DOUBLE: r"-?(?:\d+(?:\.\d*)?|\.\d+)",
}


def split_records(text: Column | str) -> Column:
    """Split text into an array of records, skipping empty lines."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a ``;``-delimited record into an array of unquoted fields."""
    fields = regexp_extract_all(
        concat(lit(";"), record), lit(rf';((?:"{_QUOTED_TEXT_PATTERN})?+[^;]*)'), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ";")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, pattern, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, returning null if it is empty or invalid for that type."""
    if data_type not in _TYPE_PATTERNS:
        return when(cell != "", cell)
    return when(
        cell.rlike(rf"^{_TYPE_PATTERNS[data_type]}\z"), cell.try_cast(data_type)
    )
