"""Calendar quarter helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, date_sub, floor, lit, make_date


def with_quarter(df: DataFrame, date: Column | str) -> DataFrame:
    """Add the ``quarter`` (1 to 4) and ``year`` of a date."""
    return df.withColumns({"quarter": F.quarter(date), "year": F.year(date)})


def with_next_quarter(df: DataFrame, date: Column | str) -> DataFrame:
    """Add the ``quarter`` and ``year`` of the following quarter; Q4 rolls over to next year's Q1."""
    return with_quarter(df, add_months(date, 3))


def quarter_number(year: Column, quarter: Column) -> Column:
    """Return a sequential quarter number, so that quarters can be subtracted across years."""
    return year * 4 + quarter - 1


def quarter_number_of(date: Column | str) -> Column:
    """Return the sequential quarter number of a date."""
    return quarter_number(F.year(date), F.quarter(date))


def quarter_start(number: Column) -> Column:
    """Return the first day of the quarter with the given sequential number."""
    return make_date(floor(number / 4), number % 4 * 3 + 1, lit(1))


def quarter_end(number: Column) -> Column:
    """Return the last day of the quarter with the given sequential number."""
    return date_sub(quarter_start(number + 1), 1)
