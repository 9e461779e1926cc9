"""Data quality checks for daily price bars, and revisions introduced by new fetches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    row_number,
    struct,
    when,
)

from market_lake.operators.prices import distinct_bars
from market_lake.schemas import PRICE_BARS

_PRICE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adjusted_close",
)


def price_bar_quality(bars: DataFrame) -> DataFrame:
    """Report each ticker's date range and its duplicate, invalid, zero-volume and missing bars.

    A day is missing if it is within the ticker's date range and only other tickers have a bar on it.
    """
    error_flags = {
        "nonpositive_bars": least(*_PRICE_COLUMNS) <= 0,
        "range_errors": (least("open_price", "close_price") < col("low_price"))
        | (greatest("open_price", "close_price") > col("high_price")),
        "no_volume_bars": col("volume") <= 0,
    }
    daily_counts = (
        bars.withColumns(error_flags)
        .groupBy("stock", "trade_date", *error_flags)
        .count()
    )
    ticker_stats = daily_counts.groupBy("stock").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        count("*").alias("bars"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *[count_if(name).alias(name) for name in error_flags],
    )
    # The calendar has one row per day regardless of the number of tickers, so both the
    # unpartitioned window and the broadcast stay small.
    day_number = row_number().over(Window.orderBy("trade_date"))
    calendar = bars.select("trade_date").distinct().withColumn("number", day_number)
    missing_days = col("last_number") - col("first_number") + 1 - col("bars")
    return (
        ticker_stats.join(
            broadcast(calendar.toDF("first_date", "first_number")), "first_date"
        )
        .join(broadcast(calendar.toDF("last_date", "last_number")), "last_date")
        .select(*ticker_stats.columns, missing_days.alias("missing_days"))
    )


def price_revisions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Summarize how overwriting each incoming ticker's history would change its stored bars.

    A bar is ``added``, ``withdrawn``, ``corrected`` (a value other than the adjusted close
    changed), ``readjusted`` (only the adjusted close changed), or ``unchanged``. ``revised_from``
    is the earliest stored date that would change, which shows how far back published figures
    would be affected.
    """
    bar_key = ["stock", "trade_date"]
    unadjusted = struct(
        *[name for name in PRICE_BARS.names if name not in (*bar_key, "adjusted_close")]
    )
    values = struct(unadjusted.alias("traded"), "adjusted_close")
    incoming_tickers = incoming.select("stock").distinct()
    replaced_bars = distinct_bars(stored).join(incoming_tickers, "stock", "left_semi")
    old = replaced_bars.select(*bar_key, values.alias("old"))
    new = distinct_bars(incoming).select(*bar_key, values.alias("new"))
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .when(col("old.traded") != col("new.traded"), "corrected")
        .when(col("old") != col("new"), "readjusted")
        .otherwise("unchanged")
    )
    change_types = ("added", "withdrawn", "corrected", "readjusted", "unchanged")
    revised_date = when(~change_type.isin("added", "unchanged"), col("trade_date"))
    return (
        old.join(new, bar_key, "full")
        .groupBy("stock")
        .agg(
            *[count_if(change_type == name).alias(name) for name in change_types],
            F.min(revised_date).alias("revised_from"),
        )
    )
