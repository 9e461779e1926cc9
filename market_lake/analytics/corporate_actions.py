"""Dividend yields, adjusted prices and holding returns derived from dividends and splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    exp,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    max_by,
    product,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    year,
)

from market_lake.analytics.price_history import ticker_date_window
from market_lake.functions.numbers import positive_or_null
from market_lake.operators.prices import distinct_bars

_ACTION_COLUMNS = ("close_price", "dividend_amount", "split_coefficient")
_DAYS_PER_YEAR = 365

# Enough iterations to narrow the widest possible bracket to double precision.
_BISECTION_ITERATIONS = 72


def _filter_consistent_bars(bars: DataFrame) -> DataFrame:
    close, dividend, split = map(col, _ACTION_COLUMNS)
    return bars.filter((close > 0) & (dividend >= 0) & (split > 0))


def _action_date() -> Column:
    """Return the trade date for bars with a dividend or split, and null otherwise.

    The shared null key lets map-side aggregation combine all other days before the shuffle.
    """
    has_action = (col("dividend_amount") > 0) | (col("split_coefficient") != 1)
    return when(has_action, col("trade_date"))


def dividend_yield(bars: DataFrame) -> DataFrame:
    """Aggregate dividends and splits per ticker and year.

    Each dividend is divided by the same day's close, so mid-year splits do not distort the yield.
    """
    deduplicated_bars = (
        bars.filter(col("close_price") > 0)
        .withColumns({"year": year("trade_date"), "action_date": _action_date()})
        .dropDuplicates(["stock", "year", "action_date"])
    )
    dividend = greatest("dividend_amount", lit(0.0))
    return deduplicated_bars.groupBy("stock", "year").agg(
        count_if(dividend > 0).alias("payments"),
        F.sum(dividend).alias("dividends"),
        F.sum(dividend / col("close_price")).alias("dividend_yield"),
        coalesce(product(positive_or_null("split_coefficient")), lit(1.0)).alias(
            "split_factor"
        ),
    )


def adjusted_close_rebuild(bars: DataFrame) -> DataFrame:
    """Back-adjust closes for dividends and splits, and compare with the vendor's adjusted close."""
    close, dividend, split = map(col, _ACTION_COLUMNS)
    date_desc_window = Window.partitionBy("stock").orderBy(desc("trade_date"))
    later_bars_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    adjustment = product(close / ((close + dividend) * split)).over(later_bars_window)
    adjusted_df = distinct_bars(_filter_consistent_bars(bars)).select(
        "stock",
        "trade_date",
        "adjusted_close",
        (close * coalesce(adjustment, lit(1.0))).alias("rebuilt_close"),
    )
    return adjusted_df.withColumn(
        "vendor_ratio", try_divide("adjusted_close", "rebuilt_close")
    )


def holding_rate_of_return(bars: DataFrame) -> DataFrame:
    """Compute 1 + the annual buy-and-hold internal rate of return (IRR) for each ticker.

    Assumes one share is bought at the first close, dividends are taken in cash, and the position is
    sold at the last close. Tickers with less than a year of history are excluded.
    """
    date_window = ticker_date_window()
    is_first = row_number().over(date_window) == 1
    is_last = lead("trade_date").over(date_window).isNull()
    events = _select_boundary_and_action_bars(_filter_consistent_bars(bars)).select(
        "stock",
        "trade_date",
        first("trade_date").over(date_window).alias("first_date"),
        first("close_price").over(date_window).alias("cost"),
        when(is_first, 1.0).otherwise(col("split_coefficient")).alias("split"),
        (
            col("dividend_amount") + when(is_last, col("close_price")).otherwise(0.0)
        ).alias("paid_per_share"),
    )
    years = datediff("trade_date", "first_date") / _DAYS_PER_YEAR
    cash = col("shares") * col("paid_per_share") / col("cost")
    cash_flow = when(
        (years > 0) & (cash > 0), struct(years.alias("years"), cash.alias("cash"))
    )
    holdings = (
        events.withColumn("shares", product("split").over(date_window))
        .groupBy("stock", "first_date")
        .agg(
            F.max("trade_date").alias("last_date"),
            max_by("shares", "trade_date").alias("final_shares"),
            sort_array(collect_list(cash_flow)).alias("receipts"),
        )
    )
    eligible_holdings = holdings.filter(
        datediff("last_date", "first_date") >= _DAYS_PER_YEAR
    )
    return eligible_holdings.withColumn(
        "growth_factor", _solve_growth_factor(col("receipts"))
    ).drop("receipts")


def _select_boundary_and_action_bars(bars: DataFrame) -> DataFrame:
    """Return each ticker's distinct dividend or split bars, plus its first and last other bars."""
    bar = struct("trade_date", *_ACTION_COLUMNS)
    boundary_bars = array_distinct(array(F.min(bar), F.max(bar)))
    grouped_df = bars.groupBy("stock", _action_date()).agg(boundary_bars.alias("ends"))
    return grouped_df.select("stock", inline("ends"))


def _solve_growth_factor(cash_flows: Column) -> Column:
    """Solve for the annual growth factor at which the cash flows have a present value of 1.

    Expects at most one cash flow per day, sorted by date. The log of the factor is found by
    bisection, bracketed by the rates implied by receiving all cash on the first or the last date.
    """

    def present_value(rate: Column) -> Column:
        return aggregate(
            cash_flows,
            lit(0.0),
            lambda acc, flow: acc + flow["cash"] * exp(-rate * flow["years"]),
        )

    def make_bounds(low: Column, high: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"))

    def bisect(bounds: Column, _step: Column) -> Column:
        midpoint = (bounds["low"] + bounds["high"]) / 2
        return when(
            present_value(midpoint) > 1, make_bounds(midpoint, bounds["high"])
        ).otherwise(make_bounds(bounds["low"], midpoint))

    log_return = log(present_value(lit(0.0)))
    rate_limits = [
        log_return / array_min(cash_flows["years"]),
        log_return / array_max(cash_flows["years"]),
    ]
    steps = sequence(lit(1), lit(_BISECTION_ITERATIONS))
    initial_bounds = make_bounds(least(*rate_limits), greatest(*rate_limits))
    return exp(aggregate(steps, initial_bounds, bisect)["low"])
