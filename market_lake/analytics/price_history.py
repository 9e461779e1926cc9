"""Summary statistics over each ticker's price history.

Bars are deduplicated before windowing, so each ticker's partition has at most one row per day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    quarter,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from market_lake.operators.prices import distinct_bars


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("stock").orderBy("trade_date")


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the distinct bars with a positive adjusted close."""
    return distinct_bars(bars.filter(col("adjusted_close") > 0))


def rolling_price_stats(bars: DataFrame) -> DataFrame:
    """Compute the 20-bar and 200-bar moving averages and the 52-week high and low for each bar.

    Spark recomputes a sliding frame in full for every row, so only the 20-bar average uses one. The
    200-bar average is the mean of ten non-overlapping 20-bar averages.
    """
    date_window = ticker_date_window()
    mean_20 = avg("adjusted_close").over(date_window.rowsBetween(-19, 0))
    mean_200 = (
        sum(lag("mean_20", offset).over(date_window) for offset in range(0, 200, 20))
        / 10
    )
    moving_averages = (
        filter_valid_bars(bars)
        .select("stock", "trade_date", "adjusted_close")
        .withColumn("mean_20", when(row_number().over(date_window) >= 20, mean_20))
        .withColumn("mean_200", mean_200)
    )
    return _with_trailing_range(
        moving_averages, days=365, high="high_52w", low="low_52w"
    )


def _with_trailing_range(bars: DataFrame, days: int, high: str, low: str) -> DataFrame:
    """Add the high and low over the trailing ``days`` calendar days, using cumulative frames.

    Dates are bucketed into periods of ``days`` days. A bar's range covers its own period to date,
    plus the part of the previous period after the same day offset. Each bar is therefore also
    copied into the next period, with the copy flagged as ``lent``.
    """
    epoch_day = unix_date("trade_date")
    exploded_df = bars.withColumn("lent", explode(lit([False, True]))).withColumns(
        {
            "period": floor(epoch_day / days) + col("lent").cast("int"),
            "day": pmod(epoch_day, days),
        }
    )
    prefix_window = Window.partitionBy("stock", "period").orderBy("day", desc("lent"))
    suffix_window = Window.partitionBy("stock", "period").orderBy(desc("day"), "lent")
    current_close, prior_close = (
        when(condition, col("adjusted_close"))
        for condition in (~col("lent"), col("lent"))
    )
    range_cols = {
        high: greatest(
            F.max(current_close).over(prefix_window),
            F.max(prior_close).over(suffix_window),
        ),
        low: least(
            F.min(current_close).over(prefix_window),
            F.min(prior_close).over(suffix_window),
        ),
    }
    return (
        exploded_df.withColumns(range_cols)
        .filter(~col("lent"))
        .drop("lent", "period", "day")
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars by month. ``monthly_return`` is null if the previous month is missing."""
    # Repartition by ticker so the monthly aggregation and the window share one shuffle.
    daily_df = filter_valid_bars(bars).repartition("stock")
    monthly_df = daily_df.groupBy(
        "stock", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").alias("bars"),
        min_by("open_price", "trade_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "trade_date").alias("close_price"),
        max_by("adjusted_close", "trade_date").alias("adjusted_close"),
        F.sum("volume").alias("volume"),
        F.sum(col("close_price") * col("volume")).alias("traded_value"),
    )
    month_window = Window.partitionBy("stock").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    monthly_return = (
        col("adjusted_close") / lag("adjusted_close").over(month_window) - 1
    )
    return monthly_df.withColumn("monthly_return", when(is_consecutive, monthly_return))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    close = col("adjusted_close")
    trade_date = col("trade_date")
    full_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trough_candidate = struct(
        (close / col("peak")).alias("remaining"), trade_date, "peak"
    )
    bars_with_trough = (
        filter_valid_bars(bars)
        .withColumn("peak", F.max(close).over(ticker_date_window()))
        .withColumn("trough", F.min(trough_candidate).over(full_window))
    )
    has_drawdown = col("trough.remaining") < 1
    trough_date = col("trough.trade_date")
    at_peak = has_drawdown & (close >= col("trough.peak"))
    return bars_with_trough.groupBy("stock").agg(
        (1 - F.min("trough.remaining")).alias("drawdown"),
        F.min(when(at_peak, trade_date)).alias("peak_date"),
        F.min(when(has_drawdown, trough_date)).alias("trough_date"),
        F.min(when(at_peak & (trade_date > trough_date), trade_date)).alias(
            "recovery_date"
        ),
    )


def approx_turnover_quantiles(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate market-wide quantiles of daily traded value per quarter.

    The relative rank error is at most 1/``accuracy``.
    """
    traded_bars = bars.filter((col("close_price") > 0) & (col("volume") > 0))
    turnover_df = distinct_bars(traded_bars).withColumn(
        "value", col("close_price") * col("volume")
    )
    percentiles = (10, 50, 90, 99)
    quarterly_df = turnover_df.groupBy(
        year("trade_date").alias("year"), quarter("trade_date").alias("quarter")
    ).agg(
        count("*").alias("bars"),
        percentile_approx("value", [p / 100 for p in percentiles], accuracy).alias(
            "quantiles"
        ),
    )
    quantile_cols = [
        col("quantiles")[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    ]
    return quarterly_df.select("year", "quarter", "bars", *quantile_cols)
