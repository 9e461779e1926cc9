"""Daily returns, market returns and per-ticker risk metrics."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_samp,
    date_from_unix_date,
    datediff,
    lag,
    product,
    sqrt,
    stddev_samp,
    unix_date,
    var_samp,
    when,
    year,
)

from market_lake.analytics.price_history import ticker_date_window, filter_valid_bars
from market_lake.functions.numbers import safe_divide

TRADING_DAYS = 252

# Returns across longer gaps or outside these bounds come from trading suspensions and bad prices.
MAX_GAP_DAYS = 7
PLAUSIBLE_RETURN_RANGE = (-0.5, 1.0)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute the total return between each ticker's consecutive valid bars, regardless of gaps."""
    lagged_df = filter_valid_bars(bars).withColumns(
        {
            "previous_date": lag("trade_date").over(ticker_date_window()),
            "previous_close": lag("adjusted_close").over(ticker_date_window()),
        }
    )
    return lagged_df.dropna(subset="previous_date").select(
        "stock",
        "trade_date",
        "previous_date",
        datediff("trade_date", "previous_date").alias("gap_days"),
        (col("adjusted_close") / col("previous_close") - 1).alias("daily_return"),
    )


def counted_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns for risk metrics, excluding long gaps and implausible outliers."""
    lower_bound, upper_bound = PLAUSIBLE_RETURN_RANGE
    daily_return = col("daily_return")
    is_plausible = (
        (col("gap_days") <= MAX_GAP_DAYS)
        & (daily_return > lower_bound)
        & (daily_return < upper_bound)
    )
    return (
        daily_returns(bars)
        .where(is_plausible)
        .select("stock", "trade_date", "daily_return")
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute market breadth and the equal-weighted mean return for each day."""
    return returns.groupBy("trade_date").agg(
        count("*").alias("tickers"),
        count_if(col("daily_return") > 0).alias("advancers"),
        count_if(col("daily_return") < 0).alias("decliners"),
        avg("daily_return").alias("market_return"),
    )


def market_index(returns: DataFrame) -> DataFrame:
    """Build an equal-weighted total return index with base 100, including delisted tickers."""
    # The unpartitioned window processes one row per day, regardless of the number of tickers.
    cumulative_growth = product(1 + col("market_return")).over(
        Window.orderBy("trade_date")
    )
    return market_returns(returns).withColumn("index_level", 100 * cumulative_growth)


def ticker_beta(returns: DataFrame, min_observations: int = 30) -> DataFrame:
    """Compute annualised volatility, beta and market correlation per ticker and year."""
    market = market_returns(returns).select("trade_date", "market_return")
    # Market returns have one row per day, so they are small enough to broadcast.
    joined_df = returns.join(broadcast(market), "trade_date")
    ticker_col = "daily_return"
    market_col = "market_return"
    ticker_varies, market_varies = (
        F.min(name) < F.max(name) for name in (ticker_col, market_col)
    )
    covariance = covar_samp(ticker_col, market_col)
    correlation = safe_divide(
        covariance, stddev_samp(ticker_col) * stddev_samp(market_col)
    )
    yearly_stats = joined_df.groupBy("stock", year("trade_date").alias("year")).agg(
        count("*").alias("observations"),
        (stddev_samp(ticker_col) * TRADING_DAYS**0.5).alias("volatility"),
        when(market_varies, safe_divide(covariance, var_samp(market_col))).alias(
            "beta"
        ),
        when(market_varies & ticker_varies, correlation).alias("correlation"),
    )
    return yearly_stats.where(col("observations") >= min_observations)


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility per day, and each return standardised by the prior day's volatility.

    Uses pandas because the variance is recursive, which window functions cannot express without
    overflowing on long histories. Each ticker's group has at most one row per day.
    """

    def compute_ewma_variance(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        variance = (pdf["daily_return"] ** 2).ewm(alpha=1 - decay, adjust=False).mean()
        return pdf.assign(variance=variance, previous=variance.shift(fill_value=0.0))

    variance_df = (
        returns.select("stock", unix_date("trade_date").alias("day"), "daily_return")
        .groupBy("stock")
        .applyInPandas(
            compute_ewma_variance,
            "stock string, day int, daily_return double, variance double, previous double",
        )
    )
    return variance_df.select(
        "stock",
        date_from_unix_date("day").alias("trade_date"),
        sqrt(TRADING_DAYS * col("variance")).alias("volatility"),
        safe_divide("daily_return", sqrt("previous")).alias("shock"),
    )
