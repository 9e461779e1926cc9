"""Return and risk metrics from the daily bars of all tickers, including delisted ones."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.analytics import corporate_actions, events, price_history, returns
from market_lake.operators.listings import trusted_tickers
from market_lake.sources.snapshot import Snapshot


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total returns between consecutive bars for each ticker."""
    return returns.daily_returns(Snapshot(spark, data_dir).bars())


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and the 52-week range per ticker and day."""
    return price_history.rolling_price_stats(Snapshot(spark, data_dir).bars())


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into monthly bars with volume, traded value and return."""
    return price_history.monthly_bars(Snapshot(spark, data_dir).bars())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return price_history.max_drawdown(Snapshot(spark, data_dir).bars())


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide quantiles of daily traded value per quarter, for liquidity cutoffs."""
    return price_history.approx_turnover_quantiles(Snapshot(spark, data_dir).bars())


def dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dividends, dividend yield and splits per ticker and year."""
    return corporate_actions.dividend_yield(Snapshot(spark, data_dir).bars())


def adjusted_close_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute adjusted closes from dividends and splits, alongside the vendor's values."""
    return corporate_actions.adjusted_close_rebuild(Snapshot(spark, data_dir).bars())


def holding_rate_of_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized buy-and-hold internal rate of return (IRR) for each ticker."""
    return corporate_actions.holding_rate_of_return(Snapshot(spark, data_dir).bars())


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted total-return index, with daily market breadth."""
    return returns.market_index(
        returns.counted_returns(Snapshot(spark, data_dir).bars())
    )


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annual volatility and market beta."""
    return returns.ticker_beta(
        returns.counted_returns(Snapshot(spark, data_dir).bars())
    )


def smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted (EWMA) daily volatility and each return relative to it."""
    return returns.ewma_volatility(
        returns.counted_returns(Snapshot(spark, data_dir).bars())
    )


def filing_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's abnormal returns at a filing's release and over the next 60 days."""
    snapshot = Snapshot(spark, data_dir)
    tickers_df = trusted_tickers(snapshot.securities())
    returns_df = returns.counted_returns(snapshot.bars())
    return events.filing_event_returns(
        snapshot.statement("dre"), tickers_df, returns_df
    )
