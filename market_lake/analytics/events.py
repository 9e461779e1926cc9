"""Event study of market-adjusted returns around filing publication dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    lag,
    product,
    row_number,
    sequence,
    when,
)

from market_lake.analytics.returns import market_returns
from market_lake.execution import materialize
from market_lake.operators.prices import get_company_tickers
from market_lake.operators.relational import join_aggregate

# Range join bin size in trading days. Events explode to one row per block instead of one per day.
_BLOCK_DAYS = 64


def filing_event_returns(
    raw_income: DataFrame,
    tickers: DataFrame,
    returns: DataFrame,
    drift_end_day: int = 60,
) -> DataFrame:
    """Compute market-adjusted growth factors around publication, per filing and company ticker.

    Day 0 is the first trading day on or after the filing's earliest receipt date. ``reaction``
    covers trading days -1 to 1 and ``drift`` covers days 2 to ``drift_end_day``; each is null if
    the ticker has no returns in that window. Filings received before the first trading day or after
    the last are excluded.
    """
    returns = materialize(returns)
    # Market returns have one row per day, so the global sort and both broadcasts stay small.
    date_window = Window.orderBy("trade_date")
    market = market_returns(returns).withColumns(
        {
            "day": row_number().over(date_window),
            "since": coalesce(
                date_add(lag("trade_date").over(date_window), 1), "trade_date"
            ),
        }
    )
    calendar = market.select(
        explode(sequence("since", "trade_date")).alias("published"),
        col("day").alias("start"),
    )
    filings = (
        raw_income.dropna(subset=["cnpj_cia", "dt_refer", "dt_receb"])
        .groupBy(col("cnpj_cia").alias("cnpj"), "dt_refer")
        .agg(F.min("dt_receb").alias("published"))
    )
    events = filings.join(get_company_tickers(tickers), "cnpj").join(
        broadcast(calendar), "published"
    )
    events = materialize(events)

    def block_index(day: Column) -> Column:
        return floor(day / _BLOCK_DAYS)

    day = col("day")
    first_day = col("start") - 1
    last_day = col("start") + drift_end_day
    factors = returns.join(broadcast(market), "trade_date").select(
        "stock",
        "day",
        block_index(day).alias("block"),
        ((1 + col("daily_return")) / (1 + col("market_return"))).alias("factor"),
    )
    factor = col("factor")
    is_reaction = day <= col("start") + 1
    reaction = when(is_reaction, factor)
    drift = when(~is_reaction, factor)
    # Many companies can share a placeholder ticker, so compute each (ticker, day) only once.
    # Force sort-merge joins: stored events compress so well Spark would broadcast millions of rows.
    event_returns = (
        events.select("stock", "start")
        .distinct()
        .withColumn(
            "block", explode(sequence(block_index(first_day), block_index(last_day)))
        )
        .join(factors.hint("merge"), ["stock", "block"])
        .filter(day.between(first_day, last_day))
        .groupBy("stock", "start")
        .agg(
            count(reaction).alias("reaction_days"),
            product(reaction).alias("reaction"),
            count(drift).alias("drift_days"),
            product(drift).alias("drift"),
        )
    )
    events = events.select("cnpj", "dt_refer", "stock", "published", "start")
    return join_aggregate(events, event_returns.hint("merge"), ["stock", "start"]).drop(
        "start"
    )
