"""Consistency checks of tickers and share counts against the prices joined to them in the panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    isnull,
    lag,
    lit,
    product,
    trim,
    upper,
    when,
)

from market_lake.analytics.companies import valid_share_counts
from market_lake.analytics.price_history import ticker_date_window
from market_lake.execution import materialize
from market_lake.operators.lineage import VALID_TICKER_PATTERN
from market_lake.operators.prices import get_company_tickers, distinct_bars
from market_lake.operators.relational import join_as_of, join_aggregate


def ticker_audit(
    tickers: DataFrame, bars: DataFrame, stale_days: int = 365
) -> DataFrame:
    """Assign each company and active ticker the first ``status`` that applies:

    - ``placeholder``: the value is not a valid ticker, even after normalization.
    - ``misspelt``: it differs from the normalized ``clean_stock``, so the panel joins no price.
    - ``shared``: several companies list it, and the panel joins its price to all of them.
    - ``unpriced``: it has no bars.
    - ``stale``: its last bar is over ``stale_days`` older than the latest bar of any ticker, which
      suggests a listing that was never closed.
    - ``ok``.
    """
    clean_stock = upper(trim("stock")).alias("clean_stock")
    listings = tickers.select("cnpj", "stock", clean_stock).dropna().distinct()
    company_counts = listings.groupBy("clean_stock").agg(
        count_distinct("cnpj").alias("holders")
    )
    last_bar_dates = materialize(
        bars.groupBy(col("stock").alias("clean_stock")).agg(
            F.max("trade_date").alias("last_bar")
        )
    )
    days_since_last_bar = datediff(
        last_bar_dates.agg(F.max("last_bar")).scalar(), "last_bar"
    )
    status = (
        when(~col("clean_stock").rlike(VALID_TICKER_PATTERN), "placeholder")
        .when(col("stock") != col("clean_stock"), "misspelt")
        .when(col("holders") > 1, "shared")
        .when(isnull("last_bar"), "unpriced")
        .when(days_since_last_bar > stale_days, "stale")
        .otherwise("ok")
    )
    return (
        join_aggregate(listings, company_counts, ["clean_stock"])
        .join(last_bar_dates, "clean_stock", "left")
        .select(*listings.columns, "holders", "last_bar", status.alias("status"))
    )


def share_split_check(
    shares: DataFrame, tickers: DataFrame, bars: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare each change in a company's share count with its tickers' splits over the same dates.

    Returns one row per ticker and pair of consecutive share counts where the count changed or a
    split occurred. A mismatch means that shares were issued or bought back, or that one source is
    wrong; either way the market value jumps without any change in price.
    """
    listings = get_company_tickers(tickers)
    listing_key = ["cnpj", "stock"]
    split = col("split_coefficient")
    splits = distinct_bars(bars.filter((split > 0) & (split != 1))).select(
        "stock",
        "trade_date",
        product(split).over(ticker_date_window()).alias("split_so_far"),
    )
    share_counts = listings.join(valid_share_counts(shares), "cnpj")
    joined = join_as_of(
        share_counts,
        listings.join(splits, "stock"),
        listing_key,
        "dt_refer",
        "trade_date",
    )

    date_window = Window.partitionBy(*listing_key).orderBy("dt_refer")
    share_count = col("total_stocks")
    cumulative_split = coalesce("split_so_far", lit(1.0))
    ratios = joined.select(
        *listing_key,
        lag("dt_refer").over(date_window).alias("previous_date"),
        "dt_refer",
        (share_count / lag(share_count).over(date_window)).alias("change_ratio"),
        (cumulative_split / lag(cumulative_split).over(date_window)).alias(
            "split_factor"
        ),
    )
    change_ratio = col("change_ratio")
    split_factor = col("split_factor")
    changed = ratios.filter((change_ratio != 1) | (F.abs(split_factor - 1) > tolerance))
    return changed.withColumn(
        "agrees", F.abs(change_ratio / split_factor - 1) <= tolerance
    )
