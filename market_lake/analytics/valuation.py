"""Market capitalisation, valuation multiples and stock screens."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    floor,
    isnotnull,
    lit,
    when,
)

from market_lake.analytics.companies import valid_share_counts
from market_lake.execution import materialize
from market_lake.functions.dates import quarter_number, with_quarter
from market_lake.functions.numbers import positive_or_null, safe_divide
from market_lake.operators.prices import get_company_tickers, distinct_bars
from market_lake.operators.ranking import compute_exact_medians, with_row_numbers
from market_lake.operators.relational import (
    first_per_key,
    desc_nulls_last,
    join_as_of,
    null_safe_join,
    asc_nulls_last,
    top_n_per_key,
)

_PERIOD_COLUMNS = ("year", "quarter")

# The statement for quarter Q is published in Q+1, and the median price of Q+1 is labelled Q+2.
_ENTRY_LAG_QUARTERS = 2


def valuation_ratios(panel: DataFrame) -> DataFrame:
    """Compute market cap and valuation multiples per ticker and quarter.

    Quarterly earnings and sales are annualised by multiplying by four. Market cap is the ticker's
    price times the company's total share count.
    """
    sort_order = [
        *desc_nulls_last("dt_refer", "cd_cvm"),
        *asc_nulls_last("cnpj", "segmento"),
    ]
    latest_df = first_per_key(panel, ["stock", *_PERIOD_COLUMNS], sort_order)
    market_cap = positive_or_null("price") * positive_or_null("total_stocks")
    earnings = col("lucro") * 4
    sales = col("receita") * 4
    return latest_df.select(
        "stock",
        *_PERIOD_COLUMNS,
        "cnpj",
        "segmento",
        "price",
        market_cap.alias("market_cap"),
        safe_divide(earnings, market_cap).alias("earnings_yield"),
        safe_divide(market_cap, earnings).alias("price_to_earnings"),
        safe_divide(market_cap, sales).alias("price_to_sales"),
        safe_divide(market_cap, "patrimonio_liquido").alias("price_to_book"),
    )


def segment_summary(valuations: DataFrame) -> DataFrame:
    """Compute counts and exact median multiples per quarter, by listing segment and overall."""
    group_keys = [*_PERIOD_COLUMNS, "all_segments", "segmento"]
    exploded_df = (
        materialize(valuations)
        .withColumn("all_segments", explode(lit([False, True])))
        .withColumn("segmento", when(~col("all_segments"), col("segmento")))
    )
    counts = exploded_df.groupBy(*group_keys).agg(
        count("*").alias("tickers"),
        count_distinct("cnpj").alias("companies"),
        count_if(col("earnings_yield") < 0).alias("loss_tickers"),
    )
    medians = compute_exact_medians(
        exploded_df, group_keys, ["price_to_earnings", "price_to_book"]
    )
    return null_safe_join(counts, medians, group_keys, "left")


def value_screen(valuations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` profitable companies by earnings yield per quarter, one ticker each."""
    profitable_df = valuations.filter(
        (col("earnings_yield") > 0) & isnotnull("price_to_book")
    )
    sort_order = [desc("earnings_yield"), asc("stock")]
    companies = first_per_key(profitable_df, [*_PERIOD_COLUMNS, "cnpj"], sort_order)
    return top_n_per_key(companies, _PERIOD_COLUMNS, sort_order, top_n, "place").select(
        *_PERIOD_COLUMNS, "place", "stock", "cnpj", "earnings_yield", "price_to_book"
    )


def earnings_yield_quintiles(valuations: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean post-publication price return per quarter and earnings yield quintile.

    The entry price is the median for the quarter in which the statement is published, and the exit
    price is the median for the following quarter.
    """
    quarter_index = quarter_number(col("year"), col("quarter"))
    yields = valuations.select(*_PERIOD_COLUMNS, "earnings_yield", "stock").dropna(
        subset="earnings_yield"
    )
    quintile = floor(5 * (col("position") - 1) / col("group_size")).cast("int") + 1
    ranked_df = with_row_numbers(
        yields, _PERIOD_COLUMNS, ["earnings_yield", "stock"]
    ).withColumns({"quintile": quintile, "entry": quarter_index + _ENTRY_LAG_QUARTERS})
    next_quarter_window = (
        Window.partitionBy("stock").orderBy("entry").rangeBetween(1, 1)
    )
    exit_price = first(positive_or_null("price")).over(next_quarter_window)
    forward_returns = prices.withColumn("entry", quarter_index).select(
        "stock", "entry", (safe_divide(exit_price, "price") - 1).alias("price_return")
    )
    return (
        ranked_df.join(forward_returns, ["stock", "entry"], "left")
        .groupBy(*_PERIOD_COLUMNS, "quintile")
        .agg(
            count("*").alias("tickers"),
            count("price_return").alias("priced_tickers"),
            avg("price_return").alias("mean_return"),
        )
    )


def daily_market_cap(
    prices: DataFrame, active_tickers: DataFrame, shares: DataFrame
) -> DataFrame:
    """Compute each ticker's daily market cap from its close and the share count as of that day."""
    listings = get_company_tickers(active_tickers)
    bars = listings.join(prices, "stock").select(
        "cnpj", "stock", "trade_date", "close_price"
    )
    share_counts = listings.join(valid_share_counts(shares), "cnpj")
    share_counts = share_counts.withColumnRenamed("dt_refer", "shares_date")
    bars_with_shares = join_as_of(
        bars, share_counts, ["cnpj", "stock"], "trade_date", "shares_date"
    )
    return bars_with_shares.withColumn(
        "market_cap", positive_or_null("close_price") * col("total_stocks")
    )


def share_class_spread(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Summarise the price ratio between each pair of a company's share classes per quarter.

    A company has at most one active ticker per security type, and the self-join matches a pair only
    on days when both traded, so every joined row contributes to the result.
    """
    traded_bars = distinct_bars(bars.filter(col("close_price") > 0))
    close_prices = get_company_tickers(tickers).join(traded_bars, "stock")
    left_df = close_prices.withColumnsRenamed(
        {"stock": "stock_a", "close_price": "close_a"}
    )
    right_df = close_prices.withColumnsRenamed(
        {"stock": "stock_b", "close_price": "close_b"}
    )
    daily_pairs = left_df.join(right_df, ["cnpj", "trade_date"]).filter(
        col("stock_a") < col("stock_b")
    )
    price_ratio = col("close_b") / col("close_a")
    return (
        with_quarter(daily_pairs, "trade_date")
        .groupBy("cnpj", "stock_a", "stock_b", *_PERIOD_COLUMNS)
        .agg(
            count("*").alias("shared_days"),
            avg(price_ratio).alias("mean_ratio"),
            F.min(price_ratio).alias("low_ratio"),
            F.max(price_ratio).alias("high_ratio"),
        )
    )
