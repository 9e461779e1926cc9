"""Join indicators, share counts and prices into a panel by ticker and quarter."""

from pyspark.sql import DataFrame

from market_lake.functions.dates import with_quarter
from market_lake.operators.relational import fill_gaps, join_aggregate

COMPANY_KEY = ("cnpj",)
FILING_ORDER = ("dt_refer", "cd_cvm")


def join_share_counts(indicators: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``quarter`` and ``year``, and left join the ``total_stocks`` filed in that quarter."""
    quarterly_indicators = with_quarter(indicators, "dt_refer")
    join_keys = ["cnpj", "quarter", "year"]
    share_counts = with_quarter(shares, "dt_refer").select(*join_keys, "total_stocks")
    return quarterly_indicators.join(share_counts, join_keys, "left").select(
        *quarterly_indicators.columns, "total_stocks"
    )


def fundamentals(indicators: DataFrame, shares: DataFrame) -> DataFrame:
    """Join share counts to indicators, forward-filling and then backfilling missing counts.

    Counts filed in a quarter without a statement are never used, and a company's first quarters
    may be backfilled from a later count. Each company's window partition has one row per filing
    date and regulator code, regardless of the number of statement lines.
    """
    return fill_gaps(
        join_share_counts(indicators, shares), "total_stocks", COMPANY_KEY, FILING_ORDER
    )


def join_fundamentals(active: DataFrame, company_fundamentals: DataFrame) -> DataFrame:
    """Join each active listing to its company-level fundamentals for all dates."""
    return active.select("cnpj", "stock", "segmento").join(company_fundamentals, "cnpj")


def join_prices(ticker_fundamentals: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each ticker's quarterly ``price``, dropping quarters without one."""
    joined = join_aggregate(ticker_fundamentals, prices, ["stock", "year", "quarter"])
    return joined.select(*ticker_fundamentals.columns, "price")


def market_panel(
    active: DataFrame, company_fundamentals: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return segment, fundamentals and prior-quarter median price per live ticker and quarter.

    Only currently listed companies are included, so historical analysis of this panel is subject
    to survivorship bias.
    """
    return join_prices(join_fundamentals(active, company_fundamentals), prices)
