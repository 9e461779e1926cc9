"""Point-in-time panel for backtesting, where each row uses only data available as of its date.

The market panel has look-ahead and survivorship bias: it contains restated figures, only surviving
companies, and share counts that may have been backfilled from later quarters.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from market_lake.analytics.companies import company_quarters, valid_share_counts
from market_lake.execution import materialize
from market_lake.operators.accounts import union_statements
from market_lake.operators.indicators import (
    DEFAULT_RULES,
    consolidate_indicators,
    indicator_accounts,
)
from market_lake.operators.listings import (
    deduplicate_forms,
    filter_equity_securities,
    filter_exchange_listed,
    filter_live_listings,
    filter_valid_tickers,
)
from market_lake.operators.prices import distinct_bars, with_ticker
from market_lake.operators.relational import join_as_of


def as_filed_panel(
    raw_statements: Mapping[str, DataFrame],
    securities: DataFrame,
    shares: DataFrame,
    bars: DataFrame,
) -> DataFrame:
    """Return one row per original filing and ticker that was active on its ``received`` date.

    The original filing is the one with the lowest available ``versao``. Companies that were later
    delisted are included. The share count and unadjusted close are the latest values as of the
    receipt date. Each has its own date column and is null if no value was available yet.
    """
    filing_key = ["cnpj_cia", "dt_refer"]
    first_versions = materialize(
        union_statements(raw_statements)
        .groupBy(*filing_key)
        .agg(F.min("versao").alias("versao"))
    )
    original_statements = {
        report: lines.join(first_versions, first_versions.columns, "left_semi")
        for report, lines in raw_statements.items()
    }
    filings = (
        union_statements(original_statements)
        .dropna(subset="dt_receb")
        .groupBy(col("cnpj_cia").alias("cnpj"), "dt_refer", "versao")
        .agg(F.max("dt_receb").alias("received"))
    )
    share_counts = valid_share_counts(shares).withColumnRenamed(
        "dt_refer", "shares_date"
    )
    filings_with_shares = join_as_of(
        filings, share_counts, ["cnpj"], "received", "shares_date"
    )
    listed_filings = materialize(_join_active_tickers(filings_with_shares, securities))

    # Many companies can share a placeholder ticker, so look up each (ticker, date) price only once.
    close_prices = distinct_bars(bars.filter(col("close_price") > 0)).select(
        "stock", col("trade_date").alias("price_date"), "close_price"
    )
    ticker_dates = listed_filings.select("stock", "received").distinct()
    prices = join_as_of(ticker_dates, close_prices, ["stock"], "received", "price_date")

    indicators = company_quarters(
        consolidate_indicators(indicator_accounts(original_statements))
    )
    return (
        listed_filings.join(prices, ["stock", "received"])
        .join(indicators, ["cnpj", "dt_refer"])
        .select(
            "cnpj",
            "stock",
            "dt_refer",
            "versao",
            "received",
            *[rule.indicator.lower() for rule in DEFAULT_RULES],
            "shares_date",
            "total_stocks",
            "price_date",
            "close_price",
        )
    )


def _join_active_tickers(filings: DataFrame, securities: DataFrame) -> DataFrame:
    forms = deduplicate_forms(
        filter_exchange_listed(filter_equity_securities(securities))
    )
    forms = forms.withColumnRenamed("cnpj_companhia", "cnpj")
    security_key = ["cnpj", "valor_mobiliario"]
    filing_securities = filings.join(forms.select(*security_key).distinct(), "cnpj")
    effective_forms = join_as_of(
        filing_securities, forms, security_key, "received", "data_referencia"
    )
    active_listings = with_ticker(
        filter_valid_tickers(filter_live_listings(effective_forms)),
        col("codigo_negociacao"),
    )
    return active_listings.select(*filings.columns, "stock").distinct()
