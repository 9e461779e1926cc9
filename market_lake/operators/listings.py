"""Identify exchange-listed companies and their tickers."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    struct,
)

from market_lake.operators.relational import (
    conform_columns,
    first_per_key,
    desc_nulls_last,
    asc_nulls_last,
)

# Values used in registration forms for shares, units (share bundles) and the exchange market.
SHARE_TYPE_SPELLINGS = ("Ações", "Acoes", "ações", "acoes")
UNIT_TYPES = ("Unit",)
EXCHANGE_MARKET = "Bolsa"

# Maps raw column names to trusted column names.
TICKER_COLUMNS = {
    "cnpj_companhia": "cnpj",
    "data_referencia": "dt_refer",
    "segmento": "segmento",
    "codigo_negociacao": "stock",
}

_SECURITY_KEY = ("cnpj_companhia", "valor_mobiliario")
_DATED_SECURITY_KEY = (*_SECURITY_KEY, "data_referencia")
_FALLBACK_TIE_BREAK_COLUMNS = (
    "codigo_negociacao",
    "data_fim_listagem",
    "data_fim_negociacao",
    "mercado",
    "segmento",
)


def filter_equity_securities(
    securities: DataFrame,
    spellings: Sequence[str] = SHARE_TYPE_SPELLINGS,
    unit_types: Sequence[str] = UNIT_TYPES,
) -> DataFrame:
    """Keep securities whose type contains one of ``spellings`` or equals one of ``unit_types``.

    With the defaults, bonds (``Obrigações``) also match, while ``AÇÕES`` and ``Units`` don't.
    """
    security_type = col("valor_mobiliario")
    return securities.filter(
        reduce(
            or_, map(security_type.contains, spellings), security_type.isin(*unit_types)
        )
    )


def filter_exchange_listed(securities: DataFrame) -> DataFrame:
    """Keep securities traded on the exchange rather than over the counter."""
    return securities.filter(col("mercado") == EXCHANGE_MARKET)


def keep_latest_listing(
    securities: DataFrame, tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Keep the latest dated form per company and security type, whether live or delisted."""
    order = [
        *desc_nulls_last("data_referencia"),
        *tie_break,
        *asc_nulls_last(*_FALLBACK_TIE_BREAK_COLUMNS),
    ]
    return first_per_key(
        securities.filter(isnotnull("data_referencia")), _SECURITY_KEY, order
    )


def _is_live() -> Column:
    return isnull("data_fim_negociacao") & isnull("data_fim_listagem")


def filter_live_listings(securities: DataFrame) -> DataFrame:
    """Keep securities with neither a trading end date nor a listing end date."""
    return securities.filter(_is_live())


def filter_valid_tickers(securities: DataFrame) -> DataFrame:
    """Keep securities whose untrimmed ticker has five or six characters."""
    return securities.filter(length("codigo_negociacao").between(5, 6))


def latest_equity_forms(
    securities: DataFrame, tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest exchange form per company and equity type, including delistings."""
    return keep_latest_listing(
        filter_exchange_listed(filter_equity_securities(securities)), tie_break
    )


def get_live_tickers(latest_forms: DataFrame) -> DataFrame:
    """Return the distinct valid, live tickers from the output of ``latest_equity_forms``."""
    return conform_columns(
        filter_valid_tickers(filter_live_listings(latest_forms)), TICKER_COLUMNS
    ).distinct()


def trusted_tickers(
    securities: DataFrame, tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Return the tickers of equities still listed on the exchange.

    Delistings are filtered out after selecting the latest form. Filtering first would let an older
    form make a delisted company appear active.
    """
    return get_live_tickers(latest_equity_forms(securities, tie_break))


def get_distinct_companies(accounts: DataFrame) -> DataFrame:
    """Return the distinct pairs of tax ID and regulator code in trusted accounts."""
    return accounts.select("cnpj", "cd_cvm").distinct()


def join_listings(companies: DataFrame, tickers: DataFrame) -> DataFrame:
    """Inner join companies to their listings on tax ID."""
    return companies.join(tickers, "cnpj")


def active_companies(assets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return companies with a trusted asset statement and a live ticker.

    ``dt_refer`` comes from the listing.
    """
    return join_listings(get_distinct_companies(assets), tickers)


def filter_active_companies(accounts: DataFrame, active: DataFrame) -> DataFrame:
    """Keep the rows of active companies, without duplicating rows for those with several tickers.

    Spark broadcasts the companies if they are small enough. Otherwise, the semi-join lets adaptive
    query execution split a skewed company's rows across tasks.
    """
    return accounts.join(active.select("cnpj"), "cnpj", "left_semi").select(
        *accounts.columns
    )


def deduplicate_forms(securities: DataFrame) -> DataFrame:
    """Keep one form per company, security type and date, dropping rows with a null key."""
    valid_forms = securities.dropna(subset=_DATED_SECURITY_KEY)
    return first_per_key(
        valid_forms, _DATED_SECURITY_KEY, asc_nulls_last(*_FALLBACK_TIE_BREAK_COLUMNS)
    )


def listing_history(securities: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each security's ticker, market, segment and status.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current row. Unlike the
    trusted tickers, the history retains delistings and covers every security type and market.
    """
    state = struct(
        col("codigo_negociacao").alias("stock"),
        "mercado",
        "segmento",
        _is_live().alias("is_live"),
    )
    security_window = Window.partitionBy(*_SECURITY_KEY).orderBy("data_referencia")
    changes = (
        deduplicate_forms(securities)
        .select(*_DATED_SECURITY_KEY, state.alias("state"))
        .withColumn("previous", lag("state").over(security_window))
        .filter(~equal_null("state", "previous"))
    )
    return changes.select(
        col("cnpj_companhia").alias("cnpj"),
        "valor_mobiliario",
        col("data_referencia").alias("valid_from"),
        lead("data_referencia").over(security_window).alias("valid_to"),
        "state.*",
    )
