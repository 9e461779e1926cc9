"""Prices job: load landed payloads into raw bars per ticker and one trusted price table."""

from functools import partial

from pyspark.sql import DataFrame

from market_lake.execution import run_concurrently, scratch_scope
from market_lake.operators.prices import (
    FIRST_TRUSTED_YEAR,
    get_distinct_tickers,
    trusted_prices,
)
from market_lake.plans.screening import quarantine_payloads, screen_payloads
from market_lake.sources.lake import Lake, require_tables
from market_lake.sources.landing import Landing
from market_lake.sources.payloads import (
    get_latest_valid_payloads,
    filter_listed_payloads,
)
from market_lake.sources.price_store import write_fetches


@scratch_scope()
def load_prices(
    landing: Landing, lake: Lake, strict: bool = False, since: int = FIRST_TRUSTED_YEAR
) -> None:
    """Load the landed payloads for active tickers. Files for other tickers are never read."""
    require_tables("prices", lake.active_companies)
    active_payloads = filter_listed_payloads(
        landing.payloads(), lake.active_companies.read()
    )
    load_raw_prices(active_payloads, lake, strict)
    run_concurrently(
        lake.spark,
        partial(store_trusted_prices, lake, lake.raw_prices.read(), since),
        partial(report_unpriced_tickers, lake),
    )


def load_raw_prices(
    payloads: DataFrame, lake: Lake, strict: bool = False, increment: bool = False
) -> DataFrame:
    """Store the latest valid payload per ticker, quarantine invalid ones, and return the tickers.

    A ticker without a valid payload keeps its existing bars.
    """
    return store_payloads(lake, screen_payloads(payloads, strict), increment)


def store_payloads(
    lake: Lake, validated: DataFrame, increment: bool = False
) -> DataFrame:
    """Like ``load_raw_prices``, for payloads that have already been validated."""
    latest_payloads = get_latest_valid_payloads(validated)
    run_concurrently(
        lake.spark,
        partial(write_fetches, latest_payloads, lake),
        partial(quarantine_payloads, lake, validated, keep_earlier=increment),
    )
    return latest_payloads.select("stock")


def store_trusted_prices(
    lake: Lake, bars: DataFrame, since: int = FIRST_TRUSTED_YEAR
) -> DataFrame:
    """Rebuild the trusted price table for active companies and return the stored data."""
    return lake.prices.publish(
        trusted_prices(bars, lake.active_companies.read(), since)
    )


def report_unpriced_tickers(lake: Lake) -> None:
    """Report active tickers with no bars in ``raw/rejects/unpriced_tickers`` for refetching."""
    priced_tickers = lake.raw_prices.read().select("stock").distinct()
    active_tickers = get_distinct_tickers(lake.active_companies.read())
    lake.report(
        "unpriced_tickers", active_tickers.join(priced_tickers, "stock", "left_anti")
    )
