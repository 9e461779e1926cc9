"""Shared query helpers: snapshot views of the lake's tables, and temporary storage locations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from market_lake.execution import run_concurrently, create_scratch_dir
from market_lake.operators.accounts import (
    trusted_accounts,
    build_trusted_account_keys,
    union_statements,
)
from market_lake.operators.capital import trusted_share_capital
from market_lake.operators.indicators import consolidate_indicators, indicator_accounts
from market_lake.operators.listings import active_companies, trusted_tickers
from market_lake.operators.panel import fundamentals, market_panel
from market_lake.operators.prices import build_listed_quarterly_prices, trusted_prices
from market_lake.plans.filings import store_trusted
from market_lake.sources.archives import Source
from market_lake.sources.lake import Lake
from market_lake.sources.landing import Landing
from market_lake.sources.snapshot import Snapshot


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty lake scoped to the application's lifetime."""
    return Lake(spark, create_scratch_dir(spark, "lake"))


def create_temp_landing(spark: SparkSession) -> Landing:
    """Create an empty landing directory scoped to the application's lifetime."""
    return Landing(spark, create_scratch_dir(spark, "landing"))


def create_temp_output_path(spark: SparkSession) -> str:
    """Return a default ``output`` path for a query, scoped to the application's lifetime."""
    return f"{create_scratch_dir(spark, 'output')}/result"


class SnapshotViews(Snapshot):
    """A snapshot whose trusted and refined tables are computed on demand instead of stored."""

    def accounts(self) -> DataFrame:
        """Return the union of the three trusted statements."""
        return trusted_accounts(union_statements(self.statements()))

    def indicator_accounts(self) -> DataFrame:
        """Return the subset of ``accounts`` that the built-in indicator rules can match."""
        return indicator_accounts(self.statements())

    def indicators(self) -> DataFrame:
        """Return the seven indicators per company and date."""
        return consolidate_indicators(self.indicator_accounts())

    def tickers(self) -> DataFrame:
        """Return the live tickers."""
        return trusted_tickers(self.securities())

    def shares(self) -> DataFrame:
        """Return the paid-in share counts per quarter."""
        return trusted_share_capital(self.capital())

    def active(self) -> DataFrame:
        """Return the companies that have an asset statement and a live ticker."""
        return active_companies(
            build_trusted_account_keys(self.statement("bpa")), self.tickers()
        )

    def prices(self) -> DataFrame:
        """Return the trusted bars of the active tickers."""
        return trusted_prices(self.bars(), self.active())

    def fundamentals(self) -> DataFrame:
        """Return the indicators with gap-filled share counts."""
        return fundamentals(self.indicators(), self.shares())

    def panel(self) -> DataFrame:
        """Return the market panel."""
        active_df = self.active()
        prices_df = build_listed_quarterly_prices(self.bars(), active_df)
        return market_panel(active_df, self.fundamentals(), prices_df)

    def store_trusted(self, lake: Lake, sources: Sequence[Source]) -> None:
        """Write the trusted tables for ``sources`` to ``lake`` directly from the parsed history."""
        raw_dfs = self.filings()
        run_concurrently(
            self.spark, *[partial(store_trusted, lake, s, raw_dfs[s]) for s in sources]
        )
