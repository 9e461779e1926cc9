"""Fundamental analysis and valuation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from market_lake.analytics import as_filed, companies, valuation
from market_lake.execution import materialize, run_concurrently
from market_lake.operators import lineage
from market_lake.operators.accounts import trusted_accounts, union_statements
from market_lake.operators.indicators import consolidate_indicators
from market_lake.operators.listings import filter_active_companies
from market_lake.operators.panel import market_panel
from market_lake.operators.prices import build_listed_quarterly_prices, trusted_prices
from market_lake.queries.views import SnapshotViews
from market_lake.sources.archives import Source
from market_lake.sources.filings import ExtractedFilings


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profitability, liquidity and leverage ratios per company and date."""
    return companies.financial_ratios(SnapshotViews(spark, data_dir).indicators())


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in revenue, net income and assets for each quarter."""
    return companies.year_over_year_growth(SnapshotViews(spark, data_dir).indicators())


def trailing_year_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 12-month revenue and net income from landed quarterly and annual filings."""
    sources = [Source("itr", "dre"), Source("dfp", "dre")]
    filings = ExtractedFilings(SnapshotViews(spark, data_dir).archives(), sources)
    raw_dfs = [filings.records(source, further_columns=False) for source in sources]
    quarterly_df, annual_df = (
        consolidate_indicators(union_statements({"dre": trusted_accounts(raw_df)}))
        for raw_df in raw_dfs
    )
    return companies.trailing_year_results(quarterly_df, annual_df)


def common_size_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express active companies' line items as fractions of revenue or the balance-sheet total."""
    snapshot = SnapshotViews(spark, data_dir)
    refined_df = filter_active_companies(
        snapshot.accounts(), materialize(snapshot.active())
    )
    return companies.common_size_statements(refined_df)


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf accounts to every level of the account tree, including unreported parents."""
    return companies.account_tree_rollup(SnapshotViews(spark, data_dir).accounts())


def point_in_time_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest known quarterly revenue as of every quarter end."""
    return companies.point_in_time_revenue(
        SnapshotViews(spark, data_dir).statement("dre")
    )


def as_filed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing as first published, with tickers, shares and prices as of that date."""
    snapshot = SnapshotViews(spark, data_dir)
    return as_filed.as_filed_panel(
        snapshot.statements(), snapshot.securities(), snapshot.shares(), snapshot.bars()
    )


def share_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarters in which a company's share count changed."""
    return companies.share_count_changes(SnapshotViews(spark, data_dir).shares())


def issuer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax IDs into issuers, linking them by transferred tickers or regulator codes."""
    snapshot = SnapshotViews(spark, data_dir)
    return lineage.build_issuer_lineage(
        snapshot.statement("bpa"), snapshot.securities()
    )


def valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market capitalization and price multiples per ticker and quarter."""
    return valuation.valuation_ratios(SnapshotViews(spark, data_dir).panel())


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize breadth and median multiples per listing segment and quarter."""
    return valuation.segment_summary(valuation_ratios(spark, data_dir))


def value_screen(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each quarter's top profitable companies, ranked by earnings yield."""
    return valuation.value_screen(valuation_ratios(spark, data_dir), places)


def earnings_yield_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns by earnings-yield quintile to test for a value premium."""
    snapshot = SnapshotViews(spark, data_dir)
    active_df = materialize(snapshot.active())
    prices_df, fundamentals_df = run_concurrently(
        spark,
        partial(materialize, build_listed_quarterly_prices(snapshot.bars(), active_df)),
        snapshot.fundamentals,
    )
    valuations_df = valuation.valuation_ratios(
        market_panel(active_df, fundamentals_df, prices_df)
    )
    return valuation.earnings_yield_quintiles(valuations_df, prices_df)


def daily_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active ticker's daily market cap, using share counts as of that day."""
    snapshot = SnapshotViews(spark, data_dir)
    active_df = materialize(snapshot.active())
    return valuation.daily_market_cap(
        trusted_prices(snapshot.bars(), active_df), active_df, snapshot.shares()
    )


def share_class_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly price spread between each company's share classes."""
    snapshot = SnapshotViews(spark, data_dir)
    return valuation.share_class_spread(snapshot.bars(), snapshot.tickers())
