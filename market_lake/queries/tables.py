"""The trusted and refined tables and the market panel, built from parsed history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from market_lake.execution import run_concurrently, with_bounded_task_size
from market_lake.operators import listings, prices
from market_lake.operators.accounts import union_statements
from market_lake.operators.indicators import build_rule_table_accounts
from market_lake.plans.exports import export_account_coverage, export_company_statement
from market_lake.plans.filings import (
    rebuild_active_companies,
    store_refined_statements,
    store_trusted,
)
from market_lake.plans.panel import (
    apply_rule_table,
    build_panel_from_lake,
    store_indicators,
)
from market_lake.plans.prices import store_trusted_prices
from market_lake.plans.statements import read_trusted_accounts
from market_lake.queries.views import (
    SnapshotViews,
    create_temp_lake,
    create_temp_output_path,
)
from market_lake.sources.archives import (
    ASSETS_SOURCE,
    QUARTERLY_SOURCES,
    SECURITIES_SOURCE,
)


def market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly panel of live tickers: segment, indicators, shares and lagged price."""
    snapshot = SnapshotViews(spark, data_dir)
    lake = create_temp_lake(spark)
    tasks = {
        source: partial(store_trusted, lake, source, raw_df)
        for source, raw_df in snapshot.filings().items()
    }
    store_assets = tasks.pop(ASSETS_SOURCE)
    store_tickers = tasks.pop(SECURITIES_SOURCE)

    def store_listings_and_prices() -> None:
        run_concurrently(spark, store_assets, store_tickers)
        rebuild_active_companies(lake)
        store_trusted_prices(lake, with_bounded_task_size(snapshot.bars()))

    run_concurrently(spark, store_listings_and_prices, *tasks.values())
    return build_panel_from_lake(lake)


def trusted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate periods and versions to one amount per statement, company, date and account."""
    lake = create_temp_lake(spark)
    SnapshotViews(spark, data_dir).store_trusted(lake, QUARTERLY_SOURCES)
    return read_trusted_accounts(lake)


def trusted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers of equities that are still listed on the exchange."""
    return create_temp_lake(spark).tickers.publish(
        SnapshotViews(spark, data_dir).tickers()
    )


def trusted_share_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid-in common, preferred and total shares per company and quarter."""
    return create_temp_lake(spark).share_capital.publish(
        SnapshotViews(spark, data_dir).shares()
    )


def trusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bars of all active tickers from 2010 onward."""
    return create_temp_lake(spark).prices.publish(
        SnapshotViews(spark, data_dir).prices()
    )


def active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that have an asset statement and a live ticker."""
    return create_temp_lake(spark).active_companies.publish(
        SnapshotViews(spark, data_dir).active()
    )


def refined_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted statements of active companies."""
    lake = create_temp_lake(spark)
    SnapshotViews(spark, data_dir).store_trusted(
        lake, [*QUARTERLY_SOURCES, SECURITIES_SOURCE]
    )
    rebuild_active_companies(lake)
    store_refined_statements(lake)
    return union_statements(
        {s.report: lake.refined_statement(s).read() for s in QUARTERLY_SOURCES}
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's ticker, segment and status history as validity intervals."""
    history_df = listings.listing_history(SnapshotViews(spark, data_dir).securities())
    return create_temp_lake(spark).listing_history.publish(history_df)


def consolidated_indicators(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute seven indicators per company and date. With ``strict``, fail on ambiguous matches."""
    accounts_df = SnapshotViews(spark, data_dir).indicator_accounts()
    return store_indicators(create_temp_lake(spark), accounts_df, strict=strict)


def custom_indicator_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trusted accounts to the user-defined rule table, with one row per matched indicator."""
    snapshot = SnapshotViews(spark, data_dir)
    accounts_df = build_rule_table_accounts(
        snapshot.statements(), snapshot.indicator_rules()
    )
    return apply_rule_table(
        create_temp_lake(spark), accounts_df, snapshot.indicator_rules()
    )


def company_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's quarterly indicators with a gap-filled share count."""
    return SnapshotViews(spark, data_dir).fundamentals()


def quarterly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active ticker's quarterly median adjusted close, shifted to the next quarter."""
    snapshot = SnapshotViews(spark, data_dir)
    return prices.build_listed_quarterly_prices(snapshot.bars(), snapshot.active())


def company_statement_export(
    spark: SparkSession,
    data_dir: str,
    cnpj: str = "99.000.001/0001-10",
    output: str | None = None,
) -> DataFrame:
    """Export one company's trusted income statements as CSV to the new directory ``output``."""
    output = output or create_temp_output_path(spark)
    return export_company_statement(
        SnapshotViews(spark, data_dir).statement("dre"), cnpj, output
    )


def account_coverage_export(
    spark: SparkSession,
    data_dir: str,
    cnpj: str = "99.000.002/0001-61",
    output: str | None = None,
) -> DataFrame:
    """Export one company's raw row counts per year and account as a wide CSV to ``output``."""
    output = output or create_temp_output_path(spark)
    return export_account_coverage(
        SnapshotViews(spark, data_dir).statement("dre"), cnpj, output
    )
