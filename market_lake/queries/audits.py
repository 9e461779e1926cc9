"""Data quality audits for a snapshot's files, statements and prices."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.audits import (
    coverage,
    descriptions,
    landed_files,
    listings,
    prices,
    statements,
)
from market_lake.execution import materialize, run_concurrently
from market_lake.functions.dates import with_quarter
from market_lake.operators import indicators
from market_lake.operators.accounts import (
    trusted_accounts,
    build_trusted_account_keys,
    union_statements,
)
from market_lake.operators.listings import active_companies
from market_lake.operators.panel import market_panel
from market_lake.operators.prices import build_listed_quarterly_prices
from market_lake.plans.filings import rebuild_active_companies, store_refined_statements
from market_lake.plans.reconciliation import reconcile_statements
from market_lake.plans.screening import screen_payloads
from market_lake.queries.views import (
    SnapshotViews,
    create_temp_lake,
    create_temp_output_path,
)
from market_lake.sources.archives import (
    FILING_SOURCES,
    QUARTERLY_SOURCES,
    SECURITIES_SOURCE,
    list_archive_members,
    get_sources,
)
from market_lake.sources.payloads import get_latest_valid_payloads, explode_payload_bars


def archive_member_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive member selected for each report, and flag unusable archives."""
    return list_archive_members(
        SnapshotViews(spark, data_dir).archives(),
        [*FILING_SOURCES, *get_sources("dfp")],
    )


def statement_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit quarterly statement files for ragged records, malformed values and schema drift."""
    return landed_files.audit_archive_members(
        SnapshotViews(spark, data_dir).archives(), QUARTERLY_SOURCES
    )


def price_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit price payloads for API quota messages, malformed JSON and invalid bars."""
    return landed_files.audit_payloads(SnapshotViews(spark, data_dir).payloads())


def price_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vendor symbol, file name and fetch status for each active ticker."""
    active_df = SnapshotViews(spark, data_dir).active()
    return landed_files.price_fetch_plan(
        active_df, price_payload_audit(spark, data_dir)
    )


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures restated by a later filing version, with their old and new amounts."""
    return statements.restated_figures(SnapshotViews(spark, data_dir).statements())


def rival_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures whose latest filing has conflicting amounts that required a tie-break."""
    return statements.rival_amounts(SnapshotViews(spark, data_dir).statements())


def balance_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that total assets equal total liabilities and equity."""
    return statements.balance_sheet_check(SnapshotViews(spark, data_dir).indicators())


def account_tree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each account equals the sum of its direct sub-accounts."""
    return statements.account_tree_check(SnapshotViews(spark, data_dir).accounts())


def year_to_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each year-to-date income figure equals the prior one plus the latest quarter."""
    return statements.year_to_date_check(
        SnapshotViews(spark, data_dir).statement("dre")
    )


def scale_error_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings whose currency scale is likely incorrect."""
    assets_df = trusted_accounts(SnapshotViews(spark, data_dir).statement("bpa"))
    return statements.scale_error_suspects(assets_df)


def indicator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicator values matched by multiple accounts, which fail ``strict`` consolidation."""
    accounts_df = SnapshotViews(spark, data_dir).indicator_accounts()
    return indicators.find_indicator_conflicts(
        indicators.classify_accounts(accounts_df)
    )


def near_miss_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account descriptions that nearly match the net-income and equity rules."""
    return descriptions.near_miss_descriptions(
        SnapshotViews(spark, data_dir).statements()
    )


def frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent descriptions per statement, as candidates for new rules."""
    return descriptions.frequent_descriptions(
        SnapshotViews(spark, data_dir).statements()
    )


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a company filed no quarterly statements."""
    return coverage.filing_gaps(SnapshotViews(spark, data_dir).statements())


def filing_delays(
    spark: SparkSession, data_dir: str, deadline_days: int = 45
) -> DataFrame:
    """Report each quarterly filing's submission delay and when it was last restated."""
    return coverage.filing_delays(
        SnapshotViews(spark, data_dir).statements(), deadline_days
    )


def account_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of each account code by year."""
    return coverage.account_coverage_by_year(
        SnapshotViews(spark, data_dir).statements()
    )


def approx_filing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of companies, filings and figures per statement and year."""
    return coverage.approx_filing_counts(SnapshotViews(spark, data_dir).statements())


def panel_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each filer is in the market panel and, if not, which stage drops it."""
    snapshot = SnapshotViews(spark, data_dir)
    filer_keys_df = build_trusted_account_keys(
        union_statements(snapshot.statements())
    ).select("report", "cnpj", "cd_cvm")
    filers_df, indicators_df = run_concurrently(
        spark,
        lambda: materialize(filer_keys_df.distinct()),
        lambda: materialize(
            with_quarter(snapshot.indicators().select("cnpj", "dt_refer"), "dt_refer")
        ),
    )
    tickers_df = snapshot.tickers()
    active_df = active_companies(
        filers_df.filter(filers_df.report == "bpa"), tickers_df
    )
    panel_df = market_panel(
        active_df,
        indicators_df,
        build_listed_quarterly_prices(snapshot.bars(), active_df),
    )
    return coverage.panel_attrition(filers_df, tickers_df, indicators_df, panel_df)


def price_bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, invalid and missing daily bars per ticker."""
    return prices.price_bar_quality(SnapshotViews(spark, data_dir).bars())


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per ticker that the landed payloads would insert, delete or update."""
    snapshot = SnapshotViews(spark, data_dir)
    incoming_bars_df = materialize(
        explode_payload_bars(
            get_latest_valid_payloads(screen_payloads(snapshot.payloads()))
        )
    )
    return prices.price_revisions(snapshot.bars(), incoming_bars_df)


def ticker_audit(
    spark: SparkSession, data_dir: str, stale_days: int = 365
) -> DataFrame:
    """Flag live tickers that are placeholders, malformed, shared, unpriced or stale."""
    snapshot = SnapshotViews(spark, data_dir)
    return listings.ticker_audit(snapshot.tickers(), snapshot.bars(), stale_days)


def share_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether stock splits explain each change in a company's share count."""
    snapshot = SnapshotViews(spark, data_dir)
    return listings.share_split_check(
        snapshot.shares(), snapshot.tickers(), snapshot.bars()
    )


def statement_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile each filing's raw rows, writing dropped rows and their reasons to ``output``."""
    snapshot = SnapshotViews(spark, data_dir)
    lake = create_temp_lake(spark)
    snapshot.store_trusted(lake, [*QUARTERLY_SOURCES, SECURITIES_SOURCE])
    rebuild_active_companies(lake)
    store_refined_statements(lake)
    return reconcile_statements(
        lake, snapshot.statements(), output or create_temp_output_path(spark)
    )
