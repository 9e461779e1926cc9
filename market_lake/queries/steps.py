"""Intermediate results of each pipeline step, for tracing where a row was changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from market_lake.functions import dates
from market_lake.operators import (
    accounts,
    capital,
    indicators,
    listings,
    panel,
    prices,
    relational,
)
from market_lake.queries.views import SnapshotViews
from market_lake.schemas import INCOME_STATEMENT
from market_lake.sources import archives, filings, index_pages, payloads
from market_lake.sources.archives import CAPITAL_SOURCE, Source, get_sources


def index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links on each saved index page that match its document type."""
    return index_pages.extract_index_links(SnapshotViews(spark, data_dir).index_pages())


def select_archives(
    spark: SparkSession, data_dir: str, doc_type: str = "itr", year: int | None = None
) -> DataFrame:
    """List the landed files that a load of ``doc_type`` would read, with their sizes."""
    selected_df = archives.select_archives(
        SnapshotViews(spark, data_dir).archives(), get_sources(doc_type), year
    )
    return selected_df.select("file_name", length("zip_bytes").alias("zip_size"))


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the income-statement records from all quarterly archives, before deduplication."""
    records_df = filings.read_filings(
        SnapshotViews(spark, data_dir).archives(), Source("itr", "dre")
    )
    return records_df.select(*INCOME_STATEMENT.names)


def drop_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed capital records without the payment term column, before deduplication."""
    return filings.read_filings(
        SnapshotViews(spark, data_dir).archives(), CAPITAL_SOURCE
    )


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bars of every valid payload, before selecting each ticker's latest fetch."""
    return payloads.parse_prices(SnapshotViews(spark, data_dir).payloads()).drop(
        "fetched_at"
    )


def union_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of the three statements into one DataFrame."""
    return accounts.union_statements(SnapshotViews(spark, data_dir).statements())


def scale_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale raw income-statement amounts to currency units."""
    return accounts.scale_currency(SnapshotViews(spark, data_dir).statement("dre"))


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw income-statement row with the shortest period for each figure."""
    return accounts.latest_period(
        SnapshotViews(spark, data_dir).statement("dre").drop("dt_receb")
    )


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw asset row with the latest version for each figure."""
    return accounts.keep_latest_version(
        SnapshotViews(spark, data_dir).statement("bpa").drop("dt_receb")
    )


def equity_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter registered securities to equity types."""
    return listings.filter_equity_securities(
        SnapshotViews(spark, data_dir).securities()
    )


def exchange_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter registered securities to those traded on the exchange."""
    return listings.filter_exchange_listed(SnapshotViews(spark, data_dir).securities())


def latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest registration form per company and security type."""
    return listings.keep_latest_listing(SnapshotViews(spark, data_dir).securities())


def live_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter registered securities to those without an end date."""
    return listings.filter_live_listings(SnapshotViews(spark, data_dir).securities())


def valid_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter registered securities to those whose ticker has a valid length."""
    return listings.filter_valid_tickers(SnapshotViews(spark, data_dir).securities())


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct tax IDs and regulator codes with a trusted asset statement, listed or not."""
    asset_keys_df = accounts.build_trusted_account_keys(
        SnapshotViews(spark, data_dir).statement("bpa")
    )
    return listings.get_distinct_companies(asset_keys_df)


def paid_in_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter share-capital rows to the paid-in capital type."""
    return capital.filter_paid_in_capital(SnapshotViews(spark, data_dir).capital())


def latest_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest share-capital row per company and quarter, regardless of capital type."""
    capital_type_order = relational.asc_nulls_last("tipo_capital")
    return capital.keep_latest_capital(
        SnapshotViews(spark, data_dir).capital(), tie_break=capital_type_order
    )


def classify_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted accounts that match an indicator by account code."""
    return indicators.classify_by_code(
        SnapshotViews(spark, data_dir).indicator_accounts()
    )


def classify_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted accounts that match an indicator by description."""
    return indicators.classify_by_description(
        SnapshotViews(spark, data_dir).indicator_accounts()
    )


def join_share_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join indicators to the share count for the same quarter, before gap filling."""
    snapshot = SnapshotViews(spark, data_dir)
    return panel.join_share_counts(snapshot.indicators(), snapshot.shares())


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill share counts from earlier quarters only, which avoids look-ahead bias."""
    joined_df = join_share_counts(spark, data_dir)
    return relational.forward_fill(
        joined_df, "total_stocks", panel.COMPANY_KEY, panel.FILING_ORDER
    )


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill share counts from later quarters only."""
    joined_df = join_share_counts(spark, data_dir)
    return relational.backward_fill(
        joined_df, "total_stocks", panel.COMPANY_KEY, panel.FILING_ORDER
    )


def join_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel before the price join, including quarters without a price."""
    snapshot = SnapshotViews(spark, data_dir)
    return panel.join_fundamentals(snapshot.active(), snapshot.fundamentals())


def union_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars of all live tickers, before date filtering and deduplication."""
    snapshot = SnapshotViews(spark, data_dir)
    return prices.filter_listed_bars(snapshot.bars(), snapshot.tickers())


def prices_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw bars to those on or after the trusted table's start date."""
    return prices.filter_prices_since(SnapshotViews(spark, data_dir).bars())


def with_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar quarter of the reference date to each share-capital row."""
    return dates.with_quarter(
        SnapshotViews(spark, data_dir).capital(), "data_referencia"
    )


def with_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw bar with the next quarter, whose panel price it contributes to."""
    return dates.with_next_quarter(SnapshotViews(spark, data_dir).bars(), "trade_date")


def median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median adjusted close per ticker, active or not, and unshifted quarter."""
    return prices.compute_median_price(
        dates.with_quarter(SnapshotViews(spark, data_dir).bars(), "trade_date")
    )
