"""Ingestion of landed files into the raw zone, and end-to-end lake loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from market_lake.audits.lake_tables import filing_table_summary
from market_lake.execution import run_concurrently
from market_lake.operators.accounts import union_statements
from market_lake.operators.relational import union_all
from market_lake.plans.filings import load_document, load_filings, load_raw_filings
from market_lake.plans.full_load import build_lake
from market_lake.plans.prices import load_prices, load_raw_prices
from market_lake.plans.statements import read_trusted_accounts
from market_lake.queries.views import (
    SnapshotViews,
    create_temp_lake,
    create_temp_landing,
)
from market_lake.schemas import INCOME_STATEMENT, PRICE_BARS, REPORTS
from market_lake.sources import index_pages
from market_lake.sources.archives import (
    CAPITAL_SOURCE,
    QUARTERLY_SOURCES,
    SECURITIES_SOURCE,
    Source,
    get_sources,
)
from market_lake.sources.lake import read_table, write_table
from market_lake.sources.price_store import read_ticker_prices, write_ticker_prices
from market_lake.sources.snapshot import Snapshot
from market_lake.sources.tables import TableExistsError


def filings_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filings job on the landed archives, and summarize the 14 tables that it writes."""
    landing = create_temp_landing(spark)
    lake = create_temp_lake(spark)
    landing.restore_archives(Snapshot(spark, data_dir).archives())
    load_filings(landing, lake)
    return filing_table_summary(lake)


def prices_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prices job for the snapshot's active companies, and return the trusted prices."""
    snapshot = SnapshotViews(spark, data_dir)
    landing = create_temp_landing(spark)
    lake = create_temp_lake(spark)
    run_concurrently(
        spark,
        lambda: landing.restore_payloads(snapshot.payloads()),
        lambda: lake.active_companies.write(snapshot.active()),
    )
    load_prices(landing, lake)
    return lake.prices.read()


def landing_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full lake from only the landed files, and return its market panel."""
    snapshot = Snapshot(spark, data_dir)
    landing = create_temp_landing(spark)
    run_concurrently(
        spark,
        lambda: landing.restore_archives(snapshot.archives()),
        lambda: landing.restore_payloads(snapshot.payloads()),
    )
    return build_lake(landing, create_temp_lake(spark), run_id="first")


def archive_download_plan(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """List the archive links on the saved index pages, flagging those for ``year``."""
    return index_pages.build_download_plan(
        Snapshot(spark, data_dir).index_pages(), year
    )


def latest_archive_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link selected as the latest archive on each saved index page."""
    return index_pages.get_latest_archive(Snapshot(spark, data_dir).index_pages())


def missing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that the regulator lists but that are missing from the landing directory."""
    snapshot = Snapshot(spark, data_dir)
    return index_pages.find_missing_archives(
        snapshot.index_pages(), snapshot.archives()
    )


def annual_statements_load(
    spark: SparkSession, data_dir: str, doc_type: str = "dfp", year: int | None = 2023
) -> DataFrame:
    """Load one year of annual statements, or all years, and return the three trusted tables."""
    lake = create_temp_lake(spark)
    load_document(Snapshot(spark, data_dir).archives(), lake, doc_type, year)
    return read_trusted_accounts(lake, doc_type)


def raw_statements_ingest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest the landed quarterly statements into raw tables, and return their distinct rows."""
    landing = create_temp_landing(spark)
    lake = create_temp_lake(spark)
    landing.restore_archives(Snapshot(spark, data_dir).archives())
    load_raw_filings(landing.archives(), lake, QUARTERLY_SOURCES, strict)
    raw_dfs = {
        source.report: lake.raw_filings(source).read() for source in QUARTERLY_SOURCES
    }
    return (
        union_statements(raw_dfs).select("report", *INCOME_STATEMENT.names).distinct()
    )


def raw_securities_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed registration forms into a raw table, and return its distinct securities."""
    return _ingest_forms(Snapshot(spark, data_dir), SECURITIES_SOURCE)


def raw_capital_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed share capital into a raw table, and return its distinct typed rows."""
    return _ingest_forms(Snapshot(spark, data_dir), CAPITAL_SOURCE)


def _ingest_forms(snapshot: Snapshot, source: Source) -> DataFrame:
    lake = create_temp_lake(snapshot.spark)
    load_raw_filings(snapshot.archives(), lake, [source])
    return (
        lake.raw_filings(source).read().select(*REPORTS[source.report].names).distinct()
    )


def other_documents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest notices and governance reports without a fixed schema, and return every cell."""
    sources = [*get_sources("ipe"), *get_sources("cgvn")]
    return load_raw_filings(
        Snapshot(spark, data_dir).archives(), create_temp_lake(spark), sources
    ).cells()


def raw_prices_ingest(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest each ticker's latest valid payload as raw bars, and return them."""
    landing = create_temp_landing(spark)
    lake = create_temp_lake(spark)
    landing.restore_payloads(Snapshot(spark, data_dir).payloads())
    load_raw_prices(landing.payloads(), lake, strict)
    return lake.raw_prices.read().select(*PRICE_BARS.names)


def ticker_price_history(
    spark: SparkSession, data_dir: str, ticker: str = "rzuk3"
) -> DataFrame:
    """Write all bars to the per-ticker price store, and read back the bars for ``ticker``."""
    lake = create_temp_lake(spark)
    write_ticker_prices(Snapshot(spark, data_dir).bars(), lake)
    return read_ticker_prices(lake, ticker)


def raw_zone_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated parsed filings, and check that a second write is rejected."""
    snapshot = Snapshot(spark, data_dir)
    lake = create_temp_lake(spark)
    tables = {
        "ITR/BPA": snapshot.statement("bpa"),
        "ITR/BPP": snapshot.statement("bpp"),
        "ITR/DRE": snapshot.statement("dre"),
        "FCA/Valor_Mobiliario": snapshot.securities(),
        "FRE/Capital_Social": snapshot.capital(),
    }

    def publish_table(table_name: str, df: DataFrame) -> DataFrame:
        write_table(df, lake, "RAW", table_name)
        try:
            write_table(df, lake, "RAW", table_name)
            second_write_rejected = False
        except TableExistsError:
            second_write_rejected = True
        return read_table(lake, "RAW", table_name).agg(
            lit(table_name.lower()).alias("table_name"),
            df.agg(count("*")).scalar().alias("rows_in"),
            count("*").alias("rows_stored"),
            lit(second_write_rejected).alias("second_write_refused"),
        )

    return union_all(
        run_concurrently(
            spark, *[partial(publish_table, *table) for table in tables.items()]
        )
    )
