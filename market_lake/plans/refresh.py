"""Incremental refresh of an existing lake from a new batch of files.

Only the companies and tickers that the batch can affect are recomputed. These keys are derived
from the batch itself, never by diffing old and new tables, so rerunning an interrupted job
processes the same keys.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from market_lake.execution import materialize, run_concurrently, scratch_scope
from market_lake.operators.listings import active_companies, filter_active_companies
from market_lake.operators.prices import (
    FIRST_TRUSTED_YEAR,
    get_distinct_tickers,
    trusted_prices,
)
from market_lake.operators.relational import union_all
from market_lake.plans.filings import for_each_source, merge_source
from market_lake.plans.panel import build_panel_from_lake
from market_lake.plans.prices import report_unpriced_tickers, store_payloads
from market_lake.plans.screening import ValidatedBatch, validate_batch
from market_lake.sources.archives import (
    ASSETS_SOURCE,
    FILING_SOURCES,
    QUARTERLY_SOURCES,
    SECURITIES_SOURCE,
    Source,
)
from market_lake.sources.lake import Lake, require_tables


@scratch_scope()
def refresh_lake(
    archives: DataFrame,
    payloads: DataFrame,
    lake: Lake,
    strict: bool = False,
    since: int = FIRST_TRUSTED_YEAR,
) -> DataFrame:
    """Apply landed files to all three zones and return the panel, which matches a full rebuild.

    With ``strict``, any corrupt file fails the job before anything is written.
    """
    return apply_delivery(lake, validate_batch(archives, payloads, strict), since)


@scratch_scope()
def apply_delivery(
    lake: Lake, delivery: ValidatedBatch, since: int = FIRST_TRUSTED_YEAR
) -> DataFrame:
    """Like ``refresh_lake``, for a batch that has already been validated."""
    require_tables(
        "refresh", *map(lake.raw_filings, FILING_SOURCES), lake.raw_prices, lake.panel
    )

    def merge_filings() -> DataFrame:
        companies = get_affected_companies(
            for_each_source(lake, delivery.filings, merge_source, increment=True)
        )
        update_active_companies(lake, companies)
        return companies

    affected_companies, fetched_tickers = run_concurrently(
        lake.spark,
        merge_filings,
        partial(store_payloads, lake, delivery.payloads, increment=True),
    )

    def update_prices_and_panel() -> None:
        tickers = materialize(
            fetched_tickers.union(
                _get_historical_tickers(lake, affected_companies)
            ).distinct()
        )
        update_trusted_prices(lake, tickers, since)
        update_panel(
            lake,
            materialize(
                affected_companies.union(
                    _get_companies_for_tickers(lake, fetched_tickers)
                ).distinct()
            ),
        )

    run_concurrently(
        lake.spark,
        partial(update_refined_statements, lake, affected_companies),
        update_prices_and_panel,
        partial(report_unpriced_tickers, lake),
    )
    return lake.panel.read()


def get_affected_companies(batches: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct tax IDs (``cnpj``) in the incoming statements and forms."""

    def select_tax_ids(records: DataFrame) -> DataFrame:
        column = "cnpj_cia" if "cnpj_cia" in records.columns else "cnpj_companhia"
        return records.select(col(column).alias("cnpj"))

    return materialize(union_all(map(select_tax_ids, batches)).distinct())


def update_active_companies(lake: Lake, companies: DataFrame) -> None:
    """Insert, update and delete active company rows for the given tax IDs."""
    assets = lake.trusted_statement(ASSETS_SOURCE).lookup(companies)
    lake.active_companies.replace_keys(
        companies, active_companies(assets, lake.tickers.lookup(companies))
    )


def update_refined_statements(lake: Lake, companies: DataFrame) -> None:
    """Refresh refined statements for the given tax IDs, deleting rows of those now inactive."""
    active = lake.active_companies.lookup(companies)

    def update_statement(source: Source) -> None:
        accounts = filter_active_companies(
            lake.trusted_statement(source).read(), active
        )
        lake.refined_statement(source).replace_keys(companies, accounts)

    run_concurrently(
        lake.spark, *[partial(update_statement, source) for source in QUARTERLY_SOURCES]
    )


def update_trusted_prices(
    lake: Lake, tickers: DataFrame, since: int = FIRST_TRUSTED_YEAR
) -> None:
    """Refresh trusted prices for the given tickers, deleting rows of those now inactive."""
    prices = trusted_prices(
        lake.raw_prices.lookup(tickers), lake.active_companies.read(), since
    )
    lake.prices.replace_keys(tickers, prices)


def update_panel(lake: Lake, companies: DataFrame) -> None:
    """Recompute the full panel history for the given tax IDs.

    Share counts are gap-filled across periods, so a new value can affect any quarter.
    """
    lake.panel.replace_keys(companies, build_panel_from_lake(lake, companies))


def _get_historical_tickers(lake: Lake, companies: DataFrame) -> DataFrame:
    forms = lake.raw_filings(SECURITIES_SOURCE).lookup(companies.toDF("cnpj_companhia"))
    return get_distinct_tickers(forms.select(col("codigo_negociacao").alias("stock")))


def _get_companies_for_tickers(lake: Lake, tickers: DataFrame) -> DataFrame:
    return lake.active_companies.lookup(tickers).select("cnpj")
