"""Filings job: load landed archives into raw, trusted and refined tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from market_lake.execution import (
    materialize,
    run_concurrently,
    scratch_scope,
    with_bounded_task_size,
)
from market_lake.operators.capital import trusted_share_capital
from market_lake.operators.listings import (
    active_companies,
    filter_active_companies,
    trusted_tickers,
)
from market_lake.operators.relational import distinct_within_keys
from market_lake.plans.screening import report_archives, screen_archives
from market_lake.plans.statements import merge_statement, overwrite_statement
from market_lake.schemas import STATEMENTS
from market_lake.sources.archives import (
    ASSETS_SOURCE,
    CAPITAL_SOURCE,
    FILING_SOURCES,
    QUARTERLY_SOURCES,
    SECURITIES_SOURCE,
    Source,
    get_sources,
)
from market_lake.sources.filings import ExtractedFilings
from market_lake.sources.lake import Lake, require_tables
from market_lake.sources.landing import Landing

_FORM_TRANSFORMS = {
    SECURITIES_SOURCE: trusted_tickers,
    CAPITAL_SOURCE: trusted_share_capital,
}

SourceStep = Callable[[Lake, Source, DataFrame], object]


def load_filings(landing: Landing, lake: Lake, strict: bool = False) -> None:
    """Rebuild five raw, five trusted and four refined tables from all landed archives.

    Invalid archives are reported and skipped. With ``strict``, they fail the job before
    anything is written.
    """
    load_statements_and_listings(landing, lake, strict)
    load_share_capital(lake)


@scratch_scope()
def load_statements_and_listings(
    landing: Landing, lake: Lake, strict: bool = False
) -> None:
    """Rebuild the same tables as ``load_filings``, except for trusted share capital."""

    def store_tables(lake: Lake, source: Source, records: DataFrame) -> None:
        raw = store_raw(lake, source, records)
        if source != CAPITAL_SOURCE:
            store_trusted(lake, source, raw)

    for_each_source(
        lake,
        screen_archives(landing.archives(), FILING_SOURCES, strict=strict),
        store_tables,
    )
    rebuild_active_companies(lake)
    store_refined_statements(lake)


def load_share_capital(lake: Lake) -> None:
    """Rebuild the trusted share counts from the raw capital table."""
    raw_table = lake.raw_filings(CAPITAL_SOURCE)
    require_tables("share capital", raw_table)
    store_trusted(lake, CAPITAL_SOURCE, raw_table.read())


def load_raw_filings(
    archives: DataFrame, lake: Lake, sources: Sequence[Source], strict: bool = False
) -> ExtractedFilings:
    """Rebuild only the raw tables for ``sources`` and return the extracted archive members."""
    filings = screen_archives(archives, sources, strict=strict)
    for_each_source(lake, filings, store_raw)
    return filings


@scratch_scope()
def load_document(
    archives: DataFrame,
    lake: Lake,
    doc_type: str,
    year: int | str | None = None,
    strict: bool = False,
) -> None:
    """Load the raw and trusted tables of one document type, leaving other tables unchanged.

    Without ``year``, the tables are rebuilt from all years. With it, that year's archives are
    merged into the existing tables, so data for other years is preserved.
    """
    filings = screen_archives(archives, get_sources(doc_type), year, strict)
    if year is None:
        for_each_source(lake, filings, store_source)
    else:
        for_each_source(lake, filings, merge_source, increment=True)


def for_each_source(
    lake: Lake, filings: ExtractedFilings, step: SourceStep, increment: bool = False
) -> list:
    """Run ``step`` on each source's records concurrently and report the rejected archives."""

    def run_step(source: Source) -> object:
        records = filings.records(source)
        # A document without a declared schema has no columns until a header has been read.
        return step(lake, source, records) if records.columns else None

    *results, _ = run_concurrently(
        lake.spark,
        *[partial(run_step, source) for source in filings.sources],
        partial(report_archives, lake, filings, keep_earlier=increment),
    )
    return results


def store_raw(lake: Lake, source: Source, records: DataFrame) -> DataFrame:
    """Overwrite a raw table with the deduplicated records and return the stored data."""
    return lake.raw_filings(source).publish(records.distinct())


def import_raw(lake: Lake, source: Source, records: DataFrame) -> DataFrame:
    """Like ``store_raw``, for records that are cheap to scan twice. Colocates a filing's lines."""
    if source.report not in STATEMENTS:
        return store_raw(lake, source, records)
    return lake.raw_filings(source).publish(
        distinct_within_keys(records, ["cnpj_cia", "dt_refer"])
    )


def store_trusted(lake: Lake, source: Source, raw: DataFrame) -> None:
    """Overwrite a source's trusted table. No-op for notices and governance reports."""
    if source.report in STATEMENTS:
        overwrite_statement(lake, source, raw)
    elif source in _FORM_TRANSFORMS:
        lake.trusted_form(source).write(_FORM_TRANSFORMS[source](raw), overwrite=True)


def store_source(lake: Lake, source: Source, records: DataFrame) -> None:
    """Overwrite a source's raw table, then rebuild its trusted table from the stored raw data."""
    store_trusted(lake, source, store_raw(lake, source, records))


def merge_source(
    lake: Lake, source: Source, records: DataFrame, raw_statements: bool = True
) -> DataFrame:
    """Merge a batch into a source's raw and trusted tables and return the parsed records.

    Statement merges don't read the raw history, so ``raw_statements=False`` can skip storing it.
    A batch may be far larger than the existing table, so the task count is based on the batch size.
    """
    batch = with_bounded_task_size(materialize(records))
    raw_table = lake.raw_filings(source)
    if source.report in STATEMENTS:
        steps = [partial(merge_statement, lake, source, batch)]
        if raw_statements:
            steps.append(
                partial(raw_table.add_new, batch, near=["cnpj_cia", "dt_refer"])
            )
        run_concurrently(lake.spark, *steps)
    elif source in _FORM_TRANSFORMS:
        raw_table.add_new(batch, near=["cnpj_companhia"])
        affected_companies = batch.select("cnpj_companhia").distinct()
        trusted = _FORM_TRANSFORMS[source](raw_table.lookup(affected_companies))
        lake.trusted_form(source).replace_keys(affected_companies.toDF("cnpj"), trusted)
    else:
        raw_table.add_new(batch)
    return batch


def rebuild_active_companies(lake: Lake) -> DataFrame:
    """Rebuild the active companies table from the trusted tables and return the stored data."""
    assets_table = lake.trusted_statement(ASSETS_SOURCE)
    require_tables("active companies", assets_table, lake.tickers)
    return lake.active_companies.publish(
        active_companies(assets_table.read(), lake.tickers.read())
    )


def store_refined_statements(lake: Lake) -> None:
    """Rebuild the three refined statements by filtering the trusted ones to active companies."""
    require_tables("refined statements", lake.active_companies)
    active = lake.active_companies.read()

    def store_statement(source: Source) -> None:
        accounts = filter_active_companies(
            lake.trusted_statement(source).read(), active
        )
        lake.refined_statement(source).write(accounts, overwrite=True)

    run_concurrently(
        lake.spark, *[partial(store_statement, source) for source in QUARTERLY_SOURCES]
    )
