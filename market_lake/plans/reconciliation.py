"""Reconciliation job: compare the stored statements with their raw lines."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from market_lake.audits.reconciliation import (
    count_differences,
    dropped_lines,
    line_outcomes,
    reconcile,
)
from market_lake.execution import materialize, run_concurrently
from market_lake.operators.accounts import union_statements
from market_lake.plans.statements import read_trusted_accounts
from market_lake.sources.archives import QUARTERLY_SOURCES
from market_lake.sources.lake import Lake, require_tables


def reconcile_statements(
    lake: Lake, raw: Mapping[str, DataFrame], dropped_path: str
) -> DataFrame:
    """Count raw lines by outcome and write the dropped lines to a new Parquet directory.

    Filings with row count mismatches are reported in ``raw/rejects/reconciliation``.
    """
    refined_tables = {
        source.report: lake.refined_statement(source) for source in QUARTERLY_SOURCES
    }
    require_tables("reconciliation", lake.active_companies, *refined_tables.values())
    outcomes = materialize(line_outcomes(raw))
    counts = materialize(reconcile(outcomes, lake.active_companies.read()))
    refined_accounts = union_statements(
        {report: table.read() for report, table in refined_tables.items()}
    )
    differences = count_differences(
        counts, read_trusted_accounts(lake), refined_accounts
    )
    run_concurrently(
        lake.spark,
        partial(dropped_lines(outcomes).write.parquet, dropped_path),
        partial(lake.report, "reconciliation", differences),
    )
    return counts
