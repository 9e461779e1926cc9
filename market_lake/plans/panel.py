"""Indicator and panel jobs, which read from the lake's stored tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from market_lake.execution import materialize, run_concurrently, scratch_scope
from market_lake.operators.indicators import (
    DEFAULT_RULES,
    IndicatorRule,
    classify_accounts,
    classify_by_rule_table,
    consolidate_indicators,
    find_indicator_conflicts,
    find_invalid_rules,
    pivot_indicators,
)
from market_lake.operators.listings import filter_active_companies
from market_lake.operators.panel import fundamentals, market_panel
from market_lake.operators.prices import quarterly_prices, get_distinct_tickers
from market_lake.plans.statements import read_trusted_accounts
from market_lake.sources.archives import QUARTERLY_SOURCES
from market_lake.sources.lake import Lake, require_tables


@scratch_scope()
def store_indicators(
    lake: Lake,
    accounts: DataFrame,
    rules: Sequence[IndicatorRule] = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Compute and store indicators from the unioned trusted accounts and return the stored data.

    Cells matched by multiple accounts are reported in ``raw/rejects/indicator_conflicts``. These
    conflicts resolve to the lowest account code, or fail the job with ``strict``.
    """
    classified = materialize(classify_accounts(accounts, rules))
    indicators = pivot_indicators(classified, rules, "error" if strict else "first")
    stored, _ = run_concurrently(
        lake.spark,
        partial(lake.indicators.publish, indicators),
        partial(
            lake.report, "indicator_conflicts", find_indicator_conflicts(classified)
        ),
    )
    return stored


def apply_rule_table(
    lake: Lake, accounts: DataFrame, rule_table: DataFrame
) -> DataFrame:
    """Classify accounts by user-defined rules, reporting invalid rules in ``raw/rejects/rules``."""
    lake.report("rules", find_invalid_rules(rule_table))
    return classify_by_rule_table(accounts, rule_table)


def build_panel_from_lake(lake: Lake, companies: DataFrame | None = None) -> DataFrame:
    """Build the market panel from stored tables, optionally for the ``companies`` tax IDs only."""
    statements = [lake.trusted_statement(source) for source in QUARTERLY_SOURCES]
    require_tables(
        "panel", *statements, lake.share_capital, lake.active_companies, lake.prices
    )
    if companies is None:
        active = lake.active_companies.read()
        shares = lake.share_capital.read()
        prices = lake.prices.read()
    else:
        active = lake.active_companies.lookup(companies)
        shares = lake.share_capital.lookup(companies)
        prices = lake.prices.lookup(get_distinct_tickers(active))
    accounts = filter_active_companies(read_trusted_accounts(lake), active)
    fundamentals_df = fundamentals(consolidate_indicators(accounts), shares)
    return market_panel(active, fundamentals_df, quarterly_prices(prices))


def store_panel(lake: Lake) -> DataFrame:
    """Rebuild the market panel table and return the stored data."""
    return lake.panel.publish(build_panel_from_lake(lake))
