"""Classify long-format statement lines and pivot them into one column per indicator."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from market_lake.functions.text import normalize_text, might_match_any
from market_lake.operators.accounts import trusted_accounts, union_statements
from market_lake.operators.relational import null_safe_semi_join
from market_lake.schemas import STATEMENTS

MATCH_COLUMNS = ("cd_conta", "ds_conta")
INDICATOR_KEY = ("dt_refer", "cnpj", "cd_cvm")


class IndicatorRule(NamedTuple):
    """Maps lines of ``report`` whose normalized ``column`` is in ``values`` to ``indicator``."""

    indicator: str
    report: str
    column: str
    values: tuple[str, ...]


# Codes and descriptions from the standard chart of accounts. Net income and equity are matched by
# description because banks and insurers report them under different codes.
DEFAULT_RULES = (
    IndicatorRule("RECEITA", "dre", "cd_conta", ("3.01",)),
    IndicatorRule(
        "LUCRO",
        "dre",
        "ds_conta",
        (
            "lucro/prejuízo consolidado do período",
            "lucro ou prejuízo líquido consolidado do período",
            "lucro ou prejuízo líquido do período",
        ),
    ),
    IndicatorRule("ATIVO_TOTAL", "bpa", "cd_conta", ("1",)),
    IndicatorRule("ATIVO_CIRCULANTE", "bpa", "cd_conta", ("1.01",)),
    IndicatorRule("PASSIVO_TOTAL", "bpp", "cd_conta", ("2",)),
    IndicatorRule("PASSIVO_CIRCULANTE", "bpp", "cd_conta", ("2.01",)),
    IndicatorRule(
        "PATRIMONIO_LIQUIDO",
        "bpp",
        "ds_conta",
        ("patrimônio líquido", "patrimônio líquido consolidado"),
    ),
)

OnDuplicate = Literal["first", "error"]


def _build_rule_prefilter(rules: Sequence[IndicatorRule]) -> Column:
    """Build a cheap predicate on unioned lines with no false negatives and few false positives."""
    match_values = defaultdict(list)
    for rule in rules:
        if rule.report not in STATEMENTS or rule.column not in MATCH_COLUMNS:
            raise ValueError(f"{rule} names an unknown statement or column")
        match_values[rule.report, rule.column] += rule.values
    predicates = (
        (col("report") == report) & might_match_any(column, values)
        for (report, column), values in match_values.items()
    )
    return reduce(or_, predicates, lit(False))


def classify_accounts(
    accounts: DataFrame, rules: Sequence[IndicatorRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per unioned account line and matching indicator (``conta``), in one pass."""
    candidates = accounts.filter(_build_rule_prefilter(rules))
    report = col("report")
    normalized = {column: normalize_text(column) for column in MATCH_COLUMNS}
    conditions_by_indicator = defaultdict(list)
    for rule in rules:
        condition = (report == rule.report) & normalized[rule.column].isin(*rule.values)
        conditions_by_indicator[rule.indicator].append(condition)
    labels = [
        when(reduce(or_, conditions), name)
        for name, conditions in conditions_by_indicator.items()
    ]
    indicator_names = array(*labels).cast("array<string>")
    return candidates.withColumn("conta", explode(indicator_names)).filter(
        isnotnull("conta")
    )


def classify_by_code(
    accounts: DataFrame, rules: Sequence[IndicatorRule] = DEFAULT_RULES
) -> DataFrame:
    """Apply only the rules that match on account code."""
    return classify_accounts(
        accounts, [rule for rule in rules if rule.column == "cd_conta"]
    )


def classify_by_description(
    accounts: DataFrame, rules: Sequence[IndicatorRule] = DEFAULT_RULES
) -> DataFrame:
    """Apply only the rules that match on description."""
    return classify_accounts(
        accounts, [rule for rule in rules if rule.column == "ds_conta"]
    )


def pivot_indicators(
    classified: DataFrame,
    rules: Sequence[IndicatorRule] = DEFAULT_RULES,
    on_duplicate: OnDuplicate = "error",
) -> DataFrame:
    """Pivot classified lines into one lowercase column per indicator, null where none matched.

    If several lines match the same key and indicator, ``"first"`` takes the smallest account code
    and ``"error"`` raises an error identifying the conflict. Conditional aggregation is used
    because it needs one shuffle, whereas ``pivot`` needs two.
    """
    if on_duplicate not in ("first", "error"):
        raise ValueError(
            f"on_duplicate must be 'first' or 'error', not {on_duplicate!r}"
        )
    sort_key = struct(isnull("cd_conta"), "cd_conta", "vl_conta")

    def aggregate_indicator(indicator: str) -> Column:
        is_match = col("conta") == indicator
        amount = F.min(when(is_match, sort_key))["vl_conta"]
        if on_duplicate == "error":
            message = format_string(
                "several accounts match %s on %s for company %s, code %s",
                lit(indicator),
                *[col(key).cast("string") for key in INDICATOR_KEY],
            )
            amount = when(count_if(is_match) > 1, raise_error(message)).otherwise(
                amount
            )
        return amount.alias(indicator.lower())

    indicators = dict.fromkeys(rule.indicator for rule in rules)
    return classified.groupBy(*INDICATOR_KEY).agg(*map(aggregate_indicator, indicators))


def consolidate_indicators(
    accounts: DataFrame,
    rules: Sequence[IndicatorRule] = DEFAULT_RULES,
    on_duplicate: OnDuplicate = "first",
) -> DataFrame:
    """Classify and pivot unioned trusted accounts into indicators per company and date."""
    return pivot_indicators(classify_accounts(accounts, rules), rules, on_duplicate)


def find_indicator_conflicts(classified: DataFrame) -> DataFrame:
    """Find indicators matched by several lines, with the code ``on_duplicate="first"`` selects."""
    match_stats = classified.groupBy("cnpj", "dt_refer", "cd_cvm", "conta").agg(
        count("*").alias("accounts"),
        F.min("cd_conta").alias("chosen_code"),
        F.min("vl_conta").alias("low_amount"),
        F.max("vl_conta").alias("high_amount"),
    )
    return match_stats.filter(col("accounts") > 1)


def indicator_accounts(
    raw: Mapping[str, DataFrame], rules: Sequence[IndicatorRule] = DEFAULT_RULES
) -> DataFrame:
    """Build unioned trusted accounts from raw statements, pruning codes that no rule can match.

    Only lines whose code matches a rule in some filing are deduplicated, which is a small fraction
    of a statement. All versions of those codes are ranked, since a restatement can remove a match.
    """
    return _build_accounts_for_matching_codes(
        raw, union_statements(raw).filter(_build_rule_prefilter(rules))
    )


def build_rule_table_accounts(
    raw: Mapping[str, DataFrame], rule_table: DataFrame
) -> DataFrame:
    """Like ``indicator_accounts``, but with a user-supplied rule table.

    Each distinct combination of report, code and description is normalized only once.
    """
    distinct_accounts = (
        union_statements(raw).select("report", *MATCH_COLUMNS).distinct()
    )
    return _build_accounts_for_matching_codes(
        raw, _join_rule_table(distinct_accounts, rule_table)
    )


def _build_accounts_for_matching_codes(
    raw: Mapping[str, DataFrame], matched_lines: DataFrame
) -> DataFrame:
    codes = matched_lines.select("report", "cd_conta").distinct()
    return trusted_accounts(null_safe_semi_join(union_statements(raw), codes))


def find_invalid_rules(rule_table: DataFrame) -> DataFrame:
    """The rows of a user's rule table that name an unknown statement or column, with the reason."""
    reason = when(~col("report").isin(*STATEMENTS), "unknown_report").when(
        ~col("match_column").isin(*MATCH_COLUMNS), "unknown_column"
    )
    return rule_table.withColumn("problem", reason).dropna(subset="problem").distinct()


def classify_by_rule_table(accounts: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Like ``classify_accounts``, but with a rule table of any size, one row per accepted value.

    Rule values are not normalized, so a value containing uppercase letters never matches.
    """
    return (
        _join_rule_table(accounts, rule_table)
        .select("conta", *accounts.columns)
        .distinct()
    )


def _join_rule_table(lines: DataFrame, rule_table: DataFrame) -> DataFrame:
    match_keys = array(
        *[
            struct(
                lit(name).alias("match_column"),
                normalize_text(name).alias("match_value"),
            )
            for name in MATCH_COLUMNS
        ]
    )
    return lines.select("*", inline(match_keys)).join(
        rule_table.distinct(), ["report", "match_column", "match_value"]
    )
