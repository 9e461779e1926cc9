"""Audits that find candidate account descriptions to add to the indicator rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count_distinct,
    explode,
    inline,
    levenshtein,
    lit,
    struct,
    when,
)

from market_lake.functions.text import normalize_text
from market_lake.operators.accounts import union_statements
from market_lake.operators.indicators import DEFAULT_RULES, IndicatorRule


def near_miss_descriptions(
    raw: Mapping[str, DataFrame],
    rules: Sequence[IndicatorRule] = DEFAULT_RULES,
    max_distance: int = 5,
) -> DataFrame:
    """Return descriptions that fuzzy-match a description rule without matching it exactly.

    Levenshtein distances are computed once per distinct description, and the computation stops
    early beyond ``max_distance``.
    """
    description_rules = [rule for rule in rules if rule.column == "ds_conta"]
    lines = union_statements(
        {rule.report: raw[rule.report] for rule in description_rules}
    )
    usages = (
        lines.select("report", "ds_conta", "cnpj_cia")
        .dropna(subset="ds_conta")
        .distinct()
    )
    descriptions = usages.groupBy(
        "report", normalize_text("ds_conta").alias("description")
    ).agg(count_distinct("cnpj_cia").alias("companies"))

    def fuzzy_match(rule: IndicatorRule, value: str) -> Column:
        distance = levenshtein("description", lit(value), max_distance)
        match = struct(
            distance.alias("distance"),
            lit(value).alias("nearest_rule"),
            lit(rule.indicator).alias("conta"),
        )
        return when((col("report") == rule.report) & (distance >= 0), match)

    nearest = [
        array_min(array(*[fuzzy_match(r, v) for v in r.values]))
        for r in description_rules
    ]
    return (
        descriptions.select("*", inline(array(*nearest)))
        .filter(col("distance") > 0)
        .select("conta", "description", "distance", "nearest_rule", "companies")
    )


def frequent_descriptions(
    raw: Mapping[str, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Return descriptions that cover at least ``min_share`` of their statement's described lines.

    Raw descriptions are pre-aggregated before normalization, so each task shuffles one row per
    distinct value. This is as cheap as an approximate sketch here, and the counts are exact.
    """
    raw_counts = union_statements(raw).groupBy("report", "ds_conta").count()
    # The explode blocks pushdown of the filter below, which would otherwise normalize every line.
    descriptions = raw_counts.withColumn(
        "description", explode(array(normalize_text("ds_conta")))
    )
    counts = (
        descriptions.filter(col("description") != "")
        .groupBy("report", "description")
        .agg(F.sum("count").alias("estimated_rows"))
    )
    totals = counts.groupBy("report").agg(F.sum("estimated_rows").alias("total"))
    share = col("estimated_rows") / col("total")
    # Safe to broadcast: there is only one total per statement.
    return (
        counts.join(broadcast(totals), "report")
        .filter(share >= min_share)
        .drop("total")
    )
