"""Row-level reconciliation of raw statement lines with the trusted and refined zones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from market_lake.operators.accounts import (
    RAW_ACCOUNT_KEY,
    FILING_KEY,
    FALLBACK_TIE_BREAK_COLUMNS,
    has_null_rank_column,
    union_statements,
    build_dedup_window,
    winning_lines,
)
from market_lake.operators.relational import (
    repartition_and_split_hot_keys,
    null_safe_join,
    join_aggregate,
    asc_nulls_last,
    union_all,
)

OUTCOMES = ("unranked", "other_period", "superseded", "tie_loser", "trusted")


def line_outcomes(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw line with its number of ``copies`` and deduplication ``outcome``.

    Each line is compared with the top-ranked line for its account key and gets the first outcome
    that applies: ``unranked`` if the top-ranked line has a null version or period,
    ``other_period``, ``superseded`` by another version, ``tie_loser``, or ``trusted``.

    A filing's lines are counted and ranked after a single shuffle. Skewed filings that are too
    large for one task are joined to their top-ranked lines instead, so they never end up in a
    single partition.
    """
    all_lines = union_statements(raw)
    regular_lines, skewed_lines = (
        lines.groupBy(*all_lines.columns).agg(count("*").alias("copies"))
        for lines in repartition_and_split_hot_keys(all_lines, ["cnpj_cia", "dt_refer"])
    )
    dedup_key = ["report", *RAW_ACCOUNT_KEY]
    tie_breakers = asc_nulls_last(*FALLBACK_TIE_BREAK_COLUMNS, "dt_receb")
    value_columns = [name for name in all_lines.columns if name not in dedup_key]
    line_struct = struct(
        *value_columns, has_null_rank_column(all_lines).alias("is_unranked")
    )
    running_window = build_dedup_window(all_lines, tie_breakers).rowsBetween(
        Window.unboundedPreceding, 0
    )
    winners = winning_lines(skewed_lines, tie_breakers).select(
        *dedup_key, line_struct.alias("winner")
    )
    with_winner = regular_lines.withColumn(
        "winner", first(line_struct).over(running_window)
    ).unionByName(
        null_safe_join(skewed_lines, winners.hint("merge"), dedup_key, "inner")
    )

    def differs_from_winner(name: str) -> Column:
        return ~col(name).eqNullSafe(col(f"winner.{name}"))

    outcome = (
        when(col("winner.is_unranked"), "unranked")
        .when(differs_from_winner("dt_ini_exerc"), "other_period")
        .when(differs_from_winner("versao"), "superseded")
        .when(line_struct != col("winner"), "tie_loser")
        .otherwise("trusted")
    )
    return with_winner.select(*regular_lines.columns, outcome.alias("outcome"))


def dropped_lines(outcomes: DataFrame) -> DataFrame:
    """Return lines excluded from the trusted zone, with the ``reason`` and number of ``copies``."""
    rejected = outcomes.filter(col("outcome") != "trusted").withColumn("copies", lit(1))
    duplicates = outcomes.filter(col("copies") > 1).withColumns(
        {"copies": col("copies") - 1, "outcome": lit("repeated")}
    )
    return duplicates.unionByName(rejected).withColumnRenamed("outcome", "reason")


def reconcile(outcomes: DataFrame, active_companies: DataFrame) -> DataFrame:
    """Count raw, duplicate, per-outcome and refined rows for each statement, company and date."""
    counts = outcomes.groupBy("report", col("cnpj_cia").alias("cnpj"), "dt_refer").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *[count_if(col("outcome") == name).alias(f"{name}_rows") for name in OUTCOMES],
    )
    joined = join_aggregate(
        counts, active_companies.groupBy("cnpj").count(), ["cnpj"], "left"
    )
    refined_count = when(isnull("count"), 0).otherwise(col("trusted_rows"))
    return joined.select(*counts.columns, refined_count.alias("refined_rows"))


def count_differences(
    reconciled: DataFrame, trusted: DataFrame, refined: DataFrame
) -> DataFrame:
    """Return filings whose row count in a ``zone`` differs from that expected from the raw lines."""
    frames = []
    for zone, stored in {"trusted": trusted, "refined": refined}.items():
        key_columns = [lit(zone).alias("zone"), *FILING_KEY]
        frames.append(
            reconciled.select(*key_columns, col(f"{zone}_rows").alias("expected"))
        )
        frames.append(stored.select(*key_columns, lit(1).alias("stored")))
    totals = (
        union_all(frames)
        .groupBy("zone", *FILING_KEY)
        .agg(
            zeroifnull(F.sum("expected")).alias("expected"),
            count("stored").alias("stored"),
        )
    )
    return totals.filter(col("expected") != col("stored"))
