"""Consistency checks and restatement audits for financial statements."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    posexplode,
    struct,
    trunc,
    when,
)

from market_lake.execution import materialize
from market_lake.functions.account_codes import parent_code
from market_lake.functions.dates import quarter_end, quarter_number_of
from market_lake.operators.accounts import (
    ACCOUNT_KEY,
    RAW_ACCOUNT_KEY,
    FILING_KEY,
    has_null_rank_column,
    get_rank_columns,
    scale_currency,
    union_statements,
)
from market_lake.operators.relational import first_per_key

# In currency units: the maximum difference between a sum and its reported total, and the
# threshold above which two amounts count as different.
TOLERANCE = 1.0
HALF_CENT = 0.005


def _within_tolerance(left: Column, right: Column) -> Column:
    return F.abs(left - right) <= TOLERANCE


def _filter_complete_lines(raw: DataFrame) -> DataFrame:
    """Keep raw lines with a non-null key, period, version and ``amount`` (in currency units)."""
    required_columns = [*RAW_ACCOUNT_KEY, *get_rank_columns(raw), "vl_conta"]
    lines = scale_currency(raw.dropna(subset=required_columns)).select(
        *required_columns
    )
    return lines.withColumnsRenamed({"cnpj_cia": "cnpj", "vl_conta": "amount"})


def _union_complete_lines(raw: Mapping[str, DataFrame]) -> DataFrame:
    return union_statements(
        {report: _filter_complete_lines(df) for report, df in raw.items()}
    )


def restated_figures(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return each version that changed a figure, with the previous version and both amounts.

    Most filings are never restated, so a first scan over a few columns finds those that are, and
    only their lines are compared.
    """
    figure_key = [*ACCOUNT_KEY, "dt_ini_exerc"]
    filings = (
        union_statements(raw).withColumnRenamed("cnpj_cia", "cnpj").groupBy(*FILING_KEY)
    )
    restated = filings.agg(
        (F.min("versao") < F.max("versao")).alias("restated")
    ).filter("restated")
    versions = (
        _union_complete_lines(raw)
        .join(materialize(restated), list(FILING_KEY), "left_semi")
        .groupBy(*figure_key, "versao")
        .agg(F.min("amount").alias("amount"))
    )
    version_window = Window.partitionBy(*figure_key).orderBy("versao")
    return versions.select(
        *figure_key,
        "versao",
        lag("versao").over(version_window).alias("previous_versao"),
        lag("amount").over(version_window).alias("previous_amount"),
        "amount",
    ).filter(F.abs(col("amount") - col("previous_amount")) > HALF_CENT)


def rival_amounts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return figures whose latest period and version was filed with more than one amount.

    The trusted table picks one of them with a tie-breaker that has no accounting meaning. Lines
    are ranked the same way here, so one with a null amount or version still supersedes others.
    Two ``max`` aggregates find the highest and lowest amounts without collecting a figure's lines.
    """

    def max_by_period_and_version(amount: Column) -> Column:
        return F.max(struct("dt_ini_exerc", "versao", amount.alias("amount")))

    lines = scale_currency(union_statements(raw).dropna(subset=RAW_ACCOUNT_KEY))
    figures = (
        lines.withColumnRenamed("cnpj_cia", "cnpj")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            max_by_period_and_version(col("vl_conta")).alias("high"),
            (-max_by_period_and_version(-col("vl_conta"))["amount"]).alias(
                "low_amount"
            ),
        )
    )
    high_amount = col("high.amount")
    conflicts = figures.filter(high_amount - col("low_amount") > HALF_CENT).select(
        *ACCOUNT_KEY,
        "high.dt_ini_exerc",
        "high.versao",
        "low_amount",
        high_amount.alias("high_amount"),
    )
    return conflicts.filter(~has_null_rank_column(conflicts))


def balance_sheet_check(indicators: DataFrame) -> DataFrame:
    """Check that total assets equal total liabilities and equity for each company and date."""
    assets = col("ativo_total")
    liabilities_and_equity = col("passivo_total")
    is_balanced = _within_tolerance(assets, liabilities_and_equity)
    status = (
        when(is_balanced, "balanced")
        .when(~is_balanced, "unbalanced")
        .otherwise("incomplete")
    )
    return indicators.select(
        "cnpj",
        "dt_refer",
        "cd_cvm",
        assets,
        liabilities_and_equity,
        (assets - liabilities_and_equity).alias("difference"),
        status.alias("status"),
    )


def account_tree_check(accounts: DataFrame) -> DataFrame:
    """Check that each parent account equals the sum of its direct sub-accounts.

    Each line is exploded to its own code and its parent's code, so a single aggregation replaces
    a self-join.
    """
    codes = posexplode(array("cd_conta", parent_code("cd_conta"))).alias(
        "levels_up", "code"
    )
    exploded = (
        accounts.dropna(subset=ACCOUNT_KEY).select("*", codes).dropna(subset="code")
    )
    is_child = col("levels_up") == 1
    account_totals = exploded.groupBy(
        "report", "cnpj", "dt_refer", col("code").alias("cd_conta")
    ).agg(
        F.max(when(~is_child, col("vl_conta"))).alias("vl_conta"),
        count_if(is_child).alias("children"),
        F.sum(when(is_child, col("vl_conta"))).alias("children_sum"),
        bool_or(~is_child).alias("is_filed"),
    )
    parents = account_totals.filter(col("is_filed") & (col("children") > 0)).drop(
        "is_filed"
    )
    return parents.withColumn(
        "agrees", _within_tolerance(col("vl_conta"), col("children_sum"))
    )


def year_to_date_check(raw_income: DataFrame) -> DataFrame:
    """Check that each year-to-date figure equals the previous one plus the latest quarter's amount.

    Figures that lack either value are excluded. Window partitions are limited to one account of
    one company.
    """
    account_key = ["cnpj", "cd_conta"]
    within_year = _filter_complete_lines(raw_income).filter(
        datediff("dt_refer", "dt_ini_exerc") <= 365
    )
    figures = first_per_key(
        within_year,
        [*account_key, "dt_refer", "dt_ini_exerc"],
        [desc("versao"), asc("amount")],
    ).withColumn("number", quarter_number_of("dt_refer"))

    period_start = col("dt_ini_exerc")
    amount = col("amount")
    quarter_start = trunc("dt_refer", "quarter")
    same_date_window = Window.partitionBy(*account_key, "dt_refer")
    prev_quarter_window = (
        Window.partitionBy(*account_key, period_start)
        .orderBy("number")
        .rangeBetween(-1, -1)
    )
    is_quarter_end = col("dt_refer") == quarter_end(col("number"))
    compared = figures.repartition(*account_key).select(
        "cnpj",
        "dt_refer",
        "cd_conta",
        period_start,
        amount.alias("to_date_amount"),
        F.max(when(is_quarter_end, amount))
        .over(prev_quarter_window)
        .alias("previous_amount"),
        F.max(when(period_start == quarter_start, amount))
        .over(same_date_window)
        .alias("quarter_amount"),
    )
    agrees = _within_tolerance(
        col("to_date_amount"), col("previous_amount") + col("quarter_amount")
    )
    return (
        compared.filter(period_start < quarter_start)
        .withColumn("agrees", agrees)
        .dropna(subset="agrees")
    )


def scale_error_suspects(assets: DataFrame, factor: float = 100) -> DataFrame:
    """Return filings with total assets over ``factor`` times above or below both adjacent filings.

    An isolated spike or dip usually means that thousands were labeled as units, or the reverse.
    """
    totals = assets.filter((col("cd_conta") == "1") & (col("vl_conta") > 0))
    date_window = Window.partitionBy("cnpj").orderBy("dt_refer")
    series = totals.dropna(subset=["cnpj", "dt_refer"]).select(
        "cnpj",
        "dt_refer",
        col("vl_conta").alias("total_assets"),
        lag("vl_conta").over(date_window).alias("previous_assets"),
        lead("vl_conta").over(date_window).alias("next_assets"),
    )
    current, previous, following = map(
        col, ("total_assets", "previous_assets", "next_assets")
    )
    direction = when(
        (current > previous * factor) & (current > following * factor), "high"
    ).when((current * factor < previous) & (current * factor < following), "low")
    return series.withColumn("direction", direction).dropna(subset="direction")
