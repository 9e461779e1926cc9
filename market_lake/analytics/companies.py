"""Company fundamentals from financial statements: ratios, growth and account structure."""

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from market_lake.functions.account_codes import code_at_depth, code_depth
from market_lake.functions.dates import quarter_end, quarter_number_of, with_quarter
from market_lake.functions.numbers import safe_divide
from market_lake.operators.accounts import ACCOUNT_KEY, FILING_KEY, scale_currency
from market_lake.operators.relational import first_per_key, desc_nulls_last

# Account codes for revenue, total assets, and total liabilities and equity.
BASE_ACCOUNTS = {"dre": "3.01", "bpa": "1", "bpp": "2"}

_FLOW_METRICS = ("receita", "lucro")


def company_quarters(indicators: DataFrame) -> DataFrame:
    """Deduplicate indicators to one row per company and calendar quarter.

    Keeps the latest ``dt_refer``, breaking ties by the highest ``cd_cvm``. Adds ``year``,
    ``quarter`` and the sequential quarter index ``number``.
    """
    quarterly_df = with_quarter(
        indicators.dropna(subset=["cnpj", "dt_refer"]), "dt_refer"
    )
    indexed_df = quarterly_df.withColumn("number", quarter_number_of("dt_refer"))
    return first_per_key(
        indexed_df, ["cnpj", "number"], desc_nulls_last("dt_refer", "cd_cvm")
    )


def trailing_quarters_window(max_lag: int, min_lag: int) -> WindowSpec:
    """Return a per-company range window from ``max_lag`` to ``min_lag`` calendar quarters ago."""
    return Window.partitionBy("cnpj").orderBy("number").rangeBetween(-max_lag, -min_lag)


def financial_ratios(indicators: DataFrame) -> DataFrame:
    """Compute profitability, liquidity and leverage ratios per reported period, not annualised."""
    # passivo_total includes equity.
    debt = col("passivo_total") - col("patrimonio_liquido")
    return indicators.select(
        "cnpj",
        "dt_refer",
        "cd_cvm",
        safe_divide("lucro", "receita").alias("net_margin"),
        safe_divide("lucro", "patrimonio_liquido").alias("return_on_equity"),
        safe_divide("receita", "ativo_total").alias("asset_turnover"),
        safe_divide("ativo_circulante", "passivo_circulante").alias("current_ratio"),
        safe_divide(debt, "patrimonio_liquido").alias("debt_to_equity"),
    )


def year_over_year_growth(indicators: DataFrame) -> DataFrame:
    """Compute growth over the same quarter a year earlier. A smaller loss is positive growth."""
    metrics = (*_FLOW_METRICS, "ativo_total")

    def yoy_growth(metric: str) -> Column:
        prior_year = first(metric).over(trailing_quarters_window(4, 4))
        return safe_divide(col(metric) - prior_year, F.abs(prior_year)).alias(
            f"{metric}_growth"
        )

    quarters = company_quarters(indicators)
    return quarters.select(
        "cnpj", "year", "quarter", *metrics, *map(yoy_growth, metrics)
    )


def trailing_year_results(quarterly: DataFrame, annual: DataFrame) -> DataFrame:
    """Compute quarterly and trailing twelve-month (TTM) revenue and net income.

    The fourth fiscal quarter is never filed separately. It is computed as the annual value minus
    the previous three quarters and flagged as ``derived``. A sum is null if any quarter is missing.
    """

    def sum_if_complete(values: Column, max_lag: int, min_lag: int) -> Column:
        window = trailing_quarters_window(max_lag, min_lag)
        return when(
            count(values).over(window) == max_lag - min_lag + 1,
            F.sum(values).over(window),
        )

    def quarterly_value(metric: str) -> Column:
        prior_sum = sum_if_complete(when(~col("derived"), col(metric)), 3, 1)
        return when(col("derived"), col(metric) - prior_sum).otherwise(col(metric))

    combined_df = (
        company_quarters(quarterly)
        .withColumn("derived", lit(False))
        .unionByName(company_quarters(annual).withColumn("derived", lit(True)))
    )
    quarters = first_per_key(combined_df, ["cnpj", "number"], [asc("derived")])
    return quarters.withColumns(
        {metric: quarterly_value(metric) for metric in _FLOW_METRICS}
    ).select(
        "cnpj",
        "year",
        "quarter",
        "derived",
        *_FLOW_METRICS,
        *[
            sum_if_complete(col(metric), 3, 0).alias(f"{metric}_12m")
            for metric in _FLOW_METRICS
        ],
    )


def common_size_statements(accounts: DataFrame) -> DataFrame:
    """Express each line item as a fraction of its filing's revenue or balance sheet total.

    Rows with a null in any account key column are dropped.
    """
    lines = accounts.dropna(subset=ACCOUNT_KEY).select(*ACCOUNT_KEY, "vl_conta")
    base_code = coalesce(
        *[when(col("report") == report, code) for report, code in BASE_ACCOUNTS.items()]
    )
    base_amounts = lines.filter(col("cd_conta") == base_code).select(
        *FILING_KEY, col("vl_conta").alias("base_amount")
    )
    lines_with_base = lines.join(base_amounts, list(FILING_KEY), "left")
    return lines_with_base.withColumn(
        "share_of_base", safe_divide("vl_conta", "base_amount")
    )


def account_tree_rollup(accounts: DataFrame) -> DataFrame:
    """Roll up leaf amounts to every internal node of each filing's account tree, reported or not.

    Uses two aggregations regardless of tree depth: one identifies the leaves, the other sums them.
    """
    is_descendant = col("level") < col("depth")
    reported_amount = F.max(when(~is_descendant, col("vl_conta")))

    def group_by_levels(
        df: DataFrame, min_level: Column, max_level: Column
    ) -> GroupedData:
        node_code = code_at_depth("cd_conta", "level").alias("cd_conta")
        exploded_df = df.withColumn(
            "level",
            explode(when(min_level <= max_level, sequence(min_level, max_level))),
        )
        return exploded_df.groupBy(*FILING_KEY, node_code, col("level").alias("depth"))

    root_level = lit(1)
    depth = col("depth")
    is_inner = col("is_inner")
    lines = accounts.dropna(subset=ACCOUNT_KEY).withColumn(
        "depth", code_depth("cd_conta")
    )
    nodes = group_by_levels(lines, root_level, depth).agg(
        reported_amount.alias("vl_conta"), bool_or(is_descendant).alias("is_inner")
    )
    # Internal nodes are grouped at their own level; leaves are exploded to every ancestor level.
    return group_by_levels(
        nodes,
        when(is_inner, depth).otherwise(root_level),
        when(is_inner, depth).otherwise(depth - 1),
    ).agg(
        count_if(is_descendant).alias("leaves"),
        F.sum(when(is_descendant, col("vl_conta"))).alias("leaf_sum"),
        reported_amount.alias("reported_amount"),
    )


def point_in_time_revenue(raw_income: DataFrame) -> DataFrame:
    """Return each company's latest known quarterly revenue at each quarter end (``as_of``).

    Only filings received by that date are used, so later restatements do not leak into backtests.
    """
    required_cols = [
        "cnpj_cia",
        "dt_refer",
        "dt_ini_exerc",
        "versao",
        "vl_conta",
        "dt_receb",
    ]
    revenue = raw_income.filter(col("cd_conta") == BASE_ACCOUNTS["dre"]).dropna(
        subset=required_cols
    )
    precedence = struct(
        "dt_refer", "dt_ini_exerc", "versao", -col("vl_conta"), "vl_conta"
    )
    latest_per_quarter = (
        scale_currency(revenue)
        .groupBy(
            col("cnpj_cia").alias("cnpj"),
            quarter_number_of("dt_receb").alias("arrived"),
        )
        .agg(F.max(precedence).alias("best"))
    )
    arrival_window = Window.partitionBy("cnpj").orderBy("arrived")
    valid_to = coalesce(lead("arrived").over(arrival_window) - 1, "arrived")
    validity_ranges = latest_per_quarter.select(
        "cnpj",
        F.max("best").over(arrival_window).alias("known"),
        sequence("arrived", valid_to).alias("quarters"),
    )
    return validity_ranges.withColumn("number", explode("quarters")).select(
        "cnpj",
        quarter_end(col("number")).alias("as_of"),
        "known.dt_refer",
        "known.versao",
        col("known.vl_conta").alias("receita"),
    )


def valid_share_counts(shares: DataFrame) -> DataFrame:
    """Return the positive trusted-layer share counts that have a non-null ``cnpj``."""
    valid_df = shares.filter(isnotnull("cnpj") & (col("total_stocks") > 0))
    return valid_df.select("cnpj", "dt_refer", "total_stocks")


def share_count_changes(shares: DataFrame) -> DataFrame:
    """Return quarters in which a share count changed (issues, buybacks, splits or unit errors)."""
    date_window = Window.partitionBy("cnpj").orderBy("dt_refer")
    lagged_df = valid_share_counts(shares).withColumns(
        {
            "previous_date": lag("dt_refer").over(date_window),
            "previous_stocks": lag("total_stocks").over(date_window),
        }
    )
    changed_df = lagged_df.filter(col("total_stocks") != col("previous_stocks"))
    return changed_df.withColumn(
        "change_ratio", safe_divide("total_stocks", "previous_stocks")
    )
