"""Filing coverage audits by account, quarter and company."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    when,
    xxhash64,
    year,
)

from market_lake.functions.dates import quarter_end, quarter_number_of, quarter_start
from market_lake.operators.accounts import (
    RAW_ACCOUNT_KEY,
    filter_by_company,
    union_statements,
)
from market_lake.operators.relational import distinct_within_keys, union_all

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and use at most 16 KB.
_HLL_LG_CONFIG_K = 14


def account_coverage(raw_df: DataFrame, cnpj: str) -> DataFrame:
    """Count a company's distinct raw lines per year and account, over all versions and periods."""
    lines = filter_by_company(raw_df, cnpj).distinct()
    by_code = lines.groupBy(year("dt_refer").alias("year"), "cd_conta")
    return by_code.agg(count("*").alias("line_count"))


def account_coverage_by_year(raw_statements: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct lines and companies per statement, year and account code.

    ``company_share`` is the fraction of that statement and year's filers that use the code.
    """
    lines = (
        union_statements(raw_statements)
        .dropna(subset=RAW_ACCOUNT_KEY)
        .withColumn("year", year("dt_refer"))
    )
    filer_key = ["year", "cnpj_cia"]
    line_counts = (
        distinct_within_keys(lines, filer_key)
        .groupBy("report", *filer_key, "cd_conta")
        .count()
    )
    code_counts = line_counts.groupBy("report", "year", "cd_conta").agg(
        F.sum("count").alias("line_count"), count("*").alias("companies")
    )
    filer_counts = lines.groupBy("report", "year").agg(
        count_distinct("cnpj_cia").alias("filers")
    )
    return code_counts.join(filer_counts, ["report", "year"]).select(
        *code_counts.columns, (col("companies") / col("filers")).alias("company_share")
    )


def approx_filing_counts(raw_statements: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct companies, filings and figures per statement and year in a single scan.

    Only fixed-size HyperLogLog sketches are shuffled. The yearly sketches are merged into an
    all-years row for each statement, with a null ``year``.
    """
    distinct_keys = {
        "companies": ["cnpj_cia"],
        "filings": ["cnpj_cia", "dt_refer", "versao"],
        "figures": RAW_ACCOUNT_KEY,
    }
    lines = union_statements(raw_statements).dropna(subset=[*RAW_ACCOUNT_KEY, "versao"])
    yearly_sketches = lines.groupBy("report", year("dt_refer").alias("year")).agg(
        count("*").alias("line_count"),
        *[
            hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
            for name, columns in distinct_keys.items()
        ],
    )
    return yearly_sketches.groupingSets(
        [["report", "year"], ["report"]], "report", "year"
    ).agg(
        F.sum("line_count").alias("line_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ],
    )


def filing_gaps(
    raw_statements: Mapping[str, DataFrame], min_quarters: int = 2
) -> DataFrame:
    """Find gaps of at least ``min_quarters`` quarters between a company's consecutive filings.

    A one-quarter gap is expected because the fourth fiscal quarter has no quarterly filing.
    """
    lines = union_statements(raw_statements).dropna(subset=["cnpj_cia", "dt_refer"])
    filed_quarters = (
        lines.select("cnpj_cia", quarter_number_of("dt_refer"))
        .toDF("cnpj", "filed")
        .distinct()
    )
    previous_quarter = lag("filed").over(Window.partitionBy("cnpj").orderBy("filed"))
    gaps = filed_quarters.select(
        "cnpj", (previous_quarter + 1).alias("first"), (col("filed") - 1).alias("last")
    )
    return gaps.select(
        "cnpj",
        quarter_start(col("first")).alias("gap_start"),
        quarter_end(col("last")).alias("gap_end"),
        (col("last") - col("first") + 1).alias("missing_quarters"),
    ).filter(col("missing_quarters") >= min_quarters)


def filing_delays(
    raw_statements: Mapping[str, DataFrame], deadline_days: int = 45
) -> DataFrame:
    """Return first and last receipt dates per company and reference date, flagging late filings."""
    lines = union_statements(raw_statements).dropna(
        subset=["cnpj_cia", "dt_refer", "dt_receb"]
    )
    filings = lines.groupBy(col("cnpj_cia").alias("cnpj"), "dt_refer").agg(
        F.min("dt_receb").alias("first_received"),
        F.max("dt_receb").alias("last_received"),
        F.max("versao").alias("last_versao"),
    )
    days_to_file = datediff("first_received", "dt_refer")
    return filings.withColumns(
        {"days_to_file": days_to_file, "is_late": days_to_file > deadline_days}
    )


def panel_attrition(
    accounts: DataFrame, tickers: DataFrame, indicators: DataFrame, panel: DataFrame
) -> DataFrame:
    """Report the first ``stage`` at which each company in the trusted accounts leaves the panel."""

    def mark_distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
        return (
            df.select("cnpj", column)
            .dropna()
            .distinct()
            .select("cnpj", lit(1).alias(alias))
        )

    statements = accounts.select("cnpj", "report").dropna().distinct()
    count_cols = ("live_tickers", "indicator_dates", "panel_dates")
    stage_flags = union_all(
        [
            statements.select("cnpj", (col("report") == "bpa").alias("has_assets")),
            mark_distinct_values(tickers, "stock", "live_tickers"),
            mark_distinct_values(indicators, "dt_refer", "indicator_dates"),
            mark_distinct_values(panel, "dt_refer", "panel_dates"),
        ]
    )
    companies = stage_flags.groupBy("cnpj").agg(
        F.max("has_assets").alias("has_assets"),
        *[count(name).alias(name) for name in count_cols],
    )
    stage = (
        when(~col("has_assets"), "no_balance_sheet")
        .when(col("live_tickers") == 0, "no_live_ticker")
        .when(col("indicator_dates") == 0, "no_indicators")
        .when(col("panel_dates") == 0, "no_prices")
        .otherwise("in_panel")
    )
    return companies.dropna(subset="has_assets").select(
        "cnpj", *count_cols, stage.alias("stage")
    )
