"""Deduplicate raw statement lines into one trusted amount per company, date and account."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnull, lit, when

from market_lake.operators.relational import (
    conform_columns,
    first_per_key,
    desc_nulls_last,
    asc_nulls_last,
    union_all,
)

RAW_ACCOUNT_KEY = ("cnpj_cia", "dt_refer", "cd_conta")
FILING_KEY = ("report", "cnpj", "dt_refer")
ACCOUNT_KEY = (*FILING_KEY, "cd_conta")

# Maps raw column names to trusted column names.
ACCOUNT_COLUMNS = {
    "dt_refer": "dt_refer",
    "cnpj_cia": "cnpj",
    "cd_cvm": "cd_cvm",
    "cd_conta": "cd_conta",
    "ds_conta": "ds_conta",
    "vl_conta": "vl_conta",
}

FALLBACK_TIE_BREAK_COLUMNS = ("cd_cvm", "ds_conta", "escala_moeda", "vl_conta")


def scale_currency(raw: DataFrame) -> DataFrame:
    """Convert amounts reported in thousands (scale exactly ``MIL``) to currency units.

    The scale applies to the whole filing, so per-share accounts are multiplied too.
    """
    amount = col("vl_conta")
    return raw.withColumn(
        "vl_conta", when(col("escala_moeda") == "MIL", amount * 1000).otherwise(amount)
    )


def latest_period(raw: DataFrame, tie_break: Sequence[Column] = ()) -> DataFrame:
    """Keep the shortest period per account key, preferring the quarter over the year to date.

    Balance sheets have no periods and pass through unchanged.
    """
    if "dt_ini_exerc" not in raw.columns:
        return raw
    return winning_lines(raw.dropna(subset="dt_ini_exerc"), tie_break)


def keep_latest_version(raw: DataFrame, tie_break: Sequence[Column] = ()) -> DataFrame:
    """Keep the latest version per account key, dropping lines with a null version."""
    return _deduplicate_lines(raw.dropna(subset="versao"), ["versao"], tie_break)


def get_rank_columns(raw: DataFrame) -> list[str]:
    """Return the columns that rank duplicate lines: period start, if present, then version."""
    return [name for name in ("dt_ini_exerc", "versao") if name in raw.columns]


def has_null_rank_column(raw: DataFrame) -> Column:
    """Flag lines with a null version or, in an income statement, a null period start.

    These lines are invalid even if they rank first during deduplication.
    """
    if "dt_ini_exerc" not in raw.columns:
        return isnull("versao")
    requires_period = col("report") == "dre" if "report" in raw.columns else lit(True)
    return isnull("versao") | (requires_period & isnull("dt_ini_exerc"))


def winning_lines(
    raw: DataFrame, tie_break: Sequence[Column] = (), sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate raw lines per account key in one pass, by latest period and then latest version.

    Each output partition is sorted by the ``sorted_by`` columns, which must be functionally
    dependent on the key.
    """
    return _deduplicate_lines(raw, get_rank_columns(raw), tie_break, sorted_by)


def build_dedup_window(raw: DataFrame, tie_break: Sequence[Column] = ()) -> WindowSpec:
    """Build a window per account key whose first row is the one ``winning_lines`` keeps."""
    order = _build_dedup_order(raw, get_rank_columns(raw), tie_break)
    return Window.partitionBy(*_get_report_column(raw), *RAW_ACCOUNT_KEY).orderBy(
        *order
    )


def _deduplicate_lines(
    raw: DataFrame,
    rank_columns: Sequence[str],
    tie_break: Sequence[Column],
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    order = _build_dedup_order(raw, rank_columns, tie_break)
    return first_per_key(
        raw, [*sorted_by, *RAW_ACCOUNT_KEY, *_get_report_column(raw)], order
    )


def _build_dedup_order(
    raw: DataFrame, rank_columns: Sequence[str], tie_break: Sequence[Column]
) -> list[Column]:
    fallback_order = asc_nulls_last(
        *(name for name in FALLBACK_TIE_BREAK_COLUMNS if name in raw.columns)
    )
    return [*desc_nulls_last(*rank_columns), *tie_break, *fallback_order]


def _get_report_column(raw: DataFrame) -> dict[str, str]:
    return {"report": "report"} if "report" in raw.columns else {}


def conform_accounts(deduplicated: DataFrame) -> DataFrame:
    """Drop lines with a null rank column, scale amounts and rename to the trusted schema."""
    valid_lines = deduplicated.filter(~has_null_rank_column(deduplicated))
    return conform_columns(
        scale_currency(valid_lines), _get_report_column(deduplicated) | ACCOUNT_COLUMNS
    )


def trusted_accounts(raw: DataFrame, tie_break: Sequence[Column] = ()) -> DataFrame:
    """Return one amount per company, date and account, and per report for unioned statements.

    Lines that tie on period and version are ordered by ``tie_break`` and then by their own values,
    so the result never depends on row order.
    """
    return conform_accounts(winning_lines(raw, tie_break))


def build_trusted_account_keys(raw: DataFrame) -> DataFrame:
    """Like ``trusted_accounts``, but without reading or shuffling descriptions and amounts.

    Those columns only break ties between lines with the same regulator code, so pruning them
    doesn't change the resulting keys.
    """
    deduplicated = winning_lines(raw.drop("ds_conta", "escala_moeda", "vl_conta"))
    valid_lines = deduplicated.filter(
        ~has_null_rank_column(deduplicated)
    ).withColumnRenamed("cnpj_cia", "cnpj")
    return valid_lines.select(
        *_get_report_column(raw), "dt_refer", "cnpj", "cd_cvm", "cd_conta"
    )


def union_statements(statements: Mapping[str, DataFrame]) -> DataFrame:
    """Union statements, adding a leading ``report`` column that identifies each row's source."""
    return union_all(
        lines.select(lit(report).alias("report"), "*")
        for report, lines in statements.items()
    )


def filter_by_company(df: DataFrame, cnpj: str, column: str = "cnpj_cia") -> DataFrame:
    """Filter rows by tax ID. The predicate is pushed down to the scan."""
    return df.filter(col(column) == cnpj)
