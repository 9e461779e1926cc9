"""Derive share counts per company from capital filings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, trunc

from market_lake.operators.relational import (
    conform_columns,
    first_per_key,
    desc_nulls_last,
    asc_nulls_last,
)

PAID_IN_CAPITAL_TYPE = "Capital Integralizado"

# Maps raw column names to trusted column names.
SHARE_COUNT_COLUMNS = {
    "quantidade_acoes_ordinarias": "on_stocks",
    "quantidade_acoes_preferenciais": "pn_stocks",
    "quantidade_total_acoes": "total_stocks",
}
CAPITAL_COLUMNS = {
    "cnpj_companhia": "cnpj",
    "data_referencia": "dt_refer",
    **SHARE_COUNT_COLUMNS,
}


def filter_paid_in_capital(capital: DataFrame) -> DataFrame:
    """Keep paid-in capital rows, excluding authorised, issued and subscribed capital."""
    return capital.filter(col("tipo_capital") == PAID_IN_CAPITAL_TYPE)


def keep_latest_capital(
    capital: DataFrame, tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Keep the latest row per company and calendar quarter, dropping rows with a null date."""
    return first_per_key(
        capital.filter(isnotnull("data_referencia")),
        ["cnpj_companhia", trunc("data_referencia", "quarter")],
        [
            *desc_nulls_last("data_referencia"),
            *tie_break,
            *asc_nulls_last(*SHARE_COUNT_COLUMNS),
        ],
    )


def trusted_share_capital(
    capital: DataFrame, tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Return paid-in common, preferred and total share counts per company and quarter, as filed."""
    return conform_columns(
        keep_latest_capital(filter_paid_in_capital(capital), tie_break), CAPITAL_COLUMNS
    )
