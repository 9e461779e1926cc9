"""CSV report exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    dense_rank,
    lag,
    lit,
    repeat,
    sort_array,
    struct,
)

from market_lake.audits.coverage import account_coverage
from market_lake.execution import materialize
from market_lake.operators.accounts import filter_by_company, trusted_accounts
from market_lake.sources.csv_files import (
    quote_csv_field,
    export_csv,
    export_lines,
    read_csv_export,
)


def export_company_statement(raw: DataFrame, cnpj: str, path: str) -> DataFrame:
    """Export one company's trusted statement lines to CSV and return the export as read back."""
    accounts = trusted_accounts(filter_by_company(raw, cnpj))
    export_csv(accounts, path)
    return read_csv_export(raw.sparkSession, path, accounts.schema)


def export_account_coverage(raw: DataFrame, cnpj: str, path: str) -> DataFrame:
    """Export a company's line counts with a row per year and a column per account code.

    Writes ``<path>/account_coverage.csv``. The CSV rows are built as strings, because a DataFrame
    with a column per code would be slow to plan. Returns the counts in long format.
    """
    counts = materialize(account_coverage(raw, cnpj))
    code_window = Window.orderBy(asc_nulls_last("cd_conta"))
    col_index = col("place")
    year_window = Window.partitionBy("year").orderBy("place")
    cells = counts.withColumn("place", dense_rank().over(code_window)).withColumns(
        {
            "width": F.max(col_index).over(Window.partitionBy()),
            "commas": _repeat_commas(
                col_index - lag(col_index, default=0).over(year_window)
            ),
        }
    )
    header_field = concat(
        lit(","), quote_csv_field(coalesce("cd_conta", lit("(no code)")))
    )
    header = cells.agg(
        concat(lit("year"), _concat_in_order(header_field)).alias("line")
    )
    count_fields = _concat_in_order(concat("commas", "line_count"))
    data_rows = cells.groupBy("year", "width").agg(
        concat_ws(
            "", "year", count_fields, _repeat_commas(col("width") - F.max(col_index))
        ).alias("line")
    )
    lines = header.unionByName(data_rows, allowMissingColumns=True)
    export_lines(lines, ["width", "year"], path, "account_coverage.csv")
    return counts


def _repeat_commas(count: Column) -> Column:
    return repeat(lit(","), count)


def _concat_in_order(text: Column) -> Column:
    return array_join(
        sort_array(collect_set(struct("place", text.alias("text")))).text, ""
    )
