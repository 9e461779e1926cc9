"""Tests that queries over landed files match the SQL definitions run on reference parser output."""

import duckdb
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from market_lake.queries import audits, companies, ingest, steps
from market_lake.queries.definitions import load_sql_definition
from market_lake.schemas import CAPITAL, INCOME_STATEMENT, STATEMENTS
from tests import plain_parsing
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_data_dir,
)


def create_database(tables):
    database = duckdb.connect()
    for name, table in tables.items():
        database.from_arrow(table).create(name)
    return database


def result(database, query_name):
    return database.sql(load_sql_definition(query_name)).fetchall()


@pytest.fixture(scope="module")
def snapshot():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def history(snapshot):
    return connect_duckdb(snapshot)


@pytest.fixture(scope="module")
def delivery(snapshot):
    return create_database(plain_parsing.parse_landed_tables(snapshot))


@pytest.fixture(scope="module")
def combined(snapshot):
    """Return historical data with landed filings appended and landed tickers' bars replaced."""
    database = create_database(plain_parsing.parse_landed_tables(snapshot))
    for (name,) in database.sql("SHOW TABLES").fetchall():
        predicate = (
            "stock NOT IN (SELECT stock FROM price_bars)"
            if name == "price_bars"
            else "true"
        )
        database.execute(
            f"INSERT INTO {name} FROM '{snapshot}/{name}.parquet' WHERE {predicate}"
        )
    return database


def test_raw_statements(spark, snapshot, delivery):
    columns = ", ".join(INCOME_STATEMENT.names)
    lines_sql = load_sql_definition("statement_lines")
    expected = delivery.sql(f"SELECT DISTINCT report, {columns} FROM ({lines_sql})")
    assert_rows_equal(
        ingest.raw_statements_ingest(spark, snapshot), expected.fetchall()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (ingest.raw_securities_ingest, "SELECT DISTINCT * FROM fca_securities"),
        (ingest.raw_capital_ingest, "SELECT DISTINCT * FROM fre_capital"),
        (ingest.raw_prices_ingest, "SELECT * FROM price_bars"),
        (steps.read_filings, "SELECT * FROM itr_dre"),
    ],
)
def test_parsed_records(spark, snapshot, delivery, query, sql):
    assert_rows_equal(query(spark, snapshot), delivery.sql(sql).fetchall())


def test_capital_keeps_extra_columns_and_drops_payment_term(spark, snapshot, delivery):
    records_df = steps.drop_report_columns(spark, snapshot)
    assert records_df.columns == [*CAPITAL.names, "nome_companhia"]
    assert_rows_equal(
        records_df.drop("nome_companhia"), delivery.sql("FROM fre_capital").fetchall()
    )


def test_filings_lake_summary(spark, snapshot, delivery):
    def summarize_table(
        zone, table_name, source_sql, cnpj_col="cnpj", amount_expr="NULL::DOUBLE"
    ):
        totals_sql = f"SELECT count(*), count(DISTINCT {cnpj_col}), sum(abs({amount_expr})) FROM ({source_sql})"
        return zone, table_name, *delivery.sql(totals_sql).fetchall()[0]

    expected = [
        summarize_table(
            "raw",
            "fca/valor_mobiliario",
            "FROM fca_securities GROUP BY ALL",
            "cnpj_companhia",
        ),
        summarize_table(
            "raw",
            "fre/capital_social",
            "FROM fre_capital GROUP BY ALL",
            "cnpj_companhia",
        ),
        summarize_table(
            "trusted", "fca/valor_mobiliario", load_sql_definition("trusted_tickers")
        ),
        summarize_table(
            "trusted",
            "fre/capital_social",
            load_sql_definition("trusted_share_capital"),
        ),
        summarize_table(
            "refined", "active_companies", load_sql_definition("active_companies")
        ),
    ]
    for report in STATEMENTS:
        raw_sql = f"SELECT DISTINCT * FROM itr_{report}"
        expected.append(
            summarize_table("raw", f"itr/{report}", raw_sql, "cnpj_cia", "vl_conta")
        )
        for zone in ("trusted", "refined"):
            accounts_sql = f"FROM ({load_sql_definition(f'{zone}_accounts')}) WHERE report = '{report}'"
            expected.append(
                summarize_table(
                    zone, f"itr/{report}", accounts_sql, amount_expr="vl_conta"
                )
            )
    assert_rows_equal(ingest.filings_lake_load(spark, snapshot), expected)


def test_prices_lake_load(spark, snapshot):
    database = connect_duckdb(snapshot)
    database.from_arrow(
        plain_parsing.parse_landed_tables(snapshot)["price_bars"]
    ).create("fetched")
    database.execute("CREATE OR REPLACE VIEW price_bars AS FROM fetched")
    assert_matches_sql(
        ingest.prices_lake_load(spark, snapshot), database, "trusted_prices"
    )


def test_annual_statements_load_for_single_year(spark, snapshot):
    database = create_database(
        plain_parsing.parse_landed_tables(snapshot, "dfp", "2023")
    )
    assert_matches_sql(
        ingest.annual_statements_load(spark, snapshot), database, "trusted_accounts"
    )


def test_other_documents_ingest_returns_one_row_per_cell(spark, snapshot):
    expected = [
        (doc_type, name, record_no, column_no, column, cell or None)
        for doc_type in ("ipe", "cgvn")
        for name, header, records in plain_parsing.iter_report_members(
            snapshot, doc_type, ""
        )
        for record_no, record in enumerate(records, 1)
        for column_no, (column, cell) in enumerate(
            zip(header, record + [""] * len(header)), 1
        )
    ]
    assert_rows_equal(ingest.other_documents_ingest(spark, snapshot), expected)


def test_member_selection(spark, snapshot):
    sources = [
        (doc_type, report) for doc_type in ("itr", "dfp") for report in STATEMENTS
    ]
    sources += [("fca", "valor_mobiliario"), ("fre", "capital_social")]

    def get_expected_selection(candidates):
        if not candidates:
            return "unreadable" if candidates is None else "no_member", 0, None, None
        return "ok", len(candidates), candidates[0].filename, candidates[0].file_size

    expected = [
        (
            row["file_name"],
            *source,
            *get_expected_selection(
                plain_parsing.find_candidate_members(row["zip_bytes"], *source)
            ),
        )
        for row in plain_parsing.read_table_rows(snapshot, "filing_archives")
        for source in sources
        if source[0] in row["file_name"]
    ]
    assert_rows_equal(audits.archive_member_selection(spark, snapshot), expected)


def test_statement_file_audit(spark, snapshot):
    expected = []
    for report, schema in STATEMENTS.items():
        column_types = {field.name: field.type for field in to_arrow_schema(schema)}
        for name, header, records in plain_parsing.iter_report_members(
            snapshot, "itr", report
        ):
            cells = [
                (column_types[c], v)
                for r in records
                for c, v in zip(header, r)
                if v and c in column_types
            ]
            expected.append(
                (
                    name,
                    report,
                    len(records),
                    sum(len(record) < len(header) for record in records),
                    sum(len(record) > len(header) for record in records),
                    sum(
                        plain_parsing.typed(cell, data_type) is None
                        for data_type, cell in cells
                    ),
                    ",".join(sorted(set(column_types) - set(header))),
                    ",".join(sorted(set(header) - set(column_types))),
                )
            )
    assert_rows_equal(audits.statement_file_audit(spark, snapshot), expected)


def test_payload_audit(spark, snapshot):
    expected = []
    for payload in plain_parsing.parse_price_payloads(snapshot):
        bar_dates = [bar[1] for bar in payload["good"]]
        date_range = min(bar_dates, default=None), max(bar_dates, default=None)
        counts = len(bar_dates), payload["bad"]
        expected.append(
            (
                payload["payload_id"],
                payload["stock"],
                payload["status"],
                *counts,
                *date_range,
                payload["is_current"],
            )
        )
    assert_rows_equal(audits.price_payload_audit(spark, snapshot), expected)


def test_parse_prices_returns_bars_from_all_valid_payloads(spark, snapshot):
    valid_payloads = [
        p for p in plain_parsing.parse_price_payloads(snapshot) if p["status"] == "ok"
    ]
    expected = [(*bar, p["payload_id"]) for p in valid_payloads for bar in p["good"]]
    assert_rows_equal(steps.parse_prices(spark, snapshot), expected)


def test_trailing_year_results(spark, snapshot):
    def load_income_metrics(doc_type):
        tables = plain_parsing.parse_landed_tables(snapshot, doc_type)
        income_tables = tables | {
            name: tables[name].slice(0, 0) for name in ("itr_bpa", "itr_bpp")
        }
        rows = result(create_database(income_tables), "company_quarters")
        return {(row[1], row[-2] * 4 + row[-1] - 1): row[3:5] for row in rows}

    def sum_quarters(metrics, cnpj, quarter_indices):
        metric_series = zip(
            *(
                metrics.get((cnpj, quarter_idx), (None, None))
                for quarter_idx in quarter_indices
            )
        )
        return [None if None in series else sum(series) for series in metric_series]

    quarterly = load_income_metrics("itr")
    annual = load_income_metrics("dfp")
    standalone_quarters = {
        (cnpj, quarter_idx): [
            (
                None
                if None in (annual_total, nine_month_total)
                else annual_total - nine_month_total
            )
            for annual_total, nine_month_total in zip(
                values,
                sum_quarters(quarterly, cnpj, range(quarter_idx - 3, quarter_idx)),
            )
        ]
        for (cnpj, quarter_idx), values in annual.items()
    } | quarterly
    expected = [
        (
            cnpj,
            quarter_idx // 4,
            quarter_idx % 4 + 1,
            (cnpj, quarter_idx) not in quarterly,
            *values,
            *sum_quarters(
                standalone_quarters, cnpj, range(quarter_idx - 3, quarter_idx + 1)
            ),
        )
        for (cnpj, quarter_idx), values in standalone_quarters.items()
    ]
    assert any(row[3] and row[-1] is not None for row in expected)
    assert_rows_equal(companies.trailing_year_results(spark, snapshot), expected)
