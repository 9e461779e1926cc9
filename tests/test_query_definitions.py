"""Check queries against their SQL definitions on a snapshot with injected nulls and duplicates."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from market_lake.queries import companies
from market_lake.queries.catalog import get_named_queries
from market_lake.queries.definitions import load_sql_definition
from market_lake.schemas import STATEMENTS
from tests.builders import write_dirty_snapshot
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_data_dir,
)


@pytest.fixture(scope="module")
def odd_snapshot(tmp_path_factory):
    return write_dirty_snapshot(get_data_dir("sf0.01"), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def comparisons(spark, odd_snapshot, request):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""

    def compare_query(name):
        assert_matches_sql(
            get_named_queries()[name](spark, odd_snapshot),
            connect_duckdb(odd_snapshot),
            name,
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_as_filed_panel_uses_indicators_from_first_filing_version(spark, odd_snapshot):
    conn = connect_duckdb(odd_snapshot)
    conn.execute(
        f"""CREATE TABLE firsts AS SELECT cnpj_cia, dt_refer, min(versao) AS versao
        FROM ({load_sql_definition("statement_lines")}) GROUP BY ALL"""
    )
    for table in (f"itr_{report}" for report in STATEMENTS):
        first_versions_sql = f"""FROM '{odd_snapshot}/{table}.parquet'
            SEMI JOIN firsts USING (cnpj_cia, dt_refer, versao)"""
        conn.execute(f"CREATE OR REPLACE VIEW {table} AS {first_versions_sql}")
    panel_df = companies.as_filed_panel(spark, odd_snapshot)
    expected = conn.sql(
        f"""SELECT {", ".join(panel_df.columns)} FROM ({load_sql_definition("as_filed_context")})
        JOIN ({load_sql_definition("company_quarters")}) USING (cnpj, dt_refer)"""
    ).fetchall()
    assert expected
    assert_rows_equal(panel_df, expected)
