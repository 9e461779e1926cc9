"""Tests for single-row-group Parquet files, which Spark can't split. All data is synthetic."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from market_lake import execution, schemas
from market_lake.plans import filings
from market_lake.queries import ingest, tables, views
from market_lake.sources.snapshot import Snapshot
from tests import builders
from tests.builders import Q1, make_df
from tests.compare import assert_rows_equal

ACCOUNT_CODES = [f"3.{number:02d}" for number in range(1200)]
MAX_ROWS_PER_TASK = 1000
ACCOUNTS = [(code, 1.0) for code in ["1", "2", *ACCOUNT_CODES]]


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Write one row group per table, with conflicting and duplicate statement lines far apart."""
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    lines = [
        dict(cd_conta=code, vl_conta=amount)
        for amount in (2.0, 1.0, 2.0)
        for code in ACCOUNT_CODES
    ]
    bars = [builders.make_bar(Q1 - timedelta(days), 5) for days in range(2400)]
    table_dfs = {
        "itr_dre": builders.make_statement_df(spark, lines),
        "itr_bpa": builders.make_statement_df(spark, [dict(cd_conta="1")], "bpa"),
        "itr_bpp": builders.make_statement_df(spark, [dict(cd_conta="2")], "bpp"),
        "fca_securities": builders.securities(spark, [{}]),
        "fre_capital": builders.capital(spark, []),
        "price_bars": builders.bars(spark, bars),
        "filing_archives": builders.archives(spark, {}),
        "account_labels": make_df(spark, schemas.ACCOUNT_LABELS, []),
    }
    for table_name, df in table_dfs.items():
        pq.write_table(df.toArrow(), snapshot_dir / f"{table_name}.parquet")
    return str(snapshot_dir)


@pytest.fixture
def session(spark, monkeypatch):
    """Create a separate session and lower the task size limits so a few thousand rows exceed them."""
    monkeypatch.setattr(execution, "_TASK_BYTES", 8 << 10)
    monkeypatch.setattr(execution, "_MOST_TASK_ROWS", MAX_ROWS_PER_TASK)
    monkeypatch.setattr(execution, "_RUN_ROWS", 8)
    return spark.newSession()


def largest_task(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_row_group_preserves_predicate_pushdown_and_column_pruning(
    session, snapshot, capsys
):
    lines_df = Snapshot(session, snapshot).statement("dre")
    assert lines_df.columns == schemas.STATEMENTS["dre"].names
    lines_df.filter("cd_conta = '3.01'").select("vl_conta").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(cd_conta,3.01)" in plan and "ds_conta" not in plan


def test_row_groups_within_task_limit_are_not_shuffled(
    session, snapshot, monkeypatch, capsys
):
    monkeypatch.setattr(execution, "_MOST_TASK_ROWS", 3 * len(ACCOUNT_CODES))
    Snapshot(session, snapshot).statement("dre").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_market_panel_repartitions_large_price_row_group(
    session, snapshot, monkeypatch
):
    original_func = tables.store_trusted_prices
    captured_dfs = []

    def spy(lake, bars):
        captured_dfs.append(bars)
        return original_func(lake, bars)

    monkeypatch.setattr(tables, "store_trusted_prices", spy)
    assert_rows_equal(tables.market_panel(session, snapshot).select("price"), [(5.0,)])
    assert max(map(largest_task, captured_dfs)) <= MAX_ROWS_PER_TASK


def copy_snapshot_with_table(snapshot, target_dir, table_name, df):
    """Copy the snapshot and replace one table with `df`, written as a single row group."""
    copy_dir = shutil.copytree(snapshot, target_dir / "snapshot")
    pq.write_table(df.toArrow(), copy_dir / f"{table_name}.parquet")
    return str(copy_dir)


def capture_input_dfs(monkeypatch, module, func_name):
    """Spy on a module's function and return a list that collects its DataFrame arguments."""
    original_func = getattr(module, func_name)
    captured_dfs = []

    def spy(*args):
        captured_dfs.extend(arg for arg in args if isinstance(arg, DataFrame))
        return original_func(*args)

    monkeypatch.setattr(module, func_name, spy)
    return captured_dfs


@pytest.mark.parametrize(("ended", "expected"), [(None, ACCOUNTS), (Q1, [])])
def test_large_securities_row_group_is_repartitioned_for_ranking(
    session, snapshot, tmp_path, monkeypatch, ended, expected
):
    other_rows = [dict(cnpj_companhia=f"B{i}") for i in range(3000)]
    latest_row = dict(data_referencia=Q1 + timedelta(1), data_fim_listagem=ended)
    securities_df = builders.securities(session, [{}, *other_rows, latest_row])
    data_dir = copy_snapshot_with_table(
        snapshot, tmp_path, "fca_securities", securities_df
    )
    captured_dfs = capture_input_dfs(monkeypatch, views, "store_trusted")
    assert_rows_equal(
        tables.refined_accounts(session, data_dir).select("cd_conta", "vl_conta"),
        expected,
    )
    assert max(map(largest_task, captured_dfs)) <= MAX_ROWS_PER_TASK


def test_large_capital_row_group_is_repartitioned_for_publishing(
    session, snapshot, tmp_path, monkeypatch
):
    rows = [dict(cnpj_companhia=f"B{i}") for i in range(3000)]
    data_dir = copy_snapshot_with_table(
        snapshot, tmp_path, "fre_capital", builders.capital(session, rows * 2)
    )
    captured_dfs = capture_input_dfs(monkeypatch, ingest, "write_table")
    summary_df = ingest.raw_zone_publish(session, data_dir).filter(
        "table_name like 'fre/%'"
    )
    assert_rows_equal(summary_df, [("fre/capital_social", 6000, 3000, True)])
    assert max(map(largest_task, captured_dfs)) <= MAX_ROWS_PER_TASK
