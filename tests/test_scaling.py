"""Tests for broadcasts, shuffles and task sizing. All companies and figures are synthetic."""

import re
import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from market_lake import execution, schemas
from market_lake.analytics.events import filing_event_returns
from market_lake.audits.coverage import account_coverage_by_year
from market_lake.audits.reconciliation import line_outcomes
from market_lake.execution import materialize
from market_lake.operators import relational
from market_lake.plans.filings import import_raw
from market_lake.plans.statements import overwrite_statement
from market_lake.queries.catalog import get_named_queries
from market_lake.sources.archives import ASSETS_SOURCE
from market_lake.sources.tables import Table
from tests import builders
from tests.builders import JANUARY, Q1, Q2, make_df
from tests.compare import assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_events_and_event_windows_are_not_broadcast(spark, plan_of):
    days = [Q1 + timedelta(offset) for offset in range(130)]
    returns_df = make_df(
        spark,
        "stock string, trade_date date, daily_return double",
        [
            dict(stock=stock, trade_date=day, daily_return=daily_return)
            for stock, daily_return in (("AAAA3", 0.01), ("BBBB3", -0.01))
            for day in days
        ],
    )
    filings_df = builders.make_statement_df(
        spark, [dict(dt_refer=Q1, dt_receb=days[0]), dict(dt_receb=days[63])]
    )
    tickers_df = make_df(
        spark, "cnpj string, stock string", [dict(cnpj="A", stock="AAAA3")]
    )
    event_returns_df = filing_event_returns(filings_df, tickers_df, returns_df)
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan_of(event_returns_df)) == [
        "trade_date"
    ]
    assert_rows_equal(
        event_returns_df,
        [
            ("A", Q1, "AAAA3", days[0], 2, 1.01**2, 59, 1.01**59),
            ("A", Q2, "AAAA3", days[63], 3, 1.01**3, 59, 1.01**59),
        ],
    )


def test_price_version_lookup_prunes_partitions_and_uses_sort_merge_join(
    spark, lake, plan_of
):
    def make_versions_df(close, *stocks):
        rows = [dict(stock=stock) for stock in stocks]
        return make_df(
            spark, "stock string, day date, close long", rows, day=Q1, close=close
        )

    table = lake.price_versions
    edge_case_stocks = ["", "007", "A[B]*3", "{A,B}%41 ?", "A:B/C=\\"]
    for batch_df in (
        make_versions_df(1, "AAAA3", "BBBB3", *edge_case_stocks),
        make_versions_df(2, "BBBB3", *edge_case_stocks),
    ):
        table.replace_keys(batch_df.select("stock", "day"), batch_df)

    result_df = table.read_around(make_versions_df(0, "AAAA3", *edge_case_stocks))
    assert not any("BBBB3" in path for path in result_df.inputFiles())
    assert not re.search("BroadcastHashJoin.*LeftAnti", plan_of(result_df))
    assert_rows_equal(
        result_df, [("AAAA3", Q1, 1), *[(stock, Q1, 2) for stock in edge_case_stocks]]
    )
    assert_rows_equal(table.read_around(make_versions_df(0, "007")), [("007", Q1, 2)])
    assert_rows_equal(table.read_around(make_versions_df(0, "CCCC3")), [])


def test_quarantined_payloads_are_not_broadcast(spark, lake, plan_of, monkeypatch):
    # The malformed payloads are synthetic test data.
    malformed_payloads = [dict(json_text="{"), dict(json_text="[")]
    lake.report(
        "payloads", builders.payloads(spark, malformed_payloads[:1]), keep_earlier=True
    )
    committed_dfs = []
    monkeypatch.setattr(
        Table, "_commit", lambda _table, _pointer, df: committed_dfs.append(df)
    )
    lake.rejects("payloads").add_new(builders.payloads(spark, malformed_payloads))
    assert "Broadcast" not in plan_of(committed_dfs[0])
    assert_rows_equal(committed_dfs[0].select("json_text"), [("[",)])


def get_shuffle_keys(plan):
    """Return the hash partitioning keys of each shuffle in the final adaptive plan."""
    return re.findall(
        r"- Exchange hashpartitioning(.*)", plan.split("== Initial Plan ==")[0]
    )


def test_line_outcomes_repartitions_once_by_filing(spark, plan_of):
    raw_df = materialize(builders.make_statement_df(spark, [{}, {}, dict(versao=2)]))
    outcomes_df = line_outcomes({"dre": raw_df}).select("outcome", "copies")
    assert_rows_equal(outcomes_df, [("superseded", 2), ("trusted", 1)])
    shuffle_keys = get_shuffle_keys(plan_of(outcomes_df))
    assert sum("REPARTITION" in keys for keys in shuffle_keys) == 1
    assert not any("cd_conta" in keys for keys in shuffle_keys)


@pytest.mark.parametrize("crowded_rows", [0, 3, 100])
def test_line_outcomes_are_independent_of_skew_threshold(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr(relational, "_CROWDED_ROWS", crowded_rows)
    candidate_rows = [
        {},
        {},
        dict(dt_ini_exerc=JANUARY),
        dict(versao=2),
        dict(versao=2, dt_receb=Q2),
    ]
    rows = [*(row | dict(cnpj_cia=None) for row in candidate_rows), dict(versao=None)]
    outcomes_df = line_outcomes({"dre": builders.make_statement_df(spark, rows)})
    assert_rows_equal(
        outcomes_df.select("outcome", "copies", "dt_receb"),
        [
            ("superseded", 2, None),
            ("other_period", 1, None),
            ("tie_loser", 1, None),
            ("trusted", 1, Q2),
            ("unranked", 1, None),
        ],
    )


def get_stage_task_counts(spark, action):
    """Return the task count of each stage run during ``action``, across all threads."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4()

    def run_marker_job():
        sc.setLocalProperty("spark.jobGroup.id", job_group.hex)
        spark.range(1, numPartitions=1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)

    run_marker_job()
    action()
    run_marker_job()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    start_job_id, end_job_id = sorted(tracker.getJobIdsForGroup(job_group.hex))
    stage_ids = {
        stage_id
        for job_id in range(start_job_id + 1, end_job_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, stage_ids))
    return [stage.numTasks for stage in stages if stage.numCompletedTasks]


def test_year_partitioned_table_is_written_without_shuffle(spark, lake):
    days = [Q1, Q1.replace(year=2020), None]
    accounts_df = materialize(
        builders.accounts(spark, [dict(dt_refer=day) for day in days])
    )
    table = lake.refined_statement(ASSETS_SOURCE)
    assert len(get_stage_task_counts(spark, lambda: table.write(accounts_df))) == 1
    assert_rows_equal(
        table.read(with_year=True).select("year"), [(2023,), (2020,), (None,)]
    )


def test_import_deduplicates_skewed_and_non_skewed_filings(spark, lake, monkeypatch):
    monkeypatch.setattr(relational, "_CROWDED_ROWS", 3)
    rows = [
        dict(dt_refer=None),
        dict(cnpj_cia=None),
        dict(cnpj_cia=None, vl_conta=None),
    ]
    imported_df = import_raw(
        lake, ASSETS_SOURCE, builders.make_statement_df(spark, rows * 2, "bpa")
    )
    assert_rows_equal(imported_df, builders.make_statement_df(spark, rows, "bpa"))


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Create a snapshot in which the income statement is by far the largest table."""
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    tables = {
        "itr_dre": builders.make_statement_df(
            spark, [dict(cd_conta=f"3.{n:02d}") for n in range(2400)]
        ),
        "itr_bpa": builders.make_statement_df(spark, [dict(cd_conta="1")], "bpa"),
        "itr_bpp": builders.make_statement_df(spark, [dict(cd_conta="2")], "bpp"),
        "fca_securities": builders.securities(spark, [{}]),
        "fre_capital": builders.capital(spark, []),
        "price_bars": builders.bars(spark, [builders.make_bar(Q1, 1)]),
        "filing_archives": builders.archives(spark, {}),
        "account_labels": make_df(spark, schemas.ACCOUNT_LABELS, []),
    }
    for name, df in tables.items():
        pq.write_table(
            df.toArrow(), snapshot_dir / f"{name}.parquet", row_group_size=100
        )
    return snapshot_dir


@pytest.mark.parametrize(
    "name",
    [
        "common_size_statements",
        "market_panel",
        "recovered_indicators",
        "refined_accounts",
        "raw_zone_publish",
        "trusted_accounts",
        "latest_period",
        "rival_amounts",
    ],
)
def test_parallelism_scales_with_statement_size(spark, snapshot, monkeypatch, name):
    session = spark.newSession()
    query = get_named_queries()[name]
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.openCostInBytes", "2k")
    size_bytes = (snapshot / "itr_dre.parquet").stat().st_size
    monkeypatch.setattr(execution, "_TASK_BYTES", size_bytes // 16)
    assert (
        max(
            get_stage_task_counts(
                session, lambda: query(session, str(snapshot)).collect()
            )
        )
        >= 16
    )
    assert (
        int(
            session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
        >= 16
    )


def test_coverage_partitions_lines_by_company_and_year(spark, plan_of, monkeypatch):
    rows = [{}, {}, dict(dt_refer=Q1), dict(cd_conta="3.02"), dict(cnpj_cia="B")]
    raw_statements = {"dre": materialize(builders.make_statement_df(spark, rows))}
    expected = [("dre", 2023, "3.01", 3, 2, 1.0), ("dre", 2023, "3.02", 1, 1, 0.5)]
    coverage_df = account_coverage_by_year(raw_statements)
    assert_rows_equal(coverage_df, expected)
    assert not any(
        "vl_conta" in keys for keys in get_shuffle_keys(plan_of(coverage_df))
    )
    monkeypatch.setattr(relational, "_CROWDED_ROWS", 3)
    assert_rows_equal(account_coverage_by_year(raw_statements), expected)


def test_ranking_and_partitioned_write_share_one_sort_after_shuffle(
    spark, lake, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer, *args, **kwargs):
        sorted_df = writer._df.sortWithinPartitions("year")
        plans.append(sorted_df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    dates_by_year = {2023: Q1, 2020: Q1.replace(year=2020), None: None}
    rows = [
        dict(dt_refer=day, versao=n, vl_conta=n)
        for day in dates_by_year.values()
        for n in (1, 3, 2)
    ]
    raw_df = materialize(builders.make_statement_df(spark, rows, "bpa"))
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    overwrite_statement(lake, ASSETS_SOURCE, raw_df)
    assert_rows_equal(
        lake.trusted_statement(ASSETS_SOURCE).read(with_year=True),
        [
            (day, "A", 7, "3.01", "Conta", 3.0, year)
            for year, day in dates_by_year.items()
        ],
    )
    assert [plan.split("Exchange")[0].count("- Sort ") for plan in plans] == [1]
