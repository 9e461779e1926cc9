"""Tests for rows per task on large statements. All companies and figures are synthetic."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from market_lake import execution, schemas
from market_lake.sources.archives import ASSETS_SOURCE
from market_lake.sources.filings import read_filings
from market_lake.sources.snapshot import Snapshot
from tests import builders
from tests.builders import make_df
from tests.compare import assert_rows_equal

ACCOUNT_CODES = [f"3.{n:02d}" for n in range(1500)]
ACCOUNTS = [(code, 1.0) for code in ["1", "2", *ACCOUNT_CODES]]
ROWS_PER_FILE = 200
MAX_ROWS_PER_TASK = 1000
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Write a multi-file income statement with a distinct description per account, plus small tables."""
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    rows = [
        dict(
            cd_conta=code,
            ds_conta=sha256(code.encode()).hexdigest()[:16],
            vl_conta=amount,
        )
        for amount in (2.0, 1.0)
        for code in ACCOUNT_CODES
    ]
    tables = {
        "itr_dre": builders.make_statement_df(spark, rows),
        "itr_bpa": builders.make_statement_df(spark, [dict(cd_conta="1")], "bpa"),
        "itr_bpp": builders.make_statement_df(spark, [dict(cd_conta="2")], "bpp"),
        "fca_securities": builders.securities(spark, [{}]),
        "fre_capital": builders.capital(spark, []),
        "filing_archives": builders.archives(spark, {}),
        "account_labels": make_df(spark, schemas.ACCOUNT_LABELS, []),
    }
    for name, df in tables.items():
        arrow_table = df.toArrow()
        table_dir = snapshot_dir / f"{name}.parquet"
        table_dir.mkdir()
        for offset in range(0, len(arrow_table) or 1, ROWS_PER_FILE):
            pq.write_table(
                arrow_table.slice(offset, ROWS_PER_FILE),
                table_dir / f"{offset}.parquet",
            )
    return str(snapshot_dir)


@pytest.fixture
def session(spark, monkeypatch):
    """Create an isolated session with low parallelism and a target task size of a few kilobytes."""
    monkeypatch.setattr(execution, "_TASK_BYTES", 4 << 10)
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.files.openCostInBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def get_max_partition_rows(df):
    """Return the row count of the largest partition.

    All columns are collected because Spark coalesces partitions differently for narrower rows.
    """
    rows = df.select(spark_partition_id(), "*").collect()
    return max(Counter(row[0] for row in rows).values(), default=0)


def test_explicit_advisory_partition_size_is_preserved(session, snapshot):
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1g")
    Snapshot(session, snapshot).statement("dre")
    assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1g"


def test_small_input_with_many_rows_is_partitioned_without_shuffle(
    session, snapshot, monkeypatch, capsys
):
    monkeypatch.setattr(execution, "_TASK_BYTES", 64 << 10)
    monkeypatch.setattr(execution, "_RUN_ROWS", 8)
    statement_df = Snapshot(session, snapshot).statement("dre")
    statement_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert get_max_partition_rows(statement_df) <= MAX_ROWS_PER_TASK


def test_extraction_parallelism_scales_with_archive_count(
    session, tmp_path, monkeypatch
):
    companies = [f"B{n}" for n in range(24)]
    archives = {
        f"itr_{cnpj}.zip": builders.make_statement_archive(cnpj) for cnpj in companies
    }
    arrow_table = builders.archives(session, archives).toArrow()
    pq.write_table(arrow_table, tmp_path / "filing_archives.parquet", row_group_size=1)
    original_write = DataFrameWriter.parquet
    max_row_counts = []

    def record_max_rows_and_write(writer, *args, **kwargs):
        max_row_counts.append(get_max_partition_rows(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_max_rows_and_write)
    statement_df = read_filings(
        Snapshot(session, str(tmp_path)).archives(), ASSETS_SOURCE
    )
    assert_rows_equal(
        statement_df.select("cnpj_cia", "vl_conta"),
        [(cnpj, 100.0) for cnpj in companies],
    )
    assert max(max_row_counts) <= 6
