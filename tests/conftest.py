"""Shared fixtures: the Spark session, and an empty lake and landing directory per test."""

import pytest

from market_lake.session import build_session
from market_lake.sources.lake import Lake

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def landing_dir(tmp_path):
    path = tmp_path / "landing"
    (path / "prices").mkdir(parents=True)
    return path
