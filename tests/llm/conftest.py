"""Factory fixture for writing test tables to a temporary snapshot directory."""

import pytest


@pytest.fixture
def snapshot_of(tmp_path):
    def write_snapshot(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_snapshot
