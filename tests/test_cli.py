"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from market_lake.cli import main
from market_lake.sources.lake import write_table
from tests.builders import make_statement_archive
from tests.compare import get_data_dir

pytestmark = pytest.mark.usefixtures("spark")


def test_loads_document_and_exports_table_to_csv(landing_dir, tmp_path):
    (landing_dir / "dfp_2023.zip").write_bytes(make_statement_archive())
    lake_args = ["--lake", str(tmp_path / "lake")]
    main(
        ["document", "DFP", "--year", "2023", "--landing", str(landing_dir), *lake_args]
    )
    main(["table", "trusted", "dfp/dre", "--csv", str(tmp_path / "out"), *lake_args])
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "dt_refer,cnpj,cd_cvm,cd_conta,ds_conta,vl_conta",
        "2023-06-30,A,7,3.01,,10.0",
    ]


def test_compact_superseded_and_sql_commands_on_stored_tables(spark, lake, capsys):
    write_table(spark.range(9), lake, "raw", "made-up/numbers")
    (original_data_dir,) = Path(lake.root).glob("raw/made-up/numbers/data-*")
    write_table(spark.range(100), lake, "raw", "made-up/numbers", overwrite=True)
    write_table(spark.range(1), lake, "refined", "other")
    assert list(lake.stored_tables()) == ["raw/made-up/numbers", "refined/other"]

    main(["compact", "--lake", lake.root])
    data_dirs = capsys.readouterr().out.split()
    assert [spark.read.parquet(data_dir).count() for data_dir in data_dirs] == [100, 1]
    main(["superseded", "--lake", lake.root])
    assert capsys.readouterr().out == f"{original_data_dir}\n"
    main(["sql", "SELECT sum(id) FROM raw_made_up_numbers", "--lake", lake.root])
    assert "4950" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="error: .*raw_absent"):
        main(["sql", "FROM raw_absent", "--lake", lake.root])


def test_queries_write_to_requested_output_path(tmp_path):
    output_patterns = {
        "account_coverage_export": "account_coverage.csv",
        "company_statement_export": "*.csv",
        "return_risk_factors": "loadings/*.parquet",
    }
    for name, pattern in output_patterns.items():
        main(
            [
                "query",
                name,
                "--snapshot",
                get_data_dir("sf0.001"),
                "--set",
                f"output={tmp_path / name}",
            ]
        )
        assert list((tmp_path / name).glob(pattern))
    (coverage_csv,) = tmp_path.glob("*/account_coverage.csv")
    assert (
        coverage_csv.read_text().startswith("year,")
        and ",3.01," in coverage_csv.read_text()
    )


def test_missing_input_table_exits_with_error(tmp_path):
    with pytest.raises(SystemExit, match="error: the panel stage needs"):
        main(["panel", "--lake", str(tmp_path)])


def test_lists_queries_and_validates_parameters(capsys):
    main(["queries"])
    assert "market_panel: Per live ticker" in capsys.readouterr().out
    query_args = ["query", "select_archives", "--snapshot", get_data_dir("sf0.001")]
    main([*query_args, "--set", "doc_type=dfp", "--set", "year=2023"])
    stdout = capsys.readouterr().out
    assert "dfp_" in stdout and "itr_" not in stdout
    with pytest.raises(SystemExit, match="takes doc_type, year"):
        main([*query_args, "--set", "month=1"])
