"""Tests for parsing filing archives. All corrupt files and malformed records are synthetic."""

import zipfile
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from market_lake.audits.landed_files import audit_archive_members
from market_lake.functions.parsing import split_fields, split_records, parse_cell
from market_lake.schemas import BALANCE_SHEET, DATE, DOUBLE, LONG
from market_lake.sources.archives import (
    CAPITAL_SOURCE,
    Source,
    list_archive_members,
    read_member_blocks,
    select_archives,
    get_sources,
)
from market_lake.sources.filings import ExtractedFilings, read_filings
from tests.builders import archives, make_df, make_zip
from tests.compare import assert_rows_equal
from tests.plain_parsing import split_csv

ASSETS = Source("itr", "bpa")
NOTICES = Source("ipe")
CSV_EDGE_CASE_TEXTS = st.lists(
    st.text('aç ;;""\r\n', max_size=40), min_size=50, max_size=50
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(texts=CSV_EDGE_CASE_TEXTS)
def test_splitting_matches_standard_csv_reader(spark, texts):
    df = make_df(spark, "text string", [dict(text=text) for text in texts])
    split_df = df.select(
        transform(split_records("text"), lambda record: split_fields(record))
    )
    assert [records for (records,) in split_df.collect()] == list(map(split_csv, texts))


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(texts=CSV_EDGE_CASE_TEXTS, block_size=st.integers(1, 12))
def test_parsed_cells_are_independent_of_block_boundaries(spark, texts, block_size):
    files = {f"ipe_{index}.zip": text for index, text in enumerate(texts)}
    expected = [
        ("ipe", name, record_no, column_no, column, cell or None)
        for name, text in files.items()
        for header in split_csv(text)[:1]
        for record_no, record in enumerate(split_csv(text)[1:], 1)
        for column_no, (column, cell) in enumerate(
            zip(header, record + [""] * len(header)), 1
        )
    ]
    archives_df = archives(
        spark, {name: make_zip({"m.csv": text}) for name, text in files.items()}
    )
    assert_rows_equal(
        ExtractedFilings(archives_df, [NOTICES], block_size=block_size).cells(),
        expected,
    )


def test_large_member_is_split_into_blocks(spark):
    text = "a;b\n" + '1;"two\nlines"\n' * 1000
    blocks_df = read_member_blocks(
        archives(spark, {"ipe.zip": make_zip({"m": text})}), [NOTICES], 100
    )
    block_texts = [row.text for row in blocks_df.orderBy("block_no").collect()]
    assert "a;b" + "".join(block_texts) == text
    assert max(map(len, block_texts)) <= 200


@pytest.mark.parametrize(
    "kind, cells",
    [
        (
            LONG,
            {"-12": -12, "007": 7, " 1": None, "+1": None, "1.0": None, "9" * 19: None},
        ),
        (LONG, {"1\n": None, "": None, "3000000000": 3_000_000_000}),
        (
            DOUBLE,
            {
                "-1.5": -1.5,
                "2": 2.0,
                "1.234,56": None,
                "NaN": None,
                "1e3": None,
                "1d": None,
            },
        ),
        (DATE, {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2023-1-5": None}),
        (
            DATE,
            {"2023": None, "2023-01-05 10:00": None, "0000-01-01": None, "n/d": None},
        ),
    ],
)
def test_parse_cell_accepts_only_strictly_formatted_values(spark, kind, cells):
    df = make_df(spark, "cell string", [dict(cell=cell) for cell in cells])
    assert dict(df.select("cell", parse_cell(col("cell"), kind)).collect()) == cells


def test_selects_first_matching_member_and_flags_unusable_archives(spark):
    member_names = [
        "x_BPA_ind_1.csv",
        "y_Bpa_con_1.csv",
        "x_BPA_con_1.csv",
        "x_BPA_CON_1.csv",
    ]
    valid_zip = make_zip(
        dict.fromkeys(member_names, "CD_CONTA\n1\n"), zipfile.ZIP_STORED
    )
    files = {
        "itr_good.zip": valid_zip,
        "ITR_IGNORED.ZIP": valid_zip,
        "itr_cut.zip": valid_zip[:-30],
        "itr_bad_checksum.zip": valid_zip.replace(b"CD_CONTA", b"XX_CONTA"),
        "itr_empty.zip": b"",
        "itr_other.zip": make_zip({"x_DRE_con_.csv": ""}),
    }
    members_df = list_archive_members(archives(spark, files), [ASSETS]).drop(
        "doc_type", "report"
    )
    assert_rows_equal(
        members_df,
        [
            ("itr_good.zip", "ok", 2, "y_Bpa_con_1.csv", 11),
            ("itr_cut.zip", "unreadable", 0, None, None),
            ("itr_bad_checksum.zip", "unreadable", 0, None, None),
            ("itr_empty.zip", "unreadable", 0, None, None),
            ("itr_other.zip", "no_member", 0, None, None),
        ],
    )


def test_selects_archives_by_file_name_substring(spark):
    file_names = ["dfp_2023.zip", "dfp_2022.zip", "itr_2023.zip", "DFP_2023.ZIP"]
    selected_df = select_archives(
        archives(spark, dict.fromkeys(file_names, b"")), get_sources("DFP"), 2023
    )
    assert [row.file_name for row in selected_df.collect()] == file_names[:1]
    with pytest.raises(ValueError, match="unknown document type"):
        get_sources("xyz")


def test_matches_columns_by_name_and_preserves_all_records(spark):
    ragged_lines = ['3.1;1.5;"q;""z"""; extra', "", '3.10;n/d;"a\r\nb"', "3.2", ""]
    ragged_csv = "\r\n".join(["CD_CONTA;VL_CONTA;DS_CONTA", *ragged_lines])
    extra_columns_csv = "Ds_Conta;Nota.1;cd_conta;Nota.1;\n Ações ;x;3.3;y;z"
    texts = {
        "itr_1.zip": ragged_csv,
        "itr_2.zip": extra_columns_csv,
        "itr_3.zip": "CD_CONTA\n",
        "itr_4.zip": "",
    }
    archives_df = archives(
        spark, {name: make_zip({"BPA_con_": text}) for name, text in texts.items()}
    )
    records_df = read_filings(archives_df, ASSETS)
    assert records_df.columns == [*BALANCE_SHEET.names, "_5", "nota.1", "nota.1_4"]
    assert_rows_equal(
        records_df.select(
            "cd_conta", "vl_conta", "ds_conta", "versao", "`nota.1`", "`nota.1_4`", "_5"
        ),
        [
            ("3.1", 1.5, 'q;"z"', None, None, None, None),
            ("3.10", None, "a\r\nb", None, None, None, None),
            ("3.2", None, None, None, None, None, None),
            ("3.3", None, " Ações ", None, "x", "y", "z"),
        ],
    )
    assert_rows_equal(
        audit_archive_members(archives_df, [ASSETS]).drop("report", "missing_columns"),
        [
            ("itr_1.zip", 3, 1, 1, 1, ""),
            ("itr_2.zip", 1, 0, 0, 0, ",nota.1"),
            ("itr_3.zip", 0, 0, 0, 0, ""),
            ("itr_4.zip", 0, 0, 0, 0, ""),
        ],
    )


def test_members_are_validated_independently_and_rejects_do_not_widen_schema(spark):
    texts = {
        "itr_good.zip": "CD_CONTA;Nota\n1;x\n",
        "itr_wide.zip": "CD_CONTA;" + ";".join(map(str, range(10_000))) + "\n2;y\n",
        "itr_headless.zip": "2023-03-31;mil;ativo\n2023-03-31;mil;caixa\n",
        "itr_damaged.zip": "CD_CONTA;Outra\n" + "4;z\n" * 9000 + "END",
    }
    files = {
        name: make_zip({"BPA_con_": text}, zipfile.ZIP_STORED)
        for name, text in texts.items()
    }
    files["itr_damaged.zip"] = files["itr_damaged.zip"].replace(b"END", b"BAD")
    filings = ExtractedFilings(archives(spark, files), [ASSETS], block_size=1000)
    records_df = filings.records(ASSETS)
    assert records_df.columns == [*BALANCE_SHEET.names, "nota"]
    assert_rows_equal(
        records_df.select("cd_conta", "nota"), [("1", "x"), ("2", None), (None, None)]
    )
    assert dict(filings.rejects().select("file_name", "status").collect()) == {
        "itr_wide.zip": "no_header",
        "itr_headless.zip": "no_header",
        "itr_damaged.zip": "unreadable",
    }


def test_payment_term_is_dropped_before_deduplication(spark):
    text = "CNPJ_Companhia;Prazo_Integralizacao\nA;30 dias\nA;60 dias\n"
    records_df = read_filings(
        archives(spark, {"fre": make_zip({"capital_social": text})}), CAPITAL_SOURCE
    )
    assert (records_df.count(), records_df.distinct().count()) == (2, 1)
