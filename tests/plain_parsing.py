"""Standard-library reference parsers for landing files, used to validate the Spark readers."""

import csv
import io
import json
import re
import zipfile
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from market_lake.schemas import PRICE_BARS, REPORTS
from tests.builders import vendor_bar


def read_table_rows(snapshot_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/{table_name}.parquet").to_pylist()


def split_csv(text: str) -> list[list[str]]:
    return [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row
    ]


def find_candidate_members(
    zip_bytes: bytes, doc_type: str, report: str
) -> list[zipfile.ZipInfo] | None:
    """Return the ZIP members that match a report, or None if the archive is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(zip_bytes)):
        return None
    marker = "_con_" if doc_type in ("itr", "dfp") else ""
    members = zipfile.ZipFile(io.BytesIO(zip_bytes)).infolist()
    return [
        m
        for m in members
        if report.upper() in m.filename.upper() and marker in m.filename
    ]


def iter_report_members(
    snapshot_dir: str, doc_type: str, report: str, year: str = ""
) -> Iterator[tuple]:
    """Yield (archive name, lowercase header, records) for each archive's first matching member."""
    for row in read_table_rows(snapshot_dir, "filing_archives"):
        file_name = row["file_name"]
        zip_bytes = row["zip_bytes"]
        if (
            doc_type in file_name
            and year in file_name
            and (members := find_candidate_members(zip_bytes, doc_type, report))
        ):
            text = (
                zipfile.ZipFile(io.BytesIO(zip_bytes))
                .read(members[0])
                .decode("latin-1")
            )
            header, *records = split_csv(text)
            yield file_name, [column.lower() for column in header], records


def typed(cell: str | None, kind: pa.DataType) -> object:
    pattern, convert = {
        pa.string(): (r"(?s).+", str),
        pa.int64(): (r"-?[0-9]+", int),
        pa.float64(): (r"-?[0-9.]+", float),
        pa.date32(): (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
    }[kind]
    try:
        return convert(cell) if re.fullmatch(pattern, cell or "") else None
    except ValueError:
        return None


def parse_filing_records(
    snapshot_dir: str, doc_type: str, report: str, year: str = ""
) -> pa.Table:
    schema = to_arrow_schema(REPORTS[report])
    rows = [
        {field.name: typed(raw_row.get(field.name), field.type) for field in schema}
        for _, header, records in iter_report_members(
            snapshot_dir, doc_type, report, year
        )
        for raw_row in (dict(zip(header, record)) for record in records)
    ]
    return pa.Table.from_pylist(rows, schema)


def parse_price_payloads(snapshot_dir: str) -> list[dict]:
    """Return each payload with its ticker, status, valid bars, invalid count and current flag."""
    payloads = read_table_rows(snapshot_dir, "price_payloads")
    latest_payload_ids = {}
    for payload in sorted(payloads, key=lambda p: (p["fetched_at"], p["payload_id"])):
        stock = (
            payload["file_name"]
            .removeprefix("stock_price_")
            .removesuffix(".json")
            .upper()
        )
        try:
            series = json.loads(payload["json_text"]).get("Time Series (Daily)") or {}
            status = "ok" if series else "no_series"
        except ValueError:
            series, status = {}, "corrupt"
        column_types = to_arrow_schema(PRICE_BARS).types
        raw_bars = [
            [stock, day, *map(bar.get, vendor_bar())] for day, bar in series.items()
        ]
        valid_bars = [
            bar
            for raw_bar in raw_bars
            if None not in (bar := tuple(map(typed, raw_bar, column_types)))
        ]
        invalid_count = len(raw_bars) - len(valid_bars)
        payload.update(
            stock=stock,
            status="bad_bar" if invalid_count else status,
            good=valid_bars,
            bad=invalid_count,
        )
        if payload["status"] == "ok":
            latest_payload_ids[stock] = payload["payload_id"]
    return [
        p | {"is_current": latest_payload_ids.get(p["stock"]) == p["payload_id"]}
        for p in payloads
    ]


def parse_landed_tables(
    snapshot_dir: str, statement_doc_type: str = "itr", year: str = ""
) -> dict[str, pa.Table]:
    """Parse landing files into tables with the same names and columns as the parsed history."""
    current_bars = [
        bar
        for p in parse_price_payloads(snapshot_dir)
        if p["is_current"]
        for bar in p["good"]
    ]
    bar_rows = [dict(zip(PRICE_BARS.names, bar)) for bar in current_bars]
    return {
        **{
            f"itr_{r}": parse_filing_records(snapshot_dir, statement_doc_type, r, year)
            for r in ("bpa", "bpp", "dre")
        },
        "fca_securities": parse_filing_records(snapshot_dir, "fca", "valor_mobiliario"),
        "fre_capital": parse_filing_records(snapshot_dir, "fre", "capital_social"),
        "price_bars": pa.Table.from_pylist(bar_rows, to_arrow_schema(PRICE_BARS)),
    }
