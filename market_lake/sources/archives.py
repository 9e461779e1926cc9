"""Map reports to members of the regulator's ZIP archives and extract their text.

Spark has no ZIP codec, so extraction runs in Python. That step only decompresses a member and
splits it into blocks of complete records. Spark then distributes and parses the blocks, so a very
large archive is not parsed by a single task.
"""

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple, TextIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from market_lake.functions.parsing import RECORD_PATTERN
from market_lake.schemas import INTEGER, LONG, STATEMENTS, STRING, build_schema

# Quarterly and annual statements, the securities and capital forms, notices, governance reports.
DOCUMENT_TYPES = ("itr", "dfp", "fca", "fre", "ipe", "cgvn")
STATEMENT_TYPES = ("itr", "dfp")
CONSOLIDATED_MARKER = "_con_"

BLOCK_SIZE = 1 << 20
MEMBER_KEY = ("doc_type", "report", "file_name")

_BLOCKS_SCHEMA = build_schema(
    file_name=STRING,
    doc_type=STRING,
    report=STRING,
    status=STRING,
    candidates=INTEGER,
    member_name=STRING,
    member_bytes=LONG,
    header=STRING,
    block_no=LONG,
    text=STRING,
)

# Raised by the standard library for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_RECORD_PATTERN = re.compile(RECORD_PATTERN)
_COMPLETE_RECORDS_PATTERN = re.compile(rf"(?:(?:{RECORD_PATTERN})?+[\r\n])*+")

_MemberReader = Callable[[TextIO], Iterable[dict]]


class Source(NamedTuple):
    """A document type and report. An empty report selects the archive's first member."""

    doc_type: str
    report: str = ""

    @property
    def name(self) -> str:
        """The report's table name in the lake, such as ``itr/dre``."""
        return f"{self.doc_type}/{self.report}" if self.report else self.doc_type

    def accepts(self, member_name: str) -> bool:
        """Return whether a member name matches this report. Statements must be consolidated."""
        if self.doc_type in STATEMENT_TYPES and CONSOLIDATED_MARKER not in member_name:
            return False
        return self.report in member_name.lower()


QUARTERLY_SOURCES = tuple(Source("itr", report) for report in STATEMENTS)
ASSETS_SOURCE = Source("itr", "bpa")
SECURITIES_SOURCE = Source("fca", "valor_mobiliario")
CAPITAL_SOURCE = Source("fre", "capital_social")

# All filing sources required to build the market panel.
FILING_SOURCES = (*QUARTERLY_SOURCES, SECURITIES_SOURCE, CAPITAL_SOURCE)


def get_sources(doc_type: str) -> list[Source]:
    """Return the sources to load for a document type (case-insensitive)."""
    doc_type = doc_type.lower()
    if doc_type not in DOCUMENT_TYPES:
        raise ValueError(
            f"unknown document type {doc_type!r}; use {', '.join(DOCUMENT_TYPES)}"
        )
    if doc_type in STATEMENT_TYPES:
        return [Source(doc_type, report) for report in STATEMENTS]
    forms = [
        form
        for form in (SECURITIES_SOURCE, CAPITAL_SOURCE)
        if form.doc_type == doc_type
    ]
    return forms or [Source(doc_type)]


def select_archives(
    files: DataFrame, sources: Sequence[Source], year: int | str | None = None
) -> DataFrame:
    """Keep files or links whose ``file_name`` contains a source's document type and given year."""
    file_name = col("file_name")
    matches_type = reduce(
        or_, map(file_name.contains, sorted({source.doc_type for source in sources}))
    )
    return files.where(
        matches_type if year is None else matches_type & file_name.contains(str(year))
    )


def list_archive_members(archives: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """List the member selected for each archive and each source matching its file name.

    The first matching member in archive order is selected. ``status`` is ``ok``, ``no_member``, or
    ``unreadable`` if the archive can't be opened or the member fails its checksum.
    """
    return _extract_archives(archives, sources, _verify_checksum).drop(
        "header", "block_no", "text"
    )


def read_member_blocks(
    archives: DataFrame, sources: Sequence[Source], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Extend ``list_archive_members`` with each member's ``header`` and numbered ``text`` blocks.

    A block contains complete records and about ``block_size`` characters. A readable member yields
    at least one block; a missing or unreadable one yields a single status row without text. The
    checksum is verified last, so that row may follow blocks that were already emitted: materialize
    the result and apply ``filter_intact_blocks``.
    """
    return _extract_archives(archives, sources, lambda text: _blocks(text, block_size))


def filter_intact_blocks(blocks: DataFrame) -> DataFrame:
    """Keep only the blocks of members that were read completely without errors."""
    corrupt_members = blocks.where(col("status") == "unreadable").select(*MEMBER_KEY)
    return blocks.where(col("status") == "ok").join(
        corrupt_members, list(MEMBER_KEY), "left_anti"
    )


def _extract_archives(
    archives: DataFrame, sources: Sequence[Source], reader: _MemberReader
) -> DataFrame:
    arrow_schema = to_arrow_schema(_BLOCKS_SCHEMA)

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"file_name": file_name, **row}
            for batch in batches
            for file_name, zip_bytes in zip(
                batch["file_name"].to_pylist(), batch["zip_bytes"]
            )
            for row in _iter_archive_rows(
                zip_bytes.as_py(),
                [s for s in sources if s.doc_type in file_name],
                reader,
            )
        )
        return _to_record_batches(rows, arrow_schema)

    selected_archives = select_archives(archives, sources).select(
        "file_name", "zip_bytes"
    )
    return selected_archives.mapInArrow(extract_batches, _BLOCKS_SCHEMA)


def _iter_archive_rows(
    zip_bytes: bytes, sources: Sequence[Source], reader: _MemberReader
) -> Iterator[dict]:
    archive = None
    for source in sources:
        try:
            archive = archive or zipfile.ZipFile(io.BytesIO(zip_bytes))
            yield from (
                source._asdict() | row
                for row in _iter_member_rows(archive, source, reader)
            )
        except _CORRUPT_ARCHIVE_ERRORS:
            yield source._asdict() | {"status": "unreadable", "candidates": 0}


def _iter_member_rows(
    archive: zipfile.ZipFile, source: Source, reader: _MemberReader
) -> Iterator[dict]:
    members = [
        m for m in archive.infolist() if source.accepts(m.filename) and not m.is_dir()
    ]
    if not members:
        yield {"status": "no_member", "candidates": 0}
        return
    metadata = {
        "status": "ok",
        "candidates": len(members),
        "member_name": members[0].filename,
        "member_bytes": members[0].file_size,
    }
    with io.TextIOWrapper(
        archive.open(members[0]), encoding="ISO-8859-1", newline=""
    ) as text:
        yield from (metadata | row for row in reader(text))


def _verify_checksum(text: TextIO) -> list[dict]:
    while text.read(BLOCK_SIZE):
        pass
    return [{}]


def _blocks(text: TextIO, block_size: int) -> Iterator[dict]:
    header, block_no = None, 0
    for block in _split_on_record_boundaries(text, block_size):
        if header is None:
            header_match = _RECORD_PATTERN.search(block)
            if header_match is None:
                continue
            header = header_match.group()
            block = block[header_match.end() :]
        yield {"header": header, "block_no": block_no, "text": block}
        block_no += 1
    if header is None:
        yield {"block_no": 0, "text": ""}


def _split_on_record_boundaries(text: TextIO, block_size: int) -> Iterator[str]:
    buffer = text.read(block_size)
    while True:
        end = (
            _COMPLETE_RECORDS_PATTERN.match(buffer).end()
            if len(buffer) >= block_size
            else 0
        )
        # Read at least as much as remains in the buffer, so that an oversized record is not
        # rescanned once per block.
        next_chunk = text.read(max(block_size, len(buffer) - end))
        if not next_chunk:
            yield buffer
            return
        if end:
            yield buffer[:end]
        buffer = buffer[end:] + next_chunk


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row["file_name"]) + len(row.get("text", ""))
        if size >= BLOCK_SIZE:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
