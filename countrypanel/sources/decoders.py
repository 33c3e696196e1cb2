"""Per-file decoders run on executors: CSV records and xlsx sheets to rows of text.

Spark has no xlsx source, and landed CSV files arrive as binary cells, so these small
helpers decode one file's bytes at a time inside ``mapInArrow`` tasks.  They yield
Arrow batches as they go, so a large sheet never has to be held as rows in memory.
They know nothing about the panel: they only turn bytes into cell text.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

# Git LFS pointer files start with this line instead of data.
LFS_SIGNATURE = "version https://git-lfs.github.com/spec/v1"

# Field values read as missing (pandas' default null tokens), matched exactly.
NULL_TOKENS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])

BATCH_ROWS = 8192

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def first_line(content: bytes) -> str:
    end = content.find(b"\n")
    return (content if end < 0 else content[:end]).decode("utf-8", errors="replace").strip()


def is_lfs_pointer(content: bytes) -> bool:
    return first_line(content) == LFS_SIGNATURE


def csv_records(content: bytes) -> Iterator[list[str]]:
    """CSV records (comma, double quotes with doubled-quote escape, quoted newlines allowed).

    The bytes are decoded as records are asked for, without a leading byte-order mark.
    """
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", errors="replace", newline="")
    return (record for record in csv.reader(text) if record)


def header_fields(content: bytes) -> list[str]:
    """Header names of a CSV file, padding stripped; a pointer file's first line; nothing for an empty file."""
    if not content:
        return []
    if is_lfs_pointer(content):
        return [first_line(content)]
    for record in csv_records(content):
        return [f.strip() for f in record]
    return []


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


class Workbook:
    """Minimal reader of an xlsx archive: sheet list and rows of cell text."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        root = ElementTree.fromstring(self.zip.read("xl/workbook.xml"))
        rels = {}
        if "xl/_rels/workbook.xml.rels" in self.zip.namelist():
            rel_root = ElementTree.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
            for rel in rel_root.iter(f"{_PKG_REL_NS}Relationship"):
                rels[rel.get("Id")] = rel.get("Target")
        self.sheets: list[tuple[str, str]] = []
        for i, sheet in enumerate(root.iter(f"{_NS}sheet"), 1):
            target = rels.get(sheet.get(f"{_REL_NS}id"), f"worksheets/sheet{i}.xml")
            target = target.lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            self.sheets.append((sheet.get("name"), part))
        self._shared: list[str] | None = None

    @property
    def shared_strings(self) -> list[str]:
        if self._shared is None:
            self._shared = []
            if "xl/sharedStrings.xml" in self.zip.namelist():
                with self.zip.open("xl/sharedStrings.xml") as fh:
                    for _, el in ElementTree.iterparse(fh):
                        if el.tag == f"{_NS}si":
                            self._shared.append("".join(t.text or "" for t in el.iter(f"{_NS}t")))
                            el.clear()
        return self._shared

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        """(row number, cell texts) per stored row; gaps are null up to the last non-empty cell."""
        if part not in self.zip.namelist():
            return
        row_no = 0
        with self.zip.open(part) as fh:
            for _, el in ElementTree.iterparse(fh):
                if el.tag != f"{_NS}row":
                    continue
                cells: dict[int, str] = {}
                for pos, c in enumerate(el.iter(f"{_NS}c"), 1):
                    ref = _CELL_REF.match(c.get("r") or "")
                    col = _column_number(ref.group(1)) if ref else pos
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
                    else:
                        v = c.find(f"{_NS}v")
                        value = v.text if v is not None else None
                        if kind == "s" and value is not None:
                            value = self.shared_strings[int(value)]
                    if value is not None and value != "":
                        cells[col] = value
                row_no = int(el.get("r")) if el.get("r") else row_no + 1
                el.clear()
                yield row_no, [cells.get(i) for i in range(1, max(cells, default=0) + 1)]

    def readable_rows(self) -> Iterator[tuple[str, int, list[str | None]]]:
        """(sheet, row number, cell texts) of all sheets; nothing if any sheet is damaged.

        Sheets are read through once beforehand, so no rows of a broken file are held or passed on.
        """
        try:
            for _, part in self.sheets:
                for _ in self.rows(part):
                    pass
        except Exception:  # damaged archive or markup: the conversion reports the file
            return
        for name, part in self.sheets:
            for row_no, cells in self.rows(part):
                yield name, row_no, cells


# ---------------------------------------------------------------- mapInArrow functions

SHEETS_SCHEMA = "path string, sheet_position int, sheet_name string, error string"
ROWS_SCHEMA = "path string, sheet_name string, row_no bigint, cells array<string>"
CSV_SCHEMA = "path string, record_no bigint, column_name string, value string"
HEADER_SCHEMA = "path string, position int, raw_name string"


def _error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def workbook_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, content) rows -> one row per sheet, or one error row for an unreadable workbook."""
    for batch in batches:
        out = {"path": [], "sheet_position": [], "sheet_name": [], "error": []}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                sheets = Workbook(content or b"").sheets
                for i, (name, _) in enumerate(sheets, 1):
                    out["path"].append(path), out["sheet_position"].append(i)
                    out["sheet_name"].append(name), out["error"].append(None)
            except Exception as exc:  # not a readable workbook: reported as a row
                out["path"].append(path), out["sheet_position"].append(None)
                out["sheet_name"].append(None), out["error"].append(_error(exc))
        yield pa.RecordBatch.from_pydict(out, schema=_sheets_arrow)


def workbook_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, content) rows -> one row per stored sheet row with its cell texts."""
    out = {"path": [], "sheet_name": [], "row_no": [], "cells": []}
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                book = Workbook(content or b"")
            except Exception:  # unreadable workbooks are reported by workbook_sheets
                continue
            for name, row_no, cells in book.readable_rows():
                    out["path"].append(path), out["sheet_name"].append(name)
                    out["row_no"].append(row_no), out["cells"].append(cells)
                    if len(out["path"]) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pydict(out, schema=_rows_arrow)
                        out = {"path": [], "sheet_name": [], "row_no": [], "cells": []}
    yield pa.RecordBatch.from_pydict(out, schema=_rows_arrow)


def csv_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, content) rows of CSV files -> one row per data record and column, null tokens as null."""
    out = {"path": [], "record_no": [], "column_name": [], "value": []}
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            if not content or is_lfs_pointer(content):
                continue
            records = csv_records(content)
            header = None
            record_no = 0
            for record in records:
                if header is None:
                    header = [f.strip() for f in record]
                    continue
                record_no += 1
                # fields beyond the header are named by their position
                names = header + [f"column_{i + 1}" for i in range(len(header), len(record))]
                for i, name in enumerate(names):
                    field = record[i] if i < len(record) else None
                    out["path"].append(path), out["record_no"].append(record_no)
                    out["column_name"].append(name)
                    out["value"].append(None if field is None or field in NULL_TOKENS else field)
                if len(out["path"]) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pydict(out, schema=_csv_arrow)
                    out = {"path": [], "record_no": [], "column_name": [], "value": []}
    yield pa.RecordBatch.from_pydict(out, schema=_csv_arrow)


def csv_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, content) rows of CSV files -> one row per header field."""
    for batch in batches:
        out = {"path": [], "position": [], "raw_name": []}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            for i, name in enumerate(header_fields(content or b""), 1):
                out["path"].append(path), out["position"].append(i), out["raw_name"].append(name)
        yield pa.RecordBatch.from_pydict(out, schema=_header_arrow)


_sheets_arrow = pa.schema([("path", pa.string()), ("sheet_position", pa.int32()), ("sheet_name", pa.string()),
                           ("error", pa.string())])
_rows_arrow = pa.schema([("path", pa.string()), ("sheet_name", pa.string()), ("row_no", pa.int64()),
                         ("cells", pa.list_(pa.string()))])
_csv_arrow = pa.schema([("path", pa.string()), ("record_no", pa.int64()), ("column_name", pa.string()),
                        ("value", pa.string())])
_header_arrow = pa.schema([("path", pa.string()), ("position", pa.int32()), ("raw_name", pa.string())])


CSV_ROWS_SCHEMA = "path string, sheet_name string, row_no bigint, cells array<string>"
CSV_STATUS_SCHEMA = "path string, error string"


def csv_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, content) rows of CSV files -> one row per record as stored (row 1 is the header)."""
    out = {"path": [], "sheet_name": [], "row_no": [], "cells": []}
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            if not content or is_lfs_pointer(content):
                continue
            try:
                content.decode("utf-8")
            except UnicodeDecodeError:
                continue
            for row_no, record in enumerate(csv_records(content), 1):
                out["path"].append(path), out["sheet_name"].append(None)
                out["row_no"].append(row_no), out["cells"].append(record)
                if len(out["path"]) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pydict(out, schema=_rows_arrow)
                    out = {"path": [], "sheet_name": [], "row_no": [], "cells": []}
    yield pa.RecordBatch.from_pydict(out, schema=_rows_arrow)


def csv_status(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, content) rows of CSV files -> why a file cannot be read as a table (null when it can)."""
    for batch in batches:
        out = {"path": [], "error": []}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            error = None
            if not content:
                error = "no columns to parse from file"
            elif is_lfs_pointer(content):
                error = "Git LFS pointer instead of data"
            else:
                try:
                    content.decode("utf-8")
                    header = next(csv_records(content), None)
                    if not header:
                        error = "no columns to parse from file"
                except (UnicodeDecodeError, csv.Error) as exc:
                    error = _error(exc)
            out["path"].append(path), out["error"].append(error)
        yield pa.RecordBatch.from_pydict(out, schema=_status_arrow)


_status_arrow = pa.schema([("path", pa.string()), ("error", pa.string())])
