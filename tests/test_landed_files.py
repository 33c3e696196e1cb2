"""Landed-file jobs on files the test builds: CSV quirks, a small workbook, pointers and broken files."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import tracemalloc
import zipfile

import pytest

from countrypanel.sources import decoders, landed

POINTER = b"version https://git-lfs.github.com/spec/v1\noid sha256:abc\nsize 613450406\n"
# Made-up CSV: byte-order mark, padded headers, doubled quotes, a quoted newline and null tokens.
AWKWARD_CSV = ('﻿ ISO3 ,Country Name ,Year,Note\nAAA,Aland,2020,"said ""ok"", then\nleft"\n'
               'NA,#N/A,2021,null\n').encode("utf-8")


def _workbook() -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="TOU" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="HRP_1" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="3" r:id="rId3"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
                   '<Relationship Id="rId3" Target="worksheets/sheet3.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Country</t></si><si><t>Year</t></si>'
                   '<si><r><t>Ith</t></r><r><t>ãna</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   '<is><t>Terms of use</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>2021</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet3.xml", f'<worksheet {ns}><sheetData></sheetData></worksheet>')
    return buf.getvalue()


@pytest.fixture(scope="module")
def files(spark):
    when = dt.datetime(2024, 1, 1)
    rows = [
        ("in/a/awkward.csv", "awkward.csv", AWKWARD_CSV),
        ("in/b/empty.csv", "empty.csv", b""),
        ("in/c/pointer.csv", "pointer.csv", POINTER),
        ("in/d/book.xlsx", "book.xlsx", _workbook()),
        ("in/e/broken.xlsx", "broken.xlsx", b"<html>Service unavailable</html>"),
        ("in/f/_hidden.csv", "_hidden.csv", b"x\n1\n"),
        ("in/g/partial.csv.tmp", "partial.csv.tmp", b"x\n"),
    ]
    data = [(p, n, None, len(c), when, bytearray(c)) for p, n, c in rows]
    return spark.createDataFrame(data, "path string, file_name string, source_id string, length bigint, "
                                       "modification_time timestamp, content binary")


def test_discovery_order(files):
    got = [(r.path, r.kind, r.position) for r in landed.discover(files).orderBy("position").collect()]
    assert got == [("in/d/book.xlsx", "xlsx", 1), ("in/e/broken.xlsx", "xlsx", 2), ("in/a/awkward.csv", "csv", 3),
                   ("in/b/empty.csv", "csv", 4), ("in/c/pointer.csv", "csv", 5), ("in/f/_hidden.csv", "csv", 6)]


def test_checksums_include_empty_and_hidden(files):
    got = {r.path: (r.byte_count, r.content_sha256) for r in landed.checksums(files).collect()}
    assert got["in/b/empty.csv"] == (0, hashlib.sha256(b"").hexdigest())
    assert got["in/a/awkward.csv"] == (len(AWKWARD_CSV), hashlib.sha256(AWKWARD_CSV).hexdigest())
    assert "in/f/_hidden.csv" in got and "in/g/partial.csv.tmp" not in got


def test_pointer_detection(files):
    got = {r.path: (r.is_pointer, r.pointer_size) for r in landed.pointer_flags(files).collect()}
    assert got["in/c/pointer.csv"] == (True, 613450406)
    assert got["in/b/empty.csv"] == (False, None)
    assert got["in/d/book.xlsx"] == (False, None)


def test_header_scan(files):
    got = sorted((r.path, r.position, r.raw_name) for r in landed.header_rows(files).collect())
    assert [x for x in got if x[0] == "in/a/awkward.csv"] == [
        ("in/a/awkward.csv", 1, "ISO3"), ("in/a/awkward.csv", 2, "Country Name"),
        ("in/a/awkward.csv", 3, "Year"), ("in/a/awkward.csv", 4, "Note")]
    assert [x for x in got if x[0] == "in/c/pointer.csv"] == [("in/c/pointer.csv", 1, "version https://git-lfs.github.com/spec/v1")]
    assert not [x for x in got if x[0] == "in/b/empty.csv"]


def test_key_columns(files):
    row = landed.key_columns(landed.header_rows(files)).filter("path = 'in/a/awkward.csv'").first()
    assert (row.country_column, row.year_column, row.month_column, row.date_column) == ("ISO3", "Year", None, None)


def test_csv_cells(files):
    cells = {(r.record_no, r.column_name): r.value for r in
             landed.csv_cells(files).filter("path = 'in/a/awkward.csv'").collect()}
    assert cells[(1, "Note")] == 'said "ok", then\nleft'
    assert cells[(2, "ISO3")] is None and cells[(2, "Country Name")] is None and cells[(2, "Note")] is None
    assert cells[(2, "Year")] == "2021"


def test_workbook_sheets_and_rows(files):
    sheets = sorted((r.path, r.sheet_position, r.sheet_name, r.error is None) for r in landed.sheet_rows(files).collect())
    assert sheets[:3] == [("in/d/book.xlsx", 1, "TOU", True), ("in/d/book.xlsx", 2, "HRP_1", True),
                          ("in/d/book.xlsx", 3, "Notes", True)]
    assert sheets[3][0] == "in/e/broken.xlsx" and sheets[3][1] is None and not sheets[3][3]
    rows = sorted((r.sheet_name, r.row_no, tuple(r.cells)) for r in landed.decoded_rows(files).collect())
    assert rows == [("HRP_1", 1, ("Country", "Year")), ("HRP_1", 2, ("Ithãna", None, "2021")),
                    ("TOU", 1, ("Terms of use",))]


def test_json_array_document(spark, files, tmp_path):
    import json

    out = str(tmp_path / "sums")
    landed.write_json_array(landed.checksums(files), "path", out)
    doc = json.loads("".join(r.value for r in spark.read.text(out).collect()))
    assert [d["path"] for d in doc] == sorted(r.path for r in landed.checksums(files).collect())
    empty = str(tmp_path / "empty")
    landed.write_json_array(landed.checksums(files).limit(0), "path", empty)
    assert json.loads("".join(r.value for r in spark.read.text(empty).collect())) == []


def test_header_of_a_large_file_needs_little_memory():
    content = b"\xef\xbb\xbfa, b\n" + b"1,2\n" * 5_000_000
    tracemalloc.start()
    assert decoders.header_fields(content) == ["a", "b"]
    assert tracemalloc.get_traced_memory()[1] < 1_000_000
    tracemalloc.stop()


def test_rows_are_numbered_over_all_parts(spark):
    names = [f"{i:04d}" for i in range(1000)]
    rows = spark.createDataFrame([(n,) for n in names[::-1]], "name string").repartition(7)
    found = landed.numbered(rows.orderBy("name"), "place").collect()
    assert {r["name"]: r["place"] for r in found} == {n: i for i, n in enumerate(names, 1)}
