"""Inputs that change, are damaged, or are stored as many files. All content here is made up for the tests."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from countrypanel.plans import inventory, silver
from countrypanel.sources import decoders, tables


def workbook(rows: str) -> bytes:
    out = io.BytesIO()
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="A" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}')
    return out.getvalue()


ROWS = "<row><c><v>1</v></c></row><row><c><v>2</v></c><c><v>77</v></c></row>"


def test_changed_table_is_read_anew(spark, tmp_path, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.001/conflict_monthly.parquet")
    path = f"{tmp_path}/conflict_monthly.parquet"
    for n in (100, 40):
        source.limit(n).write.mode("overwrite").parquet(path)
        assert silver.conflict_silver_of(spark, str(tmp_path)).count() == n


def test_no_sheet_is_dropped(spark, data_root):
    rows = tables.read_table(spark, f"{data_root}/sf0.001", "conflict_monthly").limit(5).withColumn("sheet", F.lit("Terms of Use"))
    assert silver.conflict_silver(rows).count() == 5


def test_inventory_goes_on_past_unreadable_tables(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in (tables.CONFLICT, tables.ALERTS, tables.FORECASTS, tables.RISK_INDICATORS, tables.RISK_TREND, tables.CODEBOOK, tables.REGISTRY):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    (tmp_path / f"{tables.COVID}.parquet").write_text(decoders.LFS_SIGNATURE + "\noid sha256:0\nsize 1\n")
    # the health table is absent, and the alerts are cut off
    (tmp_path / f"{tables.ALERTS}.parquet").unlink()
    (tmp_path / f"{tables.ALERTS}.parquet").write_bytes(b"PAR1 cut off")
    files = {r.file_name: r for r in inventory.silver_inventory_files(spark, str(tmp_path)).collect()}
    status = {d: files[silver.silver_name(d)].read_status for d in silver.silver_datasets()}
    bad = {tables.COVID: "lfs_pointer", tables.HEALTH: "error", tables.ALERTS: "error"}
    assert status == {d: bad.get(d, "ok") for d in silver.silver_datasets()}
    whole = {r.file_name: r for r in inventory.silver_inventory_files(spark, source).collect()}
    assert all(files[silver.silver_name(d)] == whole[silver.silver_name(d)] for d, v in status.items() if v == "ok")
    found = {(r.file_name, r.check) for r in inventory.silver_inventory_findings(spark, str(tmp_path)).where("severity = 'error'").collect()}
    named = {(silver.silver_name(d), "git_lfs" if v == "lfs_pointer" else "csv_read") for d, v in bad.items()}
    assert {f for f in found if f[0] in {n for n, _ in named}} == named


def test_inventory_gate_fails_without_inputs(spark, tmp_path):
    checks = {r.check: r.passed for r in inventory.inventory_gate(spark, str(tmp_path)).collect()}
    assert checks == {"inputs_present": False, "one_row_per_dataset": True, "reports_written": True}
