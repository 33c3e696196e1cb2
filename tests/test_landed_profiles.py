"""Profiles of landed CSV files, and tables that break while they are read. All contents are made up for the tests."""

from __future__ import annotations

import shutil

from countrypanel.plans import inventory, landed_profiles, silver
from countrypanel.sources import decoders, tables


def write_files(spark, folder, contents):
    rows = [(path, path.split("/")[-1], len(c), bytearray(c)) for path, c in contents.items()]
    spark.createDataFrame(rows, "path string, file_name string, length long, content binary").write.parquet(f"{folder}/landed_files.parquet")


def test_profiles_of_whole_and_broken_files(spark, tmp_path):
    body = b"AAA,2020,May\n" * 4 + b"AAA,2020.0,May\n\nNA,x,\nnull,x,NA\nBBB,1999,June,more\n\"C\nC\",2030\n"
    write_files(spark, tmp_path, {
        "a/good.csv": b"\xef\xbb\xbf ISO3 ,Year, month \n" + body,
        "b/half.csv": b"iso3,year,month\n" + body + b'"open,2020,5\n' + b"more\n" * 9,
        "c/latin.csv": b"iso3,year,month\n" + body * 6000 + b"\xff\xfe,2020,5\n",
        "d/empty.csv": b"", "e/pointer.csv": decoders.LFS_SIGNATURE.encode() + b"\noid x\n", "f/Risk-Codebook.csv": b"a,b\n1,2\n",
        "g/header.csv": b"country,year,month", "h/undated.csv": b"location\nx\n", "i/dated.csv": b"country_name,event_date\nx,y\n", "j/other.txt": b"x",
        # long enough for several parts
        "k/long.csv": b"iso3,year,month\n" + body * 6000})
    found = {r.path[0]: tuple(r)[1:] for r in landed_profiles.landed_inventory(spark, str(tmp_path)).collect()}
    none, grain = (None,) * 8, "country_month_year_grain"
    assert found["a"] == ("feature_candidate", "ok", 9, 3, "ISO3", "Year", "month", 1999, 2030, 4, [grain])
    assert found["k"] == ("feature_candidate", "ok", 54000, 3, "iso3", "year", "month", 1999, 2030, 53995, [grain])
    assert found["b"] == ("feature_candidate", "error", *none, ["csv_read"]) == found["c"] == found["d"]
    assert found["e"] == ("feature_candidate", "lfs_pointer", *none, ["git_lfs"])
    assert found["f"] == ("metadata", "ok", 1, 2, None, None, None, None, None, None, [])
    assert found["g"] == ("feature_candidate", "ok", 0, 3, "country", "year", "month", None, None, 0, [])
    assert found["h"] == ("feature_candidate", "ok", 1, 1, "location", None, None, None, None, None, [grain, "time_key"])
    assert found["i"] == ("feature_candidate", "ok", 1, 2, "country_name", None, None, None, None, None, [grain])
    assert "j" not in found and len(found) == 10


def test_inventory_goes_on_past_a_table_that_breaks_while_read(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in {x.table for x in silver.SILVER_SOURCES} - {tables.ALERTS}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    # the footer can be read, the pages in front of it are overwritten
    broken = tmp_path / f"{tables.ALERTS}.parquet"
    shutil.copyfile(f"{source}/{tables.ALERTS}.parquet", broken)
    broken.chmod(0o600)
    with broken.open("r+b") as file:
        file.seek(4)
        file.write(b"\xff" * (broken.stat().st_size // 2))
    files = {r.file_name: r for r in inventory.silver_inventory_files(spark, str(tmp_path)).collect()}
    whole = {r.file_name: r for r in inventory.silver_inventory_files(spark, source).collect()}
    lost = silver.silver_name(tables.ALERTS)
    assert files.keys() == whole.keys() and (files[lost].read_status, files[lost].row_count) == ("error", None)
    assert all(files[name] == row for name, row in whole.items() if name != lost)
