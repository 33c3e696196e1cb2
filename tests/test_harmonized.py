"""Sources under one country code, and first against current conflict totals, over small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from countrypanel.plans import harmonized

CIVILIAN, PROTEST = "civilian_targeting_events.xlsx", "demonstration_events.xlsx"


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("harmonized"))

    def write(name, rows):
        schema = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").schema
        full = [tuple(r.get(f.name) for f in schema) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")

    def event(place, retrieved, events, fatalities=None, country=None, iso3=None, workbook=CIVILIAN, month="January"):
        return {"workbook": workbook, "sheet": "Data", "admin2_pcode": place, "year": 2024, "month": month, "country": country,
                "iso3": iso3, "events": events, "fatalities": fatalities, "retrieved_at": dt.datetime(2024, *retrieved)}

    write("country_lookup", [{"code": c, "country_name": n, "iso3": i} for c, n, i in [
        ("AAA", "Ländia", "AAA"), ("aa", "Ländia", "AAA"), ("aa", None, "ZZZ"), ("aa", None, "AAA"), ("BBB", "Bland", "bbb "), (" ", "", "CCC")]])
    write("conflict_monthly", [
        event("p1", (2, 10), 5, 1, iso3="aaa "), event("p1", (3, 1), 9, 2, iso3="AAA"),
        event("p2", (4, 1), 7, None, country="LÄNDIA"), event("p3", (2, 1), None, None, iso3="BBB", workbook=PROTEST),
        event("p4", (2, 1), 3, 3, country="Nowhere", iso3=" "), event("p5", (2, 1), 3, 3, iso3="AAA", month="never")])
    write("covid_daily", [{"date_reported": "2024-01-05", "country_code": "AA", "new_cases": "3"},
                          {"date_reported": "2024-01-06", "country_code": "AA", "new_cases": "x"}])
    write("hazard_alerts", [{"id": i, "iso3": c, "country": n, "from_date": "Fri, 05 Jan 2024 00:00:00 GMT"}
                            for i, c, n in [("e1", "AAA", None), ("e1", None, "Ländia"), ("e2", "AAA", None), (None, "BBB", None)]])
    return folder


def test_panel(spark, tables, tmp_path):
    rows = {r.iso3: tuple(r)[3:] for r in harmonized.harmonized_panel(spark, tables).collect()}
    assert rows == {"AAA": (16, 2, None, None, None, 3.0, 0.0, 2), "BBB": (None, None, 0, None, None, None, None, 0)}
    harmonized.write_harmonized_panel(spark, tables, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/panel").count() == 2
    assert [r.written_country for r in spark.read.parquet(f"{tmp_path}/out/unresolved").collect()] == ["Nowhere"]


def test_vintages(spark, tables):
    rows = {(r.workbook, r.iso3): tuple(r)[4:] for r in harmonized.conflict_vintages(spark, tables).collect()}
    assert rows == {(CIVILIAN, "AAA"): (1, 2, 5, 16, 1, 2), (PROTEST, "BBB"): (1, 1, None, None, None, None)}
