"""Scalar parsers on hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt

from countrypanel.functions import names, parsing


def _one(spark, values, expr_of):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr_of("v")).collect()]


def test_month_number_spellings(spark):
    values = ["March", " MARCH ", "Mar", "3", "3.0", " 3 ", "2021-03-01", "Sept", "13", "junk", "", None,
              "12", "0", "-3", "Dec ", "3/7/2021", "3.5", "ma", "\tmay"]
    expected = [3, 3, 3, 3, 3, 3, 3, 9, None, 6, None, None, 12, None, None, 12, 3, None, None, 5]
    assert _one(spark, values, parsing.month_number) == expected


def test_month_name_and_start(spark):
    df = spark.createDataFrame([(2021, "3"), (2021, "13"), (None, "1"), (2020, "2.0")], "y int, m string")
    rows = df.withColumn("n", parsing.month_number("m")).select(
        parsing.month_name("n"), parsing.month_start("y", "m")).collect()
    assert [r[0] for r in rows] == ["March", None, "January", "February"]
    assert [r[1] for r in rows] == [dt.date(2021, 3, 1), None, None, dt.date(2020, 2, 1)]


def test_parse_instant_forms(spark):
    values = ["2021-03-31T23:30:00-05:00", "Tue, 19 Nov 2024 17:43:00 GMT", "2021-02-30", "10:00", "3/7/2021",
              "2021/3/7", "2017-02-09T11:40:00", "2024-01-06T03:49:00+05:30", "not reported", " 2021-01-05 ",
              None, "pending"]
    got = _one(spark, values, parsing.parse_instant)
    assert got == [dt.datetime(2021, 4, 1, 4, 30), dt.datetime(2024, 11, 19, 17, 43), None, None,
                   dt.datetime(2021, 3, 7), dt.datetime(2021, 3, 7), dt.datetime(2017, 2, 9, 11, 40),
                   dt.datetime(2024, 1, 5, 22, 19), None, dt.datetime(2021, 1, 5), None, None]


def test_numbers_and_blanks(spark):
    values = ["12", "-3", "12.0", "1e3", "12,000", "NA", "unknown", "", None, " 7 ", "\t", "\xa0", " x"]
    assert _one(spark, values, parsing.to_number) == [12.0, -3.0, 12.0, 1000.0, None, None, None, None, None,
                                                       7.0, None, None, None]
    assert _one(spark, values, parsing.is_blank) == [False] * 7 + [True, True, False, True, True, False]
    assert _one(spark, ["2019", "2019.0", "2015-2017", None, "2019.5"], parsing.to_int) == [2019, 2019, None, None, None]


def test_snake_names(spark):
    assert names.snake_name(" Country Name ") == "country_name"
    assert names.snake_name("HZ.NAT") == "hz_nat" == names.snake_name("hz nat")
    assert names.snake_name("a__b") == "a_b"
    assert names.feature_label_name(None) == "missing"
    assert names.feature_label_name("...") == "missing"
    got = _one(spark, ["HZ.NAT", "hz nat", None, "", "CamelCase"], names.feature_label)
    assert got == ["hz_nat", "hz_nat", "missing", "missing", "camelcase"]


def test_instant_forms_per_source(spark):
    from countrypanel.plans.silver import ALERT_START_FORMS, COVID_DATE_FORMS

    values = ["2021-03-07", "Tue, 19 Nov 2024 17:43:00 GMT", "2017-02-09T11:40:00", "3/7/2021"]
    covid = _one(spark, values, lambda c: parsing.parse_instant(c, COVID_DATE_FORMS))
    alerts = _one(spark, values, lambda c: parsing.parse_instant(c, ALERT_START_FORMS))
    assert covid == [dt.datetime(2021, 3, 7), None, dt.datetime(2017, 2, 9, 11, 40), dt.datetime(2021, 3, 7)]
    assert alerts == [None, dt.datetime(2024, 11, 19, 17, 43), dt.datetime(2017, 2, 9, 11, 40), None]
