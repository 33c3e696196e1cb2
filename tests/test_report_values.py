"""Values of reports and features, worked out with pandas from the tables they describe."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from countrypanel.plans import analysis, eda, features, inventory, silver

KEY = ["iso3", "country", "year", "month"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def snake(text):
    return re.sub("[^0-9a-z]+", "_", text.lower()).strip("_")


def plain(value):
    return None if value is None or value is pd.NA or (isinstance(value, float) and math.isnan(value)) else value


def test_rankings_follow_their_reports(spark, folder):
    missing = eda.missingness_report(spark, folder).collect()
    order = sorted(missing, key=lambda r: (r.missing_rate is None, -(r.missing_rate or 0), -r.missing_rows, r.table_name, r.column_name))
    top = eda.top_missing_columns(spark, folder).collect()
    assert [tuple(r) for r in top] == [(i, *r) for i, r in enumerate([(r.table_name, r.column_name, r.missing_rows, r.missing_rate)
                                                                     for r in order[:25]], 1)]
    pairs = features.numeric_correlations(spark, folder).collect()
    strong = features.top_correlations(spark, folder).collect()
    assert [r["rank"] for r in strong] == list(range(1, min(25, len(pairs)) + 1))
    sizes = sorted((abs(r.correlation) for r in pairs if r.correlation is not None), reverse=True)[:25]
    assert [abs(r.correlation) for r in strong if r.correlation is not None] == pytest.approx(sizes)
    known = {(r.column_a, r.column_b): (r.n_rows, r.correlation) for r in pairs}
    for r in strong:
        n, value = known[r.column_a, r.column_b]
        assert r.n_rows == n and r.correlation == (value if value is None else pytest.approx(value))


def test_disaggregated_health_values(spark, folder):
    values = defaultdict(list)
    for r in silver.silver(spark, folder, "health_stats").collect():
        year = str(r.year).strip() if r.year is not None else ""
        if not (r.iso3 or "").strip() or not re.fullmatch("[0-9]+", year) or r.numericvalue is None or math.isnan(r.numericvalue):
            continue
        label = "_".join(["whs", *(snake(x or "") or "missing" for x in (r.indicatorcode, r.disaggregation))])
        values[r.iso3, r.country, int(year), label].append(r.numericvalue)
    found = {}
    for r in analysis.disaggregated_health_pivot(spark, folder).collect():
        assert r.annual_carried_monthly and 1 <= r.month <= 12
        for label, value in r.whs_values.items():
            found[r.iso3, r.country, r.year, label, r.month] = value
    assert found == {(*k, month): pytest.approx(np.mean(v)) for k, v in values.items() for month in range(1, 13)}


def test_inventory_of_silver_datasets(spark, folder):
    files = {r.file_name: r for r in inventory.silver_inventory_files(spark, folder).collect()}
    assert set(files) == {silver.silver_name(d) for d in silver.silver_datasets()}
    for dataset in silver.silver_datasets():
        row, frame = files[silver.silver_name(dataset)], silver.silver(spark, folder, dataset)
        rows = frame.toPandas()
        assert (row.read_status, row.row_count, row.column_count) == ("ok", *rows.shape)
        if row.year_column:
            years = pd.to_numeric(rows[row.year_column], errors="coerce").dropna()
            assert (row.minimum_year, row.maximum_year) == ((int(years.min()), int(years.max())) if len(years) else (None, None))
        keys = [row.country_column, row.year_column, row.month_column]
        repeated = int(rows.duplicated(keys).sum()) if all(keys) else None
        assert (row.duplicate_key_rows, row.key_unique) == (repeated, None if repeated is None else repeated == 0)
    counts = Counter(r.severity for r in inventory.silver_inventory_findings(spark, folder).collect())
    assert tuple(inventory.finding_counts(spark, folder).first()) == (counts["error"], counts["warning"])
