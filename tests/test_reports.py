"""Coverage and value reports against pandas counts over the clean tables."""

from __future__ import annotations

import pandas as pd
import pytest

from countrypanel.plans import eda, presets
from countrypanel.plans.silver import CONFLICT_WORKBOOKS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def test_summary_and_missing_cells(spark, folder):
    summary = {r.source: r for r in eda.eda_summary(spark, folder).collect()}
    missing = {(r.table_name, r.column_name): r for r in eda.missingness_report(spark, folder).collect()}
    assert len(summary) == len(presets.PRESETS)
    for preset in presets.PRESETS:
        rows = presets.cleaned(spark, folder, preset.prefix).toPandas()
        row = summary[preset.prefix]
        months = rows[rows["year"].notna() & rows["month"].between(1, 12)]
        index = (months["year"] * 12 + months["month"] - 1).astype(int)
        assert (row.rows, row.columns, row.countries) == (*rows.shape, rows["iso3"].nunique())
        assert [(d.year * 12 + d.month - 1, d.day) for d in (row.first_month, row.last_month)] == [(index.min(), 1), (index.max(), 1)]
        assert row.null_cell_share == pytest.approx(rows.isna().to_numpy().mean())
        for column in rows.columns:
            found = missing.pop((preset.stem, column))
            assert found.missing_rows == rows[column].isna().sum()
            assert found.missing_rate == pytest.approx(rows[column].isna().mean())
    assert not missing


def test_negative_counts_are_found(spark, folder, tmp_path):
    # made-up corruption: every event count of one workbook turned negative
    for name in ("hazard_alerts", "risk_indicators", "health_stats", "risk_trend"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    events = pd.read_parquet(f"{folder}/conflict_monthly.parquet")
    mine = events["workbook"] == CONFLICT_WORKBOOKS[1]
    events.loc[mine, "events"] = -events.loc[mine, "events"].abs() - 1
    events.to_parquet(tmp_path / "conflict_monthly.parquet", coerce_timestamps="us")
    checks = {(r.source, r.rule): r for r in eda.value_checks(spark, str(tmp_path)).collect()}
    bad = checks[presets.DEMONSTRATION, "input_events_nonnegative"]
    assert bad.violations == events.loc[mine, "events"].notna().sum() > 0 and not bad.passed
    sums = presets.cleaned(spark, str(tmp_path), presets.DEMONSTRATION).toPandas()
    assert checks[presets.DEMONSTRATION, "events_nonnegative"].violations == (sums["events"] < 0).sum() > 0
    assert checks[presets.CIVILIAN_TARGETING, "fatalities_nonnegative"].passed
