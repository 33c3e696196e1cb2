"""Properties of the cleaning and assembly plans that must hold on any input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from countrypanel.operators.keys import check_key
from countrypanel.plans import presets, silver

from compare import bag

FEATURE_TABLE_COLUMNS = (
    "iso3 string, country string, year int, month int, civilian_targeting_events bigint, "
    "civilian_targeting_fatalities bigint, demonstration_events_events bigint, gdacs_event_count bigint, "
    "gdacs_max_severity_value double, gdacs_mean_severity_value double, inform_risk_inform_scores map<string,double>, "
    "inform_risk_annual_carried_monthly boolean, political_violence_events bigint, political_violence_fatalities bigint, "
    "views_conflict_forecasts_views_main_mean double, views_conflict_forecasts_views_main_dich double, "
    "views_conflict_forecasts_views_main_mean_ln double, who_covid_covid_new_cases double, "
    "who_covid_covid_new_deaths double, who_covid_covid_cumulative_cases bigint, "
    "who_covid_covid_cumulative_deaths bigint, whs2026_whs_values map<string,double>, "
    "whs2026_annual_carried_monthly boolean, worldriskindex_wri_w_index double, worldriskindex_wri_exposure double, "
    "worldriskindex_wri_vulnerability double, worldriskindex_wri_susceptibility double, "
    "worldriskindex_wri_lack_of_coping double, worldriskindex_wri_lack_of_adaptation double, "
    "worldriskindex_wri_rank_w bigint, worldriskindex_wri_imputed_share double, "
    "worldriskindex_annual_carried_monthly boolean")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    return bag(df.columns, [tuple(r) for r in df.collect()], df.columns)


def test_accepted_plus_rejected_is_input(spark, odd):
    for preset in presets.PRESETS:
        rows = preset.silver(spark, odd)
        _, rejected = preset.run(spark, odd)
        accepted = rows.filter(~F.col("iso3").isNull() & F.col("iso3").rlike(r"(?U)\S"))
        assert accepted.count() + rejected.count() == rows.count(), preset.prefix


def test_standardizing_drops_no_row(spark, odd):
    for s in silver.SILVER_SOURCES:
        raw = spark.read.parquet(os.path.join(odd, f"{s.table}.parquet"))
        if s.workbook:
            raw = raw.filter(F.col("workbook") == s.workbook)
        assert s.frame(spark, odd).count() == raw.count(), s.dataset


def test_rollups_conserve_sums(spark, odd):
    rows = silver.conflict_silver_of(spark, odd, silver.POLITICAL_VIOLENCE_WORKBOOK)
    accepted = rows.filter(~F.col("iso3").isNull() & F.col("iso3").rlike(r"(?U)\S"))
    clean = presets.political_violence_monthly(spark, odd)
    want = accepted.agg(F.coalesce(F.sum("events"), F.lit(0)), F.coalesce(F.sum("fatalities"), F.lit(0))).first()
    got = clean.agg(F.sum("events"), F.sum("fatalities")).first()
    assert tuple(want) == tuple(got)


def test_annual_sources_give_twelve_months_per_row(spark, odd):
    rows = silver.silver(spark, odd, "risk_trend")
    accepted = rows.filter(~F.col("iso3").isNull() & F.col("iso3").rlike(r"(?U)\S"))
    clean = presets.risk_trend_panel(spark, odd)
    assert clean.count() == 12 * accepted.count()
    assert clean.select("month").distinct().count() == 12


def test_clean_outputs_have_unique_keys_where_promised(spark, odd):
    for preset in presets.PRESETS:
        if preset.unique_keys:
            assert check_key(preset.run(spark, odd)[0]).key_unique, preset.prefix


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = _rows(presets.covid_monthly(spark, odd))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        from countrypanel.plans.presets import clean_covid

        after = _rows(clean_covid(silver.silver(spark, odd, "covid_daily").repartition(5))[0])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_correlations_of_missing_and_constant_columns(spark):
    nan = float("nan")
    rows = [(1.0, 2.0, 1e9 + 1, 5.0, None), (2.0, 4.0, 1e9 + 2, 5.0, None), (3.0, None, 1e9 + 3, 5.0, 1.0), (None, 1.0, nan, 6.0, None), (4.0, 7.0, 1e9 + 4, 5.0, None)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(3)
    from countrypanel.plans import features

    got = {(r.column_a, r.column_b): (r.n_rows, r.correlation) for r in features.pairwise_correlations(frame, ["e", "d", "c", "b", "a"]).collect()}
    assert got[("a", "b")] == (3, pytest.approx(23 / 3 / (14 / 3 * 38 / 3) ** 0.5)) and got[("a", "c")] == (4, pytest.approx(1.0))
    # d differs, but not where a is present
    assert got[("a", "d")] == (4, None) and got[("a", "e")] == (1, None) and len(got) == 10
    assert {r.n_rows for r in features.pairwise_correlations(frame.limit(0), ["a", "b"]).collect()} == {0}
