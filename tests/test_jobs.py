"""Write jobs: cleaning report, resumable refresh, publishing and export; the two models."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from countrypanel.plans import analysis, models


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_clusters_cover_every_country(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    clusters = models.country_risk_clusters(spark, data, k=4)
    profiles, _ = models.risk_profiles(spark, data)
    assert clusters.count() == profiles.count() == clusters.select("iso3").distinct().count()
    assert {r.cluster for r in clusters.collect()} <= {0, 1, 2, 3}


def test_escalation_classifier_beats_chance_on_held_out_months(spark, data_root):
    scored = models.escalation_classifier(spark, os.path.join(data_root, "sf0.01"))
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert models.holdout_auc(scored) > 0.6


def test_conflict_silver_written_per_workbook(spark, small):
    from countrypanel.plans import silver

    raw_dir, silver_dir = silver.write_conflict_silver(spark, small, tempfile.mkdtemp(prefix="silver-"))
    raw = spark.read.parquet(os.path.join(small, "conflict_monthly.parquet"))
    assert spark.read.parquet(raw_dir).count() == raw.count()
    written = spark.read.parquet(silver_dir)
    assert written.count() == raw.count()
    assert sorted(r[0] for r in written.select("source_dataset").distinct().collect()) == [
        "civilian_targeting_events", "demonstration_events", "political_violence_events"]


def test_health_side_output(spark, small):
    pivot, dropped = analysis.write_disaggregated_health(spark, small, tempfile.mkdtemp(prefix="health-"))
    assert spark.read.parquet(pivot).count() > 0
    rows = spark.read.parquet(os.path.join(small, "health_stats.parquet")).toPandas()
    rows = rows[rows["locationcode"].fillna("").str.strip() != ""]
    counted = {r.indicatorcode: r for r in spark.read.parquet(dropped).collect()}
    assert {k: r.accepted_rows for k, r in counted.items()} == rows.groupby("indicatorcode").size().to_dict()
    assert {k: r.missing_value for k, r in counted.items()} == rows["numericvalue"].isna().groupby(rows["indicatorcode"]).sum().to_dict()
    assert all(max(r.missing_year, r.missing_value) <= r.dropped_rows <= r.missing_year + r.missing_value for r in counted.values())


def plan_of(spark, df):
    df.createOrReplaceTempView("planned")
    return spark.sql("EXPLAIN SELECT * FROM planned").first()[0]


def test_partitioned_tables_are_written_without_sorting(spark, small):
    from countrypanel.plans import silver

    silver.silver(spark, small, "covid_daily").select("country", "source_dataset").createOrReplaceTempView("planned")
    folder = tempfile.mkdtemp(prefix="planned-")
    spark.sql(f"CREATE TABLE planned_table (country string, source_dataset string) USING parquet PARTITIONED BY (source_dataset) LOCATION '{folder}'")
    try:
        assert "Sort" not in spark.sql("EXPLAIN INSERT INTO planned_table SELECT * FROM planned").first()[0]
    finally:
        spark.sql("DROP TABLE planned_table")


def test_workbook_and_sheet_names_follow_one_rule(spark):
    from countrypanel.functions.names import snake_name
    from countrypanel.operators.standardize import hrp_status

    sheets = ["Non_HRP", "HRP_1", " hrp - 2", "non hrp", "HRP", "HRP_", "HRP1", "xHRP_1", "Non_HRP_2", "nonhrp", "_Non__HRP_", "ÄHRP ü3", "", None]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in sheets], "s string").select(hrp_status("s")).collect()]
    names = [None if s is None else snake_name(s) for s in sheets]
    assert got == [None if n is None else "non_hrp" if n == "non_hrp" else "hrp" if n.startswith("hrp_") else None for n in names]
