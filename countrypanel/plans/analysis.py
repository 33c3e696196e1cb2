"""Conflict, alert and cross-source analysis over the Silver and clean tables.

Each query is one lazy plan.  Rollups aggregate partially on the map side before they
shuffle; rankings use windows partitioned by a month or a code, whose size is bounded
by the number of countries rather than by the number of raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import feature_label, snake
from ..functions.parsing import is_blank, to_int
from ..operators.keys import KEY, duplicate_rows_expr, split_rejects
from ..operators.reshape import nan_to_null, sum_or_zero
from ..sources import tables as t
from . import presets as p
from . import silver as s


def _accepted(df: DataFrame) -> DataFrame:
    return split_rejects(df)[0]


# ---------------------------------------------------------------- conflict

def conflict_hotspots_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every month, the ``k`` country codes with the most political violence fatalities.

    Ties are broken by code; the ranking window is partitioned by month, so each task
    ranks at most one row per country code.
    """
    pv = p.cleaned(spark, data_dir, p.POLITICAL_VIOLENCE)
    per_code = (pv.filter(F.col("iso3").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
                .groupBy("year", "month", "iso3").agg(F.sum("fatalities").cast("long").alias("fatalities")))
    w = Window.partitionBy("year", "month").orderBy(F.col("fatalities").desc(), F.col("iso3").asc())
    ranked = per_code.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "iso3", "fatalities")


def admin_rollup_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Political violence sums per admin area, per country code and in total, as one grouping-sets aggregate."""
    rows = _accepted(s.conflict_silver_of(spark, data_dir, s.POLITICAL_VIOLENCE_WORKBOOK))
    rolled = rows.rollup("iso3", "admin1_pcode").agg(
        F.grouping_id().alias("_gid"),
        sum_or_zero("events").alias("events"),
        sum_or_zero("fatalities").alias("fatalities"),
    )
    level = F.when(F.col("_gid") == 0, "admin1").when(F.col("_gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "iso3", "admin1_pcode", "events", "fatalities")


def country_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals per country code across the three event workbooks, in one aggregation."""
    rows = _accepted(s.conflict_silver_of(spark, data_dir)).filter(F.col("year").isNotNull())
    wb = F.col("source_file")

    def events_of(workbook: str):
        return sum_or_zero(F.when(wb == workbook, F.col("events")))

    return rows.groupBy("iso3", "year").agg(
        events_of(s.CIVILIAN_TARGETING_WORKBOOK).alias("civilian_targeting_events"),
        events_of(s.DEMONSTRATION_WORKBOOK).alias("demonstration_events"),
        events_of(s.POLITICAL_VIOLENCE_WORKBOOK).alias("political_violence_events"),
        sum_or_zero(F.when(wb.isin(s.CIVILIAN_TARGETING_WORKBOOK, s.POLITICAL_VIOLENCE_WORKBOOK),
                           F.col("fatalities"))).alias("fatalities"),
        F.count_distinct("month").alias("months_active"),
    )


def conflict_sheet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted event rows per country-month, workbook dataset and sheet (repeats included)."""
    rows = _accepted(s.conflict_silver_of(spark, data_dir))
    return rows.groupBy(*KEY, "source_dataset", "source_sheet_name").agg(F.count(F.lit(1)).alias("rows"))


def approx_admin_area_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct admin areas (admin2 codes) per country code and year, by HyperLogLog++ sketches."""
    rows = _accepted(s.conflict_silver_of(spark, data_dir)).filter(F.col("year").isNotNull())
    return rows.groupBy("iso3", "year").agg(
        F.approx_count_distinct("admin2_pcode", rsd).cast("double").alias("admin_areas_estimate"))


def approx_fatality_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fatalities per admin-month row, per country code."""
    rows = (_accepted(s.conflict_silver_of(spark, data_dir, s.POLITICAL_VIOLENCE_WORKBOOK))
            .filter(F.col("fatalities").isNotNull()))
    q = F.percentile_approx("fatalities", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("iso3").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select("iso3", "n_rows", *[F.col("_q")[i].cast("double").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])])


def forecast_vs_history(spark: SparkSession, data_dir: str, history_year: int = 2025) -> DataFrame:
    """Each forecast row beside the code's observed political violence fatalities in ``history_year``."""
    fc = p.cleaned(spark, data_dir, p.FORECASTS)
    pv = p.cleaned(spark, data_dir, p.POLITICAL_VIOLENCE)
    observed = (pv.filter(F.col("year") == history_year).groupBy("iso3")
                .agg(F.sum("fatalities").cast("long").alias("observed")))
    joined = fc.join(observed, "iso3", "left")
    obs = F.coalesce(F.col("observed"), F.lit(0)).cast("long")
    mean = obs / F.lit(12.0)
    return joined.select(
        "iso3", "year", "month", "views_main_mean",
        obs.alias(f"observed_{history_year}"), mean.alias("observed_monthly_mean"),
        F.try_divide(F.col("views_main_mean"), mean).alias("ratio"),
    )


# ---------------------------------------------------------------- alerts

def alert_latency_summary(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per hazard type: items with a start time, items published more than ``late_days`` after it, largest lag."""
    rows = s.silver(spark, data_dir, t.ALERTS).filter(F.col("start_at").isNotNull())
    lag_us = F.unix_micros("published_at") - F.unix_micros("start_at")
    lag_days = lag_us / F.lit(86_400_000_000.0)
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(lag_us > F.lit(late_days * 86_400_000_000)).alias("late_items"),
        F.max(lag_days).alias("max_lag_days"),
    )


def alert_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-month alert counts per hazard type as a zero-filled map.

    The type labels are found by one small distinct query (as a pivot does); the counts
    are then one conditional aggregation.
    """
    rows = _accepted(s.silver(spark, data_dir, t.ALERTS))
    label = F.concat(F.lit("gdacs_"), F.lower(feature_label("event_type")), F.lit("_count"))
    labelled = rows.withColumn("_type", label)
    labels = sorted(r[0] for r in labelled.select("_type").distinct().collect())
    counts = [F.count_if(F.col("_type") == lab) for lab in labels]
    type_counts = (F.map_from_arrays(F.array(*[F.lit(x) for x in labels]), F.array(*counts)) if labels
                   else F.create_map().cast("map<string,bigint>"))
    return labelled.groupBy(*KEY).agg(type_counts.alias("type_counts"))


# ---------------------------------------------------------------- cross-source

def source_coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code: the clean sources covering it and the distinct months covered by any."""
    rows = p.clean_keys(spark, data_dir).filter(
        F.col("iso3").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    agg = rows.groupBy("iso3").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count_distinct("year", "month").alias("months_any"),
    )
    return agg.select("iso3", F.size("sources").cast("long").alias("n_sources"), "sources", "months_any")


SPELLING_DATASETS = [s.workbook_dataset(w) for w in s.CONFLICT_WORKBOOKS] + [
    t.ALERTS, t.FORECASTS, t.RISK_INDICATORS, t.HEALTH, t.RISK_TREND]


def country_name_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country spelling used with a code across sources, for codes with two or more spellings."""
    parts = []
    conflict = s.conflict_silver_of(spark, data_dir).select("source_dataset", "iso3", "country")
    parts.append(conflict)
    for ds in SPELLING_DATASETS[3:]:
        parts.append(s.silver(spark, data_dir, ds).select("source_dataset", "iso3", "country"))
    rows = reduce(lambda a, b: a.unionByName(b), parts).filter(~is_blank("iso3"))
    spelled = rows.groupBy("iso3", "country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("source_dataset")).alias("sources"),
    )
    spellings = Window.partitionBy("iso3")
    return (spelled.withColumn("_n", F.count(F.lit(1)).over(spellings))
            .filter(F.col("_n") >= 2).drop("_n"))


def iso3_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean source: duplicate (iso3, year, month) rows and codes carrying several spellings."""
    codes = p.clean_keys(spark, data_dir).groupBy("source", "iso3").agg(
        duplicate_rows_expr(["year", "month"]).alias("_repeated"), F.count_distinct(F.struct("country")).alias("_names"))
    found = codes.groupBy("source").agg(F.sum("_repeated").alias("duplicate_grain_rows"),
                                        F.count_if(F.col("_names") > 1).alias("codes_with_several_names"))
    order = spark.createDataFrame([(pr.prefix,) for pr in p.PRESETS], "source string")
    out = order.join(found, "source", "left")
    d = F.coalesce(F.col("duplicate_grain_rows"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("codes_with_several_names"), F.lit(0)).cast("long")
    return out.select("source", d.alias("duplicate_grain_rows"), n.alias("codes_with_several_names"),
                      ((d == 0) & (n == 0)).alias("passed"))


# ---------------------------------------------------------------- indicators

def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator ids or codes that collapse into one pivot label after normalization."""
    parts = [
        t.read_table(spark, data_dir, t.RISK_INDICATORS).select(F.lit(p.RISK_INDICATORS).alias("source"),
                                                                F.col("indicatorid").alias("raw")),
        t.read_table(spark, data_dir, t.HEALTH).select(F.lit(p.HEALTH).alias("source"),
                                                       F.col("indicatorcode").alias("raw")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b), parts).withColumn("normalized", feature_label("raw"))
    agg = rows.groupBy("source", "normalized").agg(
        F.array_sort(F.collect_set("raw")).alias("raw_values"),
        F.count_distinct(F.struct("raw")).alias("_distinct"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.filter(F.col("_distinct") > 1).select("source", "normalized", "raw_values", "rows")


def disaggregated_health_pivot(spark: SparkSession, data_dir: str, indicators: list[str] | None = None) -> DataFrame:
    """Health statistics with the disaggregation in the label, optionally for some indicators only."""
    rows = s.silver(spark, data_dir, t.HEALTH)
    if indicators is not None:
        rows = rows.filter(F.col("indicatorcode").isin(indicators))
    return p.clean_health(rows, ("indicatorcode", "disaggregation"))[0]


def health_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per health indicator, the accepted rows that the health pivots leave out for a missing year or value."""
    year, value = to_int("year").isNull(), nan_to_null("numericvalue").isNull()
    return _accepted(s.silver(spark, data_dir, t.HEALTH)).groupBy("indicatorcode").agg(
        F.count("*").alias("accepted_rows"), F.count_if(year).alias("missing_year"),
        F.count_if(value).alias("missing_value"), F.count_if(year | value).alias("dropped_rows"))


def codebook_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk index feature columns of the panel described by their codebook entry (sheet 'Variables')."""
    from .assembly import assembly_sources

    sources = [src for src in assembly_sources(spark, data_dir) if src.preset.prefix == p.RISK_TREND]
    catalog = spark.createDataFrame([(a, o) for src in sources for o, a in src.pairs],
                                    "assembled_column string, original_column string")
    book = (t.read_table(spark, data_dir, t.CODEBOOK).filter(F.col("sheet") == "Variables")
            .select(F.col("variable").alias("codebook_variable"), "label", "description", "unit",
                    snake("variable").alias("_match")))
    base = F.regexp_replace(F.col("original_column"), "^wri_", "")
    return (catalog.join(book, base == F.col("_match"), "left")
            .select("assembled_column", "original_column", "codebook_variable", "label", "description", "unit"))


def month_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw month texts of the event rows with the month each maps to and how many rows use it.

    Rows are counted per distinct text first; the parse then runs once per text.
    """
    from ..functions.parsing import month_number

    raw = t.read_table(spark, data_dir, t.CONFLICT)
    counts = raw.groupBy(F.col("month").alias("raw_month")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_month", month_number("raw_month").alias("parsed_month"), "rows")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _accepted_conflict_sql(workbook: str | None = None) -> str:
    from ..functions.duckdb_sql import BLANK, MONTH, fill

    where = f"workbook = '{workbook}' AND " if workbook else ""
    return (f"SELECT *, {fill(MONTH, 'month')} AS m FROM conflict_monthly "
            f"WHERE {where}NOT {fill(BLANK, 'iso3')}")


CONFLICT_HOTSPOTS_TOPK_SQL = (
    "SELECT year, month, CAST(rank AS INTEGER) AS rank, iso3, fatalities FROM ("
    "SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY fatalities DESC, iso3) AS rank FROM ("
    "SELECT year, m AS month, iso3, CAST(COALESCE(SUM(fatalities), 0) AS BIGINT) AS fatalities "
    f"FROM ({_accepted_conflict_sql(s.POLITICAL_VIOLENCE_WORKBOOK)}) "
    "WHERE year IS NOT NULL AND m IS NOT NULL GROUP BY year, m, iso3)) WHERE rank <= 5")

COUNTRY_YEAR_SUMMARY_SQL = (
    "SELECT iso3, year, "
    f"CAST(COALESCE(SUM(events) FILTER (WHERE workbook = '{s.CIVILIAN_TARGETING_WORKBOOK}'), 0) AS BIGINT) AS civilian_targeting_events, "
    f"CAST(COALESCE(SUM(events) FILTER (WHERE workbook = '{s.DEMONSTRATION_WORKBOOK}'), 0) AS BIGINT) AS demonstration_events, "
    f"CAST(COALESCE(SUM(events) FILTER (WHERE workbook = '{s.POLITICAL_VIOLENCE_WORKBOOK}'), 0) AS BIGINT) AS political_violence_events, "
    f"CAST(COALESCE(SUM(fatalities) FILTER (WHERE workbook <> '{s.DEMONSTRATION_WORKBOOK}'), 0) AS BIGINT) AS fatalities, "
    "COUNT(DISTINCT m) AS months_active "
    f"FROM ({_accepted_conflict_sql()}) WHERE year IS NOT NULL GROUP BY iso3, year")

ADMIN_ROLLUP_SETS_SQL = (
    "SELECT CASE GROUPING(iso3, admin1_pcode) WHEN 0 THEN 'admin1' WHEN 1 THEN 'country' ELSE 'total' END AS level, "
    "iso3, admin1_pcode, CAST(COALESCE(SUM(events), 0) AS BIGINT) AS events, "
    "CAST(COALESCE(SUM(fatalities), 0) AS BIGINT) AS fatalities "
    f"FROM ({_accepted_conflict_sql(s.POLITICAL_VIOLENCE_WORKBOOK)}) GROUP BY ROLLUP (iso3, admin1_pcode)")


def _month_audit_sql() -> str:
    from ..functions.duckdb_sql import MONTH, fill

    return (f"SELECT month AS raw_month, {fill(MONTH, 'month')} AS parsed_month, COUNT(*) AS rows "
            "FROM conflict_monthly GROUP BY month")


MONTH_PARSE_AUDIT_SQL = _month_audit_sql()

CONFLICT_SHEET_COUNTS_SQL = (
    "SELECT iso3, country, year, m AS month, "
    "lower(regexp_replace(regexp_replace(workbook, '\\.xlsx$', ''), '[^0-9A-Za-z]+', '_', 'g')) AS source_dataset, "
    f"sheet AS source_sheet_name, COUNT(*) AS rows FROM ({_accepted_conflict_sql()}) GROUP BY ALL")


def _alert_latency_sql() -> str:
    from ..functions.duckdb_sql import fill, instant

    when = instant(s.ALERT_START_FORMS)
    lag = "(epoch_us(published_at) - epoch_us(t))"
    return (f"SELECT event_type, COUNT(*) AS items, COUNT(*) FILTER (WHERE {lag} > 30 * 86400000000) AS late_items, "
            f"MAX({lag} / 86400000000.0) AS max_lag_days FROM ("
            f"SELECT *, {fill(when, 'from_date')} AS t FROM hazard_alerts) WHERE t IS NOT NULL GROUP BY event_type")


ALERT_LATENCY_SUMMARY_SQL = _alert_latency_sql()


def _label_collisions_sql() -> str:
    label = ("COALESCE(NULLIF(lower(regexp_replace(regexp_replace(raw, '[^0-9A-Za-z]+', '_', 'g'), "
             "'^_+|_+$', '', 'g')), ''), 'missing')")
    return ("SELECT source, normalized, list_sort(list(DISTINCT raw) FILTER (WHERE raw IS NOT NULL)) AS raw_values, "
            "COUNT(*) AS rows FROM ("
            f"SELECT source, raw, {label} AS normalized FROM ("
            "SELECT 'inform_risk' AS source, indicatorid AS raw FROM risk_indicators UNION ALL "
            "SELECT 'whs2026', indicatorcode FROM health_stats)) GROUP BY source, normalized "
            "HAVING COUNT(DISTINCT raw) + MAX(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) > 1")


LABEL_COLLISIONS_SQL = _label_collisions_sql()


def write_disaggregated_health(spark: SparkSession, data_dir: str, out: str,
                               indicators: list[str] | None = None) -> tuple[str, str]:
    """Write the disaggregated health pivot and its side output of dropped rows per indicator."""
    from ..sources.sinks import write_parquet

    write_parquet(disaggregated_health_pivot(spark, data_dir, indicators), f"{out}/pivot")
    dropped = health_dropped_rows(spark, data_dir)
    if indicators is not None:
        dropped = dropped.filter(F.col("indicatorcode").isin(indicators))
    write_parquet(dropped, f"{out}/dropped_rows")
    return f"{out}/pivot", f"{out}/dropped_rows"


def _grain_sql() -> str:
    from .eda import _clean_union_sql

    union = _clean_union_sql("iso3, country, year, month")
    return ("SELECT d.source, CAST(d.dup AS BIGINT) AS duplicate_grain_rows, "
            "CAST(COALESCE(n.several, 0) AS BIGINT) AS codes_with_several_names, "
            "d.dup = 0 AND COALESCE(n.several, 0) = 0 AS passed FROM ("
            "SELECT source, COUNT(*) - COUNT(DISTINCT {'i': iso3, 'y': year, 'm': month}) AS dup "
            f"FROM ({union}) GROUP BY source) d LEFT JOIN ("
            "SELECT source, COUNT(*) FILTER (WHERE names > 1) AS several FROM ("
            "SELECT source, iso3, COUNT(DISTINCT {'c': country}) AS names "
            f"FROM ({union}) GROUP BY source, iso3) GROUP BY source) n ON d.source = n.source")


ISO3_GRAIN_CHECK_SQL = _grain_sql()


def _name_splits_sql() -> str:
    from ..functions.duckdb_sql import BLANK, fill

    dataset = ("lower(trim(regexp_replace(regexp_replace(workbook, '\\.xlsx$', ''), '[^0-9A-Za-z]+', '_', 'g'), '_'))")
    rows = " UNION ALL ".join([
        f"SELECT {dataset} AS source_dataset, iso3, country FROM conflict_monthly "
        "WHERE lower(regexp_replace(sheet, '[^0-9A-Za-z]+', '_', 'g')) NOT IN ('tou', 'terms', 'licensing')",
        "SELECT 'hazard_alerts', iso3, country FROM hazard_alerts",
        "SELECT 'conflict_forecasts', isoab, name FROM conflict_forecasts",
        "SELECT 'risk_indicators', iso3, countryname FROM risk_indicators",
        "SELECT 'health_stats', locationcode, location FROM health_stats",
        "SELECT 'risk_trend', iso3_code, wri_country FROM risk_trend",
    ])
    return ("WITH spelled AS (SELECT iso3, country, COUNT(*) AS rows, list_sort(list(DISTINCT source_dataset)) AS sources "
            f"FROM ({rows}) WHERE NOT {fill(BLANK, 'iso3')} GROUP BY iso3, country) "
            "SELECT iso3, country, rows, sources FROM spelled "
            "WHERE iso3 IN (SELECT iso3 FROM spelled GROUP BY iso3 HAVING COUNT(*) >= 2)")


COUNTRY_NAME_SPLITS_SQL = _name_splits_sql()
