"""The nine source cleanings that bring each Silver dataset to the country-month grain.

Each cleaning splits off the rows without a country code (the rejects), then rolls up,
passes through, or pivots and carries annual values to months.  A cleaning is a pure
``DataFrame -> (features, rejects)`` function over the Silver rows; writing is done by
:mod:`countrypanel.plans.cleaning`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import feature_label
from ..functions.parsing import to_int, to_number
from ..operators.keys import KEY, present_key, split_rejects
from ..operators.reshape import annual_to_monthly, event_rollup, label_value_map, nan_to_null, numeric_columns, sum_or_zero
from ..sources import tables as t
from . import silver as s

Cleaning = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def clean_events(silver_rows: DataFrame, measures: list[str]) -> tuple[DataFrame, DataFrame]:
    """Event workbooks: sum the measures per country-month over accepted rows."""
    accepted, rejected = split_rejects(silver_rows)
    return event_rollup(accepted, measures), rejected


def clean_covid(silver_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily COVID reports to months: summed new counts (parsed leniently) and the month's highest cumulatives."""
    accepted, rejected = split_rejects(silver_rows)
    out = accepted.groupBy(*present_key(accepted)).agg(
        sum_or_zero(to_number("new_cases"), "double").alias("covid_new_cases"),
        sum_or_zero(to_number("new_deaths"), "double").alias("covid_new_deaths"),
        F.max("cumulative_cases").cast("long").alias("covid_cumulative_cases"),
        F.max("cumulative_deaths").cast("long").alias("covid_cumulative_deaths"),
    )
    return out, rejected


def clean_alerts(silver_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alert items per country-month: item count (non-null ids), highest and mean severity."""
    accepted, rejected = split_rejects(silver_rows)
    severity = nan_to_null("severity_value")
    out = accepted.groupBy(*present_key(accepted)).agg(
        F.count("id").alias("gdacs_event_count"),
        F.max(severity).alias("gdacs_max_severity_value"),
        F.avg(severity).alias("gdacs_mean_severity_value"),
    )
    return out, rejected


FORECAST_FIELDS = {"main_mean": "views_main_mean", "main_dich": "views_main_dich", "main_mean_ln": "views_main_mean_ln"}


def clean_forecasts(silver_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly forecasts pass through unchanged, with the forecast fields renamed; repeats stay."""
    accepted, rejected = split_rejects(silver_rows)
    keep = [c for c in KEY + ["country_id", "month_id", *FORECAST_FIELDS] if c in accepted.columns]
    out = accepted.select(*[F.col(c).alias(FORECAST_FIELDS.get(c, c)) for c in keep])
    return out, rejected


def clean_risk_indicators(silver_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Annual risk scores: one map of mean score per indicator label per country-year, carried to months."""
    accepted, rejected = split_rejects(silver_rows)
    label = F.concat(F.lit("inform_"), feature_label("indicatorid"))
    wide = label_value_map(accepted, ["iso3", "country", "year"], label,
                           nan_to_null("indicatorscore"), "inform_scores")
    return annual_to_monthly(wide.withColumn("year", F.col("year").cast("int"))), rejected


def clean_health(silver_rows: DataFrame, label_columns: tuple[str, ...] = ("indicatorcode", "locationcode")) -> tuple[DataFrame, DataFrame]:
    """Annual health statistics: one map of mean value per indicator-and-location label, carried to months.

    Years are parsed as whole numbers (ranges become null); rows without a year or a
    value are dropped here, not rejected.
    """
    accepted, rejected = split_rejects(silver_rows)
    usable = (accepted.withColumn("year", to_int("year"))
              .withColumn("numericvalue", nan_to_null("numericvalue"))
              .filter(F.col("year").isNotNull() & F.col("numericvalue").isNotNull()))
    parts = [feature_label(c) for c in label_columns]
    label = F.concat_ws("_", F.lit("whs"), *parts)
    wide = label_value_map(usable, ["iso3", "country", "year"], label, F.col("numericvalue"), "whs_values")
    return annual_to_monthly(wide), rejected


# Identity columns of the wide risk index, never taken as features.
RISK_TREND_IDENTITY = {"wri_country", "iso3_code", "country", "iso3", "year", "month", "annual_carried_monthly"}


def clean_risk_trend(silver_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wide annual risk index: numeric and boolean columns prefixed ``wri_``, carried to months; no aggregation."""
    accepted, rejected = split_rejects(silver_rows)
    features = numeric_columns(accepted, RISK_TREND_IDENTITY)
    out = accepted.select("iso3", "country", F.col("year").cast("int").alias("year"),
                          *[F.col(c).alias(f"wri_{c}") for c in features])
    return annual_to_monthly(out, insert_after=None), rejected


@dataclass(frozen=True)
class CleanPreset:
    """A feature source: its Silver dataset, cleaning, and feature prefix."""

    prefix: str
    dataset: str
    clean: Cleaning
    unique_keys: bool

    @property
    def stem(self) -> str:
        return f"clean_{self.prefix}_country_month"

    @property
    def output_name(self) -> str:
        return f"{self.stem}.csv"

    @property
    def silver_name(self) -> str:
        return s.silver_name(self.dataset)

    def silver(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return s.silver(spark, data_dir, self.dataset)

    def run(self, spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
        return self.clean(self.silver(spark, data_dir))


CIVILIAN_TARGETING = "civilian_targeting"
DEMONSTRATION = "demonstration_events"
POLITICAL_VIOLENCE = "political_violence"
ALERTS = "gdacs"
RISK_INDICATORS = "inform_risk"
FORECASTS = "views_conflict_forecasts"
COVID = "who_covid"
HEALTH = "whs2026"
RISK_TREND = "worldriskindex"

# The nine feature sources in assembly order (name order of their clean files).
# ``unique_keys`` is true where the cleaning groups by the full key, so the output
# has one row per key by construction.
PRESETS = [
    CleanPreset(CIVILIAN_TARGETING, s.workbook_dataset(s.CIVILIAN_TARGETING_WORKBOOK),
                lambda df: clean_events(df, ["events", "fatalities"]), True),
    CleanPreset(DEMONSTRATION, s.workbook_dataset(s.DEMONSTRATION_WORKBOOK),
                lambda df: clean_events(df, ["events"]), True),
    CleanPreset(ALERTS, t.ALERTS, clean_alerts, True),
    CleanPreset(RISK_INDICATORS, t.RISK_INDICATORS, clean_risk_indicators, True),
    CleanPreset(POLITICAL_VIOLENCE, s.workbook_dataset(s.POLITICAL_VIOLENCE_WORKBOOK),
                lambda df: clean_events(df, ["events", "fatalities"]), True),
    CleanPreset(FORECASTS, t.FORECASTS, clean_forecasts, False),
    CleanPreset(COVID, t.COVID, clean_covid, True),
    CleanPreset(HEALTH, t.HEALTH, clean_health, True),
    CleanPreset(RISK_TREND, t.RISK_TREND, clean_risk_trend, False),
]

PRESET_BY_PREFIX = {p.prefix: p for p in PRESETS}

# Event workbook of each conflict preset, with the measures it sums.
CONFLICT_PRESETS = {
    CIVILIAN_TARGETING: (s.CIVILIAN_TARGETING_WORKBOOK, ["events", "fatalities"]),
    DEMONSTRATION: (s.DEMONSTRATION_WORKBOOK, ["events"]),
    POLITICAL_VIOLENCE: (s.POLITICAL_VIOLENCE_WORKBOOK, ["events", "fatalities"]),
}


def cleaned(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """The clean feature table of one source."""
    return PRESET_BY_PREFIX[prefix].run(spark, data_dir)[0]


def rejected(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """The Silver rows one source cleaning rejected."""
    return PRESET_BY_PREFIX[prefix].run(spark, data_dir)[1]


def conflict_rollups(conflict_silver_rows: DataFrame) -> DataFrame:
    """All three event-workbook rollups from one scan and one aggregation, already prefixed.

    Equal to the full outer join of the three conflict cleanings (their keys are unique):
    for a key, a workbook's columns are null when that workbook has no accepted row, and
    its sums are 0 when it has rows but no values.  Reading the large event table once and
    shuffling only map-side partial sums is what keeps the panel cheap at scale.
    """
    accepted, _ = split_rejects(conflict_silver_rows)
    aggs = []
    for prefix, (workbook, measures) in CONFLICT_PRESETS.items():
        mine = F.col("source_file") == workbook
        present = F.count_if(mine) > 0
        for m in measures:
            aggs.append(F.when(present, sum_or_zero(F.when(mine, F.col(m)))).alias(f"{prefix}_{m}"))
    return accepted.groupBy(*KEY).agg(*aggs)


def clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source`` and key of every row of the nine clean tables; the event workbooks share one scan."""
    events = conflict_rollups(s.conflict_silver_of(spark, data_dir))
    sources = F.array(*[F.when(F.col(f"{prefix}_events").isNotNull(), prefix) for prefix in CONFLICT_PRESETS])
    parts = [events.select(F.explode(F.array_compact(sources)).alias("source"), *KEY)]
    parts += [cleaned(spark, data_dir, pr.prefix).select(F.lit(pr.prefix).alias("source"), *KEY)
              for pr in PRESETS if pr.prefix not in CONFLICT_PRESETS]
    return reduce(lambda a, b: a.unionByName(b), parts)


def civilian_targeting_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly country totals of events and fatalities from the civilian targeting workbook."""
    return cleaned(spark, data_dir, CIVILIAN_TARGETING)


def demonstration_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly country totals of events from the demonstration workbook."""
    return cleaned(spark, data_dir, DEMONSTRATION)


def political_violence_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly country totals of events and fatalities from the political violence workbook."""
    return cleaned(spark, data_dir, POLITICAL_VIOLENCE)


def covid_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily COVID reports rolled up to country-months."""
    return cleaned(spark, data_dir, COVID)


def alert_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-month alert counts with highest and mean severity."""
    return cleaned(spark, data_dir, ALERTS)


def forecast_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly conflict forecasts at country-month grain with prefixed forecast fields."""
    return cleaned(spark, data_dir, FORECASTS)


def risk_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual risk indicator scores as a label map per country-year, carried to months."""
    return cleaned(spark, data_dir, RISK_INDICATORS)


def health_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual health statistics as a label map per country-year, carried to months."""
    return cleaned(spark, data_dir, HEALTH)


def risk_trend_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the wide annual risk index, prefixed and carried to months."""
    return cleaned(spark, data_dir, RISK_TREND)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states a cleaning's result over the raw input tables, in DuckDB's
# dialect; the test suite compares the Spark job with it.

def _label_sql(column: str) -> str:
    return (f"COALESCE(NULLIF(lower(regexp_replace(regexp_replace({column}, '[^0-9A-Za-z]+', '_', 'g'), "
            f"'^_+|_+$', '', 'g')), ''), 'missing')")


def _event_monthly_sql(workbook: str, measures: list[str]) -> str:
    from ..functions.duckdb_sql import BLANK, MONTH, fill

    sums = ", ".join(f"CAST(COALESCE(SUM({m}), 0) AS BIGINT) AS {m}" for m in measures)
    return (f"SELECT iso3, country, year, month, {sums} FROM ("
            f"SELECT iso3, country, year, {fill(MONTH, 'month')} AS month, events, fatalities "
            f"FROM conflict_monthly WHERE workbook = '{workbook}' "
            f"AND lower(regexp_replace(sheet, '[^0-9A-Za-z]+', '_', 'g')) NOT IN ('tou', 'terms', 'licensing')) "
            f"WHERE NOT {fill(BLANK, 'iso3')} GROUP BY iso3, country, year, month")


def _covid_monthly_sql() -> str:
    from ..functions.duckdb_sql import BLANK, NUMBER, fill, instant

    when = instant(s.COVID_DATE_FORMS)
    return ("SELECT iso3, country, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, "
            f"COALESCE(SUM({fill(NUMBER, 'new_cases')}), 0.0) AS covid_new_cases, "
            f"COALESCE(SUM({fill(NUMBER, 'new_deaths')}), 0.0) AS covid_new_deaths, "
            "CAST(MAX(cumulative_cases) AS BIGINT) AS covid_cumulative_cases, "
            "CAST(MAX(cumulative_deaths) AS BIGINT) AS covid_cumulative_deaths "
            f"FROM (SELECT *, country_code AS iso3, {fill(when, 'date_reported')} AS t FROM covid_daily) "
            f"WHERE NOT {fill(BLANK, 'iso3')} GROUP BY iso3, country, year(t), month(t)")


def _alert_monthly_sql() -> str:
    from ..functions.duckdb_sql import BLANK, fill, instant

    when = instant(s.ALERT_START_FORMS)
    sev = "CASE WHEN isnan(severity_value) THEN NULL ELSE severity_value END"
    return ("SELECT iso3, country, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, "
            f"COUNT(id) AS gdacs_event_count, MAX({sev}) AS gdacs_max_severity_value, "
            f"AVG({sev}) AS gdacs_mean_severity_value "
            f"FROM (SELECT *, {fill(when, 'from_date')} AS t FROM hazard_alerts) "
            f"WHERE NOT {fill(BLANK, 'iso3')} GROUP BY iso3, country, year(t), month(t)")


def _forecast_sql() -> str:
    from ..functions.duckdb_sql import BLANK, MONTH, fill

    return (f"SELECT isoab AS iso3, name AS country, year, {fill(MONTH, 'month')} AS month, country_id, month_id, "
            "main_mean AS views_main_mean, main_dich AS views_main_dich, main_mean_ln AS views_main_mean_ln "
            f"FROM conflict_forecasts WHERE NOT {fill(BLANK, 'isoab')}")


def _annual_map_sql(source: str, map_name: str) -> str:
    return (f"SELECT iso3, country, CAST(year AS INTEGER) AS year, CAST(m AS INTEGER) AS month, {map_name}, "
            f"true AS annual_carried_monthly FROM (SELECT iso3, country, year, "
            f"map_from_entries(list(struct_pack(k := label, v := v) ORDER BY label)) AS {map_name} "
            f"FROM ({source}) GROUP BY iso3, country, year), range(1, 13) AS months(m)")


def _risk_indicator_sql() -> str:
    from ..functions.duckdb_sql import BLANK, fill

    labelled = (f"SELECT iso3, countryname AS country, gnayear AS year, 'inform_' || {_label_sql('indicatorid')} AS label, "
                "AVG(indicatorscore) AS v FROM risk_indicators "
                f"WHERE NOT {fill(BLANK, 'iso3')} AND countryname IS NOT NULL AND indicatorscore IS NOT NULL "
                "AND NOT isnan(indicatorscore) GROUP BY ALL")
    return _annual_map_sql(labelled, "inform_scores")


def _health_sql() -> str:
    from ..functions.duckdb_sql import BLANK, WHOLE, fill

    labelled = (f"SELECT iso3, country, y AS year, 'whs_' || {_label_sql('indicatorcode')} || '_' || "
                f"{_label_sql('locationcode')} AS label, AVG(numericvalue) AS v FROM ("
                f"SELECT *, locationcode AS iso3, location AS country, CAST({fill(WHOLE, 'year')} AS INTEGER) AS y "
                f"FROM health_stats) WHERE NOT {fill(BLANK, 'iso3')} AND y IS NOT NULL AND numericvalue IS NOT NULL "
                "AND NOT isnan(numericvalue) AND country IS NOT NULL GROUP BY ALL")
    return _annual_map_sql(labelled, "whs_values")


def _risk_trend_sql() -> str:
    from ..functions.duckdb_sql import BLANK, fill

    cols = ["w_index", "exposure", "vulnerability", "susceptibility", "lack_of_coping", "lack_of_adaptation",
            "rank_w", "imputed_share"]
    return ("SELECT iso3_code AS iso3, wri_country AS country, CAST(year AS INTEGER) AS year, "
            + ", ".join(f"{c} AS wri_{c}" for c in cols)
            + ", CAST(m AS INTEGER) AS month, true AS annual_carried_monthly "
            f"FROM risk_trend, range(1, 13) AS months(m) WHERE NOT {fill(BLANK, 'iso3_code')}")


CIVILIAN_TARGETING_MONTHLY_SQL = _event_monthly_sql(s.CIVILIAN_TARGETING_WORKBOOK, ["events", "fatalities"])
DEMONSTRATION_MONTHLY_SQL = _event_monthly_sql(s.DEMONSTRATION_WORKBOOK, ["events"])
POLITICAL_VIOLENCE_MONTHLY_SQL = _event_monthly_sql(s.POLITICAL_VIOLENCE_WORKBOOK, ["events", "fatalities"])
COVID_MONTHLY_SQL = _covid_monthly_sql()
ALERT_MONTHLY_SQL = _alert_monthly_sql()
FORECAST_PASSTHROUGH_SQL = _forecast_sql()
RISK_INDICATOR_PANEL_SQL = _risk_indicator_sql()
HEALTH_INDICATOR_PANEL_SQL = _health_sql()
RISK_TREND_PANEL_SQL = _risk_trend_sql()
