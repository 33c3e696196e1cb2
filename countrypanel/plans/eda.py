"""Coverage, missingness and value-rule reports over the nine clean tables.

Every report is one aggregate per clean table (one row of counts), unioned lazily so
that Spark runs them as one job; nothing but those counts is materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import month_index, month_start
from ..operators.keys import KEY
from . import presets as p
from . import silver as s


Entries = Callable[[p.CleanPreset, Column, dict[str, Column]], list[Column]]


def _report(spark: SparkSession, data_dir: str, entries: Entries) -> DataFrame:
    """Rows of aggregates over the clean tables; the three event workbooks share one scan of the event rows.

    ``entries`` gets a table's preset, whether a row belongs to it, and its columns, and returns structs of aggregates.
    """
    parts, events = [], []
    for pr in p.PRESETS:
        if pr.prefix in p.CONFLICT_PRESETS:
            measures = p.CONFLICT_PRESETS[pr.prefix][1]
            columns = {k: F.col(k) for k in KEY} | {m: F.col(f"{pr.prefix}_{m}") for m in measures}
            events += entries(pr, F.col(f"{pr.prefix}_events").isNotNull(), columns)
        else:
            df = p.cleaned(spark, data_dir, pr.prefix)
            parts.append(df.agg(F.array(*entries(pr, F.lit(True), {c: F.col(f"`{c}`") for c in df.columns})).alias("rows")))
    wide = p.conflict_rollups(s.conflict_silver_of(spark, data_dir))
    parts.append(wide.agg(F.array(*events).alias("rows")))
    return reduce(lambda a, b: a.unionByName(b), parts).select(F.inline("rows"))


def _valid_period(df: DataFrame):
    return F.col("year").isNotNull() & F.col("month").isNotNull() & month_start("year", "month").isNotNull()


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean source: rows, columns, distinct codes, first and last month, share of null cells."""
    def entries(pr: p.CleanPreset, present: Column, columns: dict[str, Column]) -> list[Column]:
        month = F.when(present, month_start("year", "month"))
        nulls = reduce(lambda a, b: a + b, [F.count_if(present & c.isNull()) for c in columns.values()])
        return [F.struct(F.lit(pr.prefix).alias("source"), F.count_if(present).alias("rows"),
                         F.lit(len(columns)).cast("long").alias("columns"),
                         F.count_distinct(F.when(present, F.col("iso3"))).alias("countries"),
                         F.min(month).alias("first_month"), F.max(month).alias("last_month"), nulls.alias("nulls"))]

    share = F.try_divide(F.col("nulls").cast("double"), F.col("rows") * F.col("columns"))
    return _report(spark, data_dir, entries).withColumn("null_cell_share", share).drop("nulls")


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and code: first and last month, months present and months missing inside that span."""
    keys = p.clean_keys(spark, data_dir)
    rows = (keys.filter(F.col("iso3").isNotNull() & _valid_period(keys))
            .select("source", "iso3", month_index("year", "month").alias("idx")))
    agg = rows.groupBy("source", "iso3").agg(
        F.min("idx").alias("lo"), F.max("idx").alias("hi"), F.count_distinct("idx").alias("months_seen"))

    def first_day(idx):
        return F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))

    return agg.select(
        "source", "iso3", first_day(F.col("lo")).alias("first_month"), first_day(F.col("hi")).alias("last_month"),
        "months_seen", ((F.col("hi") - F.col("lo") + 1) - F.col("months_seen")).cast("long").alias("months_missing"),
    )


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing rows and missing rate (0 to 1, null for an empty table) of every clean column."""
    def entries(pr: p.CleanPreset, present: Column, columns: dict[str, Column]) -> list[Column]:
        return [F.struct(F.lit(pr.stem).alias("table_name"), F.lit(name).alias("column_name"),
                         F.count_if(present & c.isNull()).alias("missing_rows"), F.count_if(present).alias("rows"))
                for name, c in columns.items()]

    rate = F.try_divide(F.col("missing_rows").cast("double"), F.col("rows").cast("double"))
    return _report(spark, data_dir, entries).withColumn("missing_rate", rate).drop("rows")


def top_missing_columns(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` clean columns with the highest missing rate (then most missing rows, then by name)."""
    order = [F.col("missing_rate").desc_nulls_last(), F.col("missing_rows").desc(),
             F.col("table_name").asc(), F.col("column_name").asc()]
    top = missingness_report(spark, data_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def _is_numeric_type(dt: T.DataType) -> bool:
    if isinstance(dt, T.NumericType):
        return True
    return isinstance(dt, T.MapType) and isinstance(dt.valueType, T.NumericType)


FLAG_COLUMNS = {"annual_carried_monthly"}


def value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations in the clean outputs (and in the event rows before aggregation)."""
    parts: list[DataFrame] = []

    def rule(source: str, name: str, violations) -> DataFrame:
        return violations.select(F.lit(source).alias("source"), F.lit(name).alias("rule"),
                                 F.col("v").cast("long").alias("violations"))

    events = s.conflict_silver_of(spark, data_dir)
    negative_sums = [(prefix, f"{m}_nonnegative", F.col(f"{prefix}_{m}") < 0)
                     for prefix, (_, measures) in p.CONFLICT_PRESETS.items() for m in measures]
    negative_inputs = [(prefix, "input_events_nonnegative", (F.col("source_file") == workbook) & (F.col("events") < 0))
                       for prefix, (workbook, _) in p.CONFLICT_PRESETS.items()]
    for rows, rules in ((p.conflict_rollups(events), negative_sums), (events, negative_inputs)):
        counts = F.array(*(F.struct(F.lit(source).alias("source"), F.lit(name).alias("rule"), F.count_if(bad).alias("violations"))
                           for source, name, bad in rules))
        parts.append(rows.agg(counts.alias("rows")).select(F.inline("rows")))
    alerts = p.cleaned(spark, data_dir, p.ALERTS)
    parts.append(rule(p.ALERTS, "event_count_positive", alerts.agg(F.count_if(F.col("gdacs_event_count") < 1).alias("v"))))
    for prefix in (p.RISK_INDICATORS, p.HEALTH, p.RISK_TREND):
        clean = p.cleaned(spark, data_dir, prefix)
        bad = [f.name for f in clean.schema.fields
               if f.name not in KEY and f.name not in FLAG_COLUMNS and not _is_numeric_type(f.dataType)]
        parts.append(rule(prefix, "features_numeric", spark.range(1).select(F.lit(len(bad)).alias("v"))))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("passed", F.col("violations") == 0)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _clean_union_sql(columns: str) -> str:
    statements = {
        p.CIVILIAN_TARGETING: p.CIVILIAN_TARGETING_MONTHLY_SQL, p.DEMONSTRATION: p.DEMONSTRATION_MONTHLY_SQL,
        p.ALERTS: p.ALERT_MONTHLY_SQL, p.RISK_INDICATORS: p.RISK_INDICATOR_PANEL_SQL,
        p.POLITICAL_VIOLENCE: p.POLITICAL_VIOLENCE_MONTHLY_SQL, p.FORECASTS: p.FORECAST_PASSTHROUGH_SQL,
        p.COVID: p.COVID_MONTHLY_SQL, p.HEALTH: p.HEALTH_INDICATOR_PANEL_SQL, p.RISK_TREND: p.RISK_TREND_PANEL_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{prefix}' AS source, {columns} FROM ({sql})" for prefix, sql in statements.items())


TEMPORAL_COVERAGE_SQL = (
    "SELECT source, iso3, make_date(CAST(lo // 12 AS INTEGER), CAST(lo % 12 + 1 AS INTEGER), 1) AS first_month, "
    "make_date(CAST(hi // 12 AS INTEGER), CAST(hi % 12 + 1 AS INTEGER), 1) AS last_month, months_seen, "
    "CAST(hi - lo + 1 - months_seen AS BIGINT) AS months_missing FROM ("
    "SELECT source, iso3, MIN(idx) AS lo, MAX(idx) AS hi, COUNT(DISTINCT idx) AS months_seen FROM ("
    "SELECT source, iso3, year * 12 + month - 1 AS idx FROM (" + _clean_union_sql("iso3, year, month") + ") "
    "WHERE iso3 IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12) GROUP BY source, iso3)")

SOURCE_COVERAGE_MATRIX_SQL = (
    "SELECT iso3, CAST(len(sources) AS BIGINT) AS n_sources, sources, months_any FROM ("
    "SELECT iso3, list_sort(list(DISTINCT source)) AS sources, COUNT(DISTINCT (year, month)) AS months_any FROM ("
    + _clean_union_sql("iso3, year, month") + ") WHERE iso3 IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL "
    "GROUP BY iso3)")
