"""Model features over the panel: calendar signals, lags, rolling windows and correlations.

Lags and rolling windows are range frames over a month index, partitioned by country
(code and name): a missing month stays missing instead of being replaced by the
previous present row, and each window partition holds one row per month of one country.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import month_index
from ..operators.keys import KEY
from . import assembly
from . import presets as p

LAGS = (1, 3, 12)
ROLLING = (3, 6, 12)


def calendar_columns(year: str = "year", month: str = "month") -> list[Column]:
    """quarter, month_index, month_sin, month_cos; all null when year or month is null."""
    valid = F.col(year).isNotNull() & F.col(month).isNotNull()
    angle = F.lit(2 * math.pi) * F.col(month) / F.lit(12.0)
    return [
        F.when(valid, (F.floor((F.col(month) - 1) / 3) + 1).cast("int")).alias("quarter"),
        F.when(valid, month_index(year, month)).alias("month_index"),
        F.when(valid, F.sin(angle)).alias("month_sin"),
        F.when(valid, F.cos(angle)).alias("month_cos"),
    ]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar signals for each feature table row (repeated keys stay)."""
    table = assembly.feature_table_unsorted(spark, data_dir)
    return table.select(*KEY, *calendar_columns())


def _entity_window() -> Window:
    return Window.partitionBy("iso3", "country").orderBy("_idx")


def lag_columns(measures: list[str], lags=LAGS) -> list[Column]:
    """Value of the same country exactly k months earlier; null across a gap or without a month."""
    out = []
    for m in measures:
        for k in lags:
            w = _entity_window().rangeBetween(-k, -k)
            out.append(F.when(F.col("_idx").isNotNull(), F.first(m).over(w)).alias(f"{m}_lag_{k}"))
    return out


def rolling_columns(measure: str, spans=ROLLING) -> list[Column]:
    """Trailing n-month sum and mean (over the months present), current month included."""
    sums, means = [], []
    for n in spans:
        w = _entity_window().rangeBetween(-(n - 1), 0)
        present = F.col("_idx").isNotNull()
        sums.append(F.when(present, F.sum(measure).over(w)).cast("long").alias(f"{measure}_sum_{n}"))
        means.append(F.when(present, F.avg(measure).over(w)).alias(f"{measure}_mean_{n}"))
    return sums + means


def _with_index(df: DataFrame) -> DataFrame:
    return df.withColumn("_idx", month_index("year", "month"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Political violence events and fatalities of the same country 1, 3 and 12 calendar months earlier."""
    pv = _with_index(p.cleaned(spark, data_dir, p.POLITICAL_VIOLENCE))
    cols = lag_columns(["events"]) + lag_columns(["fatalities"])
    return pv.select(*KEY, *cols)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 3, 6 and 12 month sums and means of political violence fatalities per country."""
    pv = _with_index(p.cleaned(spark, data_dir, p.POLITICAL_VIOLENCE))
    return pv.select(*KEY, *rolling_columns("fatalities"))


MODEL_SIGNALS = ["fatalities_lag_1", "fatalities_lag_3", "fatalities_lag_12", "fatalities_sum_3",
                 "fatalities_mean_3", "fatalities_sum_12", "fatalities_mean_12"]


def model_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table rows with a code and a period, plus calendar, lag and rolling fatality signals.

    The political violence series is taken from the feature table itself (its keys are
    unique there), so the large event table is read only once for the whole plan.
    """
    table = assembly.feature_table_unsorted(spark, data_dir)
    pv = (table.filter(F.col("political_violence_events").isNotNull())
          .groupBy(*KEY).agg(F.first("political_violence_fatalities").alias("fatalities")))
    signals = _with_index(pv).select(*KEY, *lag_columns(["fatalities"], LAGS),
                                     *rolling_columns("fatalities", (3, 12)))
    signals = signals.select(*[F.col(k).alias(f"_s_{k}") for k in KEY], *MODEL_SIGNALS)
    base = table.filter(F.col("iso3").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    cond = None
    for k in KEY:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    joined = base.join(signals, cond, "left")
    return joined.select(*table.columns, *calendar_columns(), *MODEL_SIGNALS)


# Numeric panel columns compared pairwise by default.
CORRELATION_COLUMNS = [
    "civilian_targeting_events", "civilian_targeting_fatalities", "demonstration_events_events",
    "gdacs_event_count", "gdacs_max_severity_value", "gdacs_mean_severity_value",
    "political_violence_events", "political_violence_fatalities",
    "views_conflict_forecasts_views_main_mean", "views_conflict_forecasts_views_main_dich",
    "views_conflict_forecasts_views_main_mean_ln",
    "who_covid_covid_new_cases", "who_covid_covid_new_deaths", "who_covid_covid_cumulative_cases",
    "who_covid_covid_cumulative_deaths",
]


def default_correlation_columns(table: DataFrame) -> list[str]:
    wri = [f.name for f in table.schema.fields
           if f.name.startswith(f"{p.RISK_TREND}_") and isinstance(f.dataType, T.NumericType)]
    return [c for c in CORRELATION_COLUMNS if c in table.columns] + wri


# What is added up of every pair of columns, over the rows where both are present.
PAIR_SUMS = ["rows", "x", "y", "xx", "yy", "xy"]


def pair_sums(values: np.ndarray) -> np.ndarray:
    """The ``PAIR_SUMS`` and the least and greatest x of all pairs of columns; missing values are NaN."""
    there = ~np.isnan(values)
    known, filled = there.astype(float), np.where(there, values, 0.0)
    x, xx = filled.T @ known, (filled * filled).T @ known
    least, most = (np.array([edge(np.where(there, column[:, None], fill), axis=0, initial=fill) for column in np.where(there, values, fill).T])
                   for edge, fill in ((np.min, np.inf), (np.max, -np.inf)))
    return np.stack([known.T @ known, x, x.T, xx, xx.T, filled.T @ filled, least, most])


def pairwise_correlations(table: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair on rows where both are present.

    Each task adds up its rows in one matrix of all columns by all columns; Spark merges the matrices, and only the last
    one, as large as the number of pairs, reaches the driver.  A column that is the same in all rows of a pair, or fewer
    than two rows, give null.  Values that are not finite count as missing.
    """
    from ..functions.parsing import name_sql

    spark, cols = table.sparkSession, sorted(columns)
    size, schema = len(cols), "column_a string, column_b string, n_rows bigint, correlation double"
    if size < 2:
        return spark.createDataFrame([], schema)
    finite = [F.expr(f"nullif(nullif(nullif(cast({name_sql(c)} as double), double('NaN')), double('Infinity')), double('-Infinity'))").alias(f"c{i}")
              for i, c in enumerate(cols)]
    narrow = table.select(*finite)
    # distances from the mean keep sums of squares exact; their shift changes no correlation
    means = np.array([m or 0.0 for m in narrow.agg(*(F.avg(f"c{i}") for i in range(size))).first()])

    def matrices(batches):
        for batch in batches:
            values = np.column_stack([np.asarray(c.to_numpy(zero_copy_only=False), float) for c in batch.columns]) - means
            yield pa.RecordBatch.from_arrays([pa.array([pair_sums(values).ravel()], pa.list_(pa.float64()))], names=["sums"])

    merged = (narrow.mapInArrow(matrices, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
              .groupBy("at").agg(F.sum("value").alias("sum"), F.min("value").alias("least"), F.max("value").alias("most")).orderBy("at").toPandas())
    if merged.empty:
        return spark.createDataFrame([(a, b, 0, None) for i, a in enumerate(cols) for b in cols[i + 1:]], schema)
    shape = (len(PAIR_SUMS) + 2, size, size)
    rows, x, y, xx, yy, xy = merged["sum"].to_numpy().reshape(shape)[:len(PAIR_SUMS)]
    same = merged["least"].to_numpy().reshape(shape)[-2] == merged["most"].to_numpy().reshape(shape)[-1]
    out = []
    for i, j in zip(*np.triu_indices(size, 1)):
        n, value = int(rows[i, j]), None
        if n >= 2 and not same[i, j] and not same[j, i]:
            spread = (xx[i, j] - x[i, j] ** 2 / n) * (yy[i, j] - y[i, j] ** 2 / n)
            value = float((xy[i, j] - x[i, j] * y[i, j] / n) / np.sqrt(spread)) if spread > 0 else None
        out.append((cols[i], cols[j], n, value))
    return spark.createDataFrame(out, schema)


def numeric_correlations(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    table = assembly.feature_table_unsorted(spark, data_dir)
    return pairwise_correlations(table, columns or default_correlation_columns(table))


def top_correlations(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` pairs with the strongest correlation, sign kept, null correlations last."""
    order = [F.abs("correlation").desc_nulls_last(), F.col("column_a").asc(), F.col("column_b").asc()]
    top = numeric_correlations(spark, data_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "column_a", "column_b", "n_rows", "correlation")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _pv_monthly_sql() -> str:
    from .presets import POLITICAL_VIOLENCE_MONTHLY_SQL

    return f"SELECT *, CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN year * 12 + month - 1 END AS idx FROM ({POLITICAL_VIOLENCE_MONTHLY_SQL})"


def _lag_sql() -> str:
    cols = []
    for m in ("events", "fatalities"):
        for k in LAGS:
            cols.append(f"CASE WHEN idx IS NOT NULL THEN first({m}) OVER (PARTITION BY iso3, country ORDER BY idx "
                        f"RANGE BETWEEN {k} PRECEDING AND {k} PRECEDING) END AS {m}_lag_{k}")
    return f"SELECT iso3, country, year, month, {', '.join(cols)} FROM ({_pv_monthly_sql()})"


def _rolling_sql() -> str:
    w = "OVER (PARTITION BY iso3, country ORDER BY idx RANGE BETWEEN {n} PRECEDING AND CURRENT ROW)"
    sums = [f"CASE WHEN idx IS NOT NULL THEN CAST(SUM(fatalities) {w.format(n=n - 1)} AS BIGINT) END AS fatalities_sum_{n}"
            for n in ROLLING]
    means = [f"CASE WHEN idx IS NOT NULL THEN AVG(fatalities) {w.format(n=n - 1)} END AS fatalities_mean_{n}"
             for n in ROLLING]
    return f"SELECT iso3, country, year, month, {', '.join(sums + means)} FROM ({_pv_monthly_sql()})"


LAG_FEATURES_SQL = _lag_sql()
ROLLING_FEATURES_SQL = _rolling_sql()


def write_model_feature_set(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the model feature set as Parquet and return the stored rows."""
    from ..sources.sinks import write_parquet

    write_parquet(model_feature_set(spark, data_dir), out)
    return spark.read.parquet(out)
