"""Reshaping source rows to the country-month grain: rollups, label maps and annual carry.

Rollups keep groups whose key parts are null (they form their own groups), label maps
drop rows without a key or value, and annual rows are carried to twelve months.  All
rollups are plain ``groupBy`` aggregates, so Spark combines partial sums on the map side
before the shuffle and a hot country costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .keys import present_key


def nan_to_null(col: Column | str) -> Column:
    """NaN is a missing value in the source data; Spark would let it spread through sum and max."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def sum_or_zero(col: Column | str, data_type: str = "long") -> Column:
    """Sum that skips nulls and gives 0 for a group without any value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c).cast(data_type), F.lit(0).cast(data_type))


def event_rollup(df: DataFrame, measures: list[str]) -> DataFrame:
    """Sum the requested measures that are present per country-month; 0 for an all-null group."""
    keys = present_key(df)
    present = [m for m in measures if m in df.columns]
    aggs = [sum_or_zero(m).alias(m) for m in present]
    return df.groupBy(*keys).agg(*aggs)


def label_value_map(df: DataFrame, group: list[str], label: Column, value: Column, map_name: str) -> DataFrame:
    """Long to wide as a map: per group, each label with a value maps to the mean of its values.

    Rows with a null group part or a null value are dropped first, so a label without
    any value is absent from the map.  The map's entries are ordered by label.  Labels
    per group are bounded by the indicator list, never by the number of rows.
    """
    clean = df.select(*[F.col(g) for g in group], label.alias("_label"), value.alias("_value"))
    for g in group:
        clean = clean.filter(F.col(g).isNotNull())
    clean = clean.filter(F.col("_value").isNotNull())
    means = clean.groupBy(*group, "_label").agg(F.avg("_value").alias("_value"))
    entries = F.array_sort(F.collect_list(F.struct(F.col("_label"), F.col("_value"))))
    return means.groupBy(*group).agg(F.map_from_entries(entries).alias(map_name))


def annual_to_monthly(df: DataFrame, insert_after: str | None = "year") -> DataFrame:
    """Repeat each annual row for months 1 to 12 and flag it ``annual_carried_monthly``.

    Values are copied, not divided.  ``month`` is placed after ``insert_after`` (or
    appended when None); the flag is always last.
    """
    month = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    cols: list[Column] = []
    if insert_after is None:
        cols = [F.col(c) for c in df.columns] + [month]
    else:
        for c in df.columns:
            cols.append(F.col(c))
            if c == insert_after:
                cols.append(month)
    return df.select(*cols).withColumn("annual_carried_monthly", F.lit(True))


def numeric_columns(df: DataFrame, exclude: set[str]) -> list[str]:
    """Columns whose type is numeric or boolean, in order, outside ``exclude``."""
    out = []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, (T.NumericType, T.BooleanType)):
            out.append(field.name)
    return out
