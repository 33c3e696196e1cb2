"""Key checks and the accepted / rejected split shared by all source cleanings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import is_blank

# The panel's grain: one row per country code, country name, year and month.
KEY = ["iso3", "country", "year", "month"]


def rejected_rows(df: DataFrame, code_column: str = "iso3") -> Column:
    """Aggregate: how many rows of a table :func:`split_rejects` rejects."""
    return F.count_if(is_blank(code_column)) if code_column in df.columns else F.lit(0).cast("long")


def split_rejects(df: DataFrame, code_column: str = "iso3") -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and rejected on a never-null predicate over the country code.

    A row is rejected when the code is null or only white space (Unicode spaces and
    tabs included).  Accepted codes are kept exactly as they are.  A table without a
    code column is accepted whole.
    """
    if code_column not in df.columns:
        return df, df.limit(0)
    blank = is_blank(code_column)
    return df.filter(~blank), df.filter(blank)


def present_key(df: DataFrame, key: list[str] = KEY) -> list[str]:
    return [c for c in key if c in df.columns]


def missing_key(df: DataFrame, key: list[str] = KEY) -> list[str]:
    return [c for c in key if c not in df.columns]


def duplicate_rows_expr(key: list[str]):
    """Rows beyond the first per key, null key parts equal to each other.

    ``count(DISTINCT a, b)`` would skip rows with a null part, so the key is wrapped in
    a struct, which is never null itself.
    """
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in key]))


@dataclass(frozen=True)
class KeyCheck:
    key_unique: bool | None
    duplicate_key_rows: int | None
    missing_key_columns: str


def key_check_columns(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """One-row DataFrame: duplicate_key_rows, key_unique, missing_key_columns."""
    missing = missing_key(df, key)
    if missing:
        return df.sparkSession.range(1).select(
            F.lit(None).cast("boolean").alias("key_unique"),
            F.lit(None).cast("long").alias("duplicate_key_rows"),
            F.lit(";".join(missing)).alias("missing_key_columns"),
        )
    dup = df.agg(duplicate_rows_expr(key).alias("d"))
    return dup.select(
        (F.col("d") == 0).alias("key_unique"),
        F.col("d").cast("long").alias("duplicate_key_rows"),
        F.lit("").alias("missing_key_columns"),
    )


def check_key(df: DataFrame, key: list[str] = KEY) -> KeyCheck:
    """Validate a table's key; the only data reaching the driver is one row of counts."""
    row = key_check_columns(df, key).first()
    return KeyCheck(row["key_unique"], row["duplicate_key_rows"], row["missing_key_columns"])
