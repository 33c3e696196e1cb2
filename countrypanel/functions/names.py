"""Name normalization, both for column names (plain strings) and for label columns.

Every source names its columns and indicators differently.  The panel relies on one
rule to make names comparable: each run of characters outside ASCII letters and
digits becomes a single underscore, underscores at either end are removed and the
result is lower-cased.  CamelCase is not split, and the result may be empty.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import lit_sql, name_sql

_NON_ALNUM = "[^0-9A-Za-z]+"
_NON_ALNUM_RE = re.compile(_NON_ALNUM)


def snake_name(value: object) -> str:
    """Snake-case a name in Python; used while building plans from ``df.columns``."""
    text = _NON_ALNUM_RE.sub("_", str(value).strip())
    return text.strip("_").lower()


def feature_label_name(value: object) -> str:
    """Like :func:`snake_name`, but a missing or empty result becomes ``missing``."""
    if value is None:
        return "missing"
    return snake_name(value) or "missing"


def source_prefix_name(stem: str) -> str:
    """Feature prefix of a clean table: the file stem without ``clean_`` and ``_country_month``."""
    stem = re.sub(r"\.[^.]*$", "", stem)
    stem = re.sub(r"^clean_", "", stem)
    stem = re.sub(r"_country_month$", "", stem)
    return snake_name(stem) or "source"


def snake_sql(x: str) -> str:
    return f"lower(trim(BOTH '_' FROM regexp_replace({x}, {lit_sql(_NON_ALNUM)}, '_')))"


def feature_label_sql(x: str) -> str:
    return f"coalesce(nullif({snake_sql(x)}, ''), 'missing')"


def snake(col: str) -> Column:
    """Column form of :func:`snake_name` (runs of other characters, spaces included, collapse)."""
    return F.expr(snake_sql(name_sql(col)))


def feature_label(col: str) -> Column:
    """Column form of :func:`feature_label_name`: null or empty becomes ``missing``."""
    return F.expr(feature_label_sql(name_sql(col)))
