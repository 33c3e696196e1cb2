"""Standardization of a raw table to canonical country and time columns.

Every step is a projection decided from ``df.columns`` while the plan is built: no
data is read to choose columns, no row is dropped and no shuffle is introduced.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import snake, snake_name
from ..functions.parsing import month_name, month_number, month_start, parse_instant

# Columns copied to a missing canonical column, first present wins.
COUNTRY_ALIASES = ["countryname", "wri_country", "name", "location"]
ISO3_ALIASES = ["iso3_code", "isoab", "locationcode", "country_code", "iso"]
YEAR_ALIASES = ["gnayear"]

# Date columns that give year and month to a table that lacks them, first present wins.
PERIOD_DATE_COLUMNS = ["date_reported", "from_date", "to_date"]

# Columns moved to the front, in this order, when present.
CANONICAL_ORDER = [
    "country", "iso3", "year", "month", "month_name", "country_month",
    "admin1", "admin2", "admin1_pcode", "admin2_pcode", "events", "fatalities",
]

INTEGER_TYPES = ("int", "bigint", "smallint", "tinyint")

# Sheets kept only as raw copies, never standardized (licence and terms text).
RAW_ONLY_SHEETS = ["tou", "terms", "licensing"]


def _q(name: str) -> Column:
    """Column by its raw name; backticks allow dots and spaces in raw headers."""
    return F.col(f"`{name}`")


def normalize_headers(df: DataFrame, on_collision: str = "raise") -> DataFrame:
    """Rename every column to its snake-case form.

    When two headers collide, ``on_collision='raise'`` fails naming both, and
    ``'suffix'`` numbers the repeats (``name_2``) so that no column is lost.
    """
    names = [snake_name(c) for c in df.columns]
    clashes = {n: [c for c in df.columns if snake_name(c) == n] for n, k in Counter(names).items() if k > 1}
    if clashes and on_collision == "raise":
        raise ValueError(f"headers collide after normalization: {clashes}")
    if clashes:
        seen: dict[str, int] = {}
        unique = []
        for n in names:
            seen[n] = seen.get(n, 0) + 1
            unique.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
        names = unique
    return df.toDF(*names)


def resolve_aliases(df: DataFrame) -> DataFrame:
    """Copy the first present alias into each absent canonical column (country, iso3, year)."""
    added: dict[str, Column] = {}
    for canonical, aliases in (("country", COUNTRY_ALIASES), ("iso3", ISO3_ALIASES), ("year", YEAR_ALIASES)):
        if canonical not in df.columns:
            alias = next((a for a in aliases if a in df.columns), None)
            if alias is not None:
                added[canonical] = F.col(alias)
    return df.withColumns(added) if added else df


def derive_period(df: DataFrame, instant_column: str | None = None,
                  instant_forms: tuple[str, ...] | None = None) -> DataFrame:
    """Fill an absent year or month from the first present report or start date, read as UTC.

    When ``instant_column`` is given the parsed instant is kept under that name, placed
    right after the date column it came from.
    """
    if "year" in df.columns and "month" in df.columns:
        return df
    source = next((c for c in PERIOD_DATE_COLUMNS if c in df.columns), None)
    if source is None:
        return df
    instant = parse_instant(source, instant_forms) if instant_forms else parse_instant(source)
    added: dict[str, Column] = {}
    if "year" not in df.columns:
        added["year"] = F.year(instant)
    if "month" not in df.columns:
        added["month"] = F.month(instant)
    out = df.withColumns(added)
    if instant_column:
        cols: list[Column] = []
        for c in out.columns:
            cols.append(F.col(c))
            if c == source:
                cols.append(instant.alias(instant_column))
        out = out.select(*cols)
    return out


def normalize_month(df: DataFrame) -> DataFrame:
    """Replace ``month`` by its number and add (or replace) ``month_name``."""
    if "month" not in df.columns:
        return df
    return df.withColumn("month", month_number("month")).withColumn("month_name", month_name("month"))


def add_month_start(df: DataFrame) -> DataFrame:
    """Add ``country_month``, the first day of the month, when year and month exist."""
    if "year" in df.columns and "month" in df.columns:
        types = dict(df.dtypes)
        integers = types["year"] in ("int", "bigint", "smallint", "tinyint") and types["month"] in ("int", "bigint")
        return df.withColumn("country_month", month_start("year", "month", integers))
    return df


def canonical_order(df: DataFrame) -> DataFrame:
    """Move the canonical columns to the front; the others keep their order."""
    first = [c for c in CANONICAL_ORDER if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def select_sql(df: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """One projection written as SQL: ``items`` are (output name, SQL expression) pairs.

    The statement is analyzed once through a temporary view named for this call, which
    is dropped again right away (the returned plan keeps what it needs).  Building a wide
    projection this way costs one round trip to the JVM instead of several per column.
    """
    from ..functions.parsing import name_sql

    view = f"countrypanel_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        listing = ", ".join(f"{expr} AS {name_sql(name)}" for name, expr in items)
        return df.sparkSession.sql(f"SELECT {listing} FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)


def _put(items: list[tuple[str, str]], name: str, expr: str, after: str | None = None) -> None:
    """Replace a column in place, or add it (after ``after`` when given, else at the end)."""
    for i, (n, _) in enumerate(items):
        if n == name:
            items[i] = (name, expr)
            return
    if after is not None:
        at = [n for n, _ in items].index(after) + 1
        items.insert(at, (name, expr))
    else:
        items.append((name, expr))


def standardize(df: DataFrame, instant_column: str | None = None, on_collision: str = "raise",
                instant_forms: tuple[str, ...] | None = None) -> DataFrame:
    """Headers, aliases, period, month, month start and column order, in that order.

    The same steps as :func:`normalize_headers`, :func:`resolve_aliases`,
    :func:`derive_period`, :func:`normalize_month`, :func:`add_month_start` and
    :func:`canonical_order`, planned from the column names and applied as two
    projections (the second reads the parsed month, so it is parsed once).
    """
    from ..functions.parsing import (ALL_INSTANT_FORMS, month_name_sql, month_number_sql, month_start_sql,
                                     name_sql, parse_instant_sql)

    renamed = normalize_headers(df, on_collision)
    types = dict(renamed.dtypes)
    items = [(c, name_sql(c)) for c in renamed.columns]

    def present(name: str) -> bool:
        return any(n == name for n, _ in items)

    for canonical, aliases in (("country", COUNTRY_ALIASES), ("iso3", ISO3_ALIASES), ("year", YEAR_ALIASES)):
        if not present(canonical):
            alias = next((a for a in aliases if present(a)), None)
            if alias is not None:
                _put(items, canonical, name_sql(alias))
                types[canonical] = types[alias]
    derived_month = False
    if not (present("year") and present("month")):
        source = next((c for c in PERIOD_DATE_COLUMNS if present(c)), None)
        if source is not None:
            instant = parse_instant_sql(name_sql(source), tuple(instant_forms or ALL_INSTANT_FORMS))
            if not present("year"):
                _put(items, "year", f"year({instant})")
                types["year"] = "int"
            if not present("month"):
                _put(items, "month", f"month({instant})")
                derived_month = True
            if instant_column:
                _put(items, instant_column, instant, after=source)
    if present("month") and not derived_month:
        if types.get("month") in INTEGER_TYPES:
            # A whole number is a month only from 1 to 12, as the text rules give.
            _put(items, "month", "CASE WHEN `month` BETWEEN 1 AND 12 THEN cast(`month` as int) END")
        else:
            _put(items, "month", month_number_sql(name_sql("month")))
    first = select_sql(renamed, items)
    second = [(c, name_sql(c)) for c in first.columns]
    if present("month"):
        _put(second, "month_name", month_name_sql(name_sql("month")))
        if present("year"):
            integers = types["year"] in INTEGER_TYPES
            _put(second, "country_month", month_start_sql(name_sql("year"), name_sql("month"), integers))
    lead = [c for c in CANONICAL_ORDER if any(n == c for n, _ in second)]
    ordered = [x for c in lead for x in second if x[0] == c] + [x for x in second if x[0] not in lead]
    return select_sql(first, ordered)


def hrp_status(sheet: str) -> Column:
    """``non_hrp`` for the Non_HRP sheet, ``hrp`` for sheets starting HRP_ (names compared in snake case), else null."""
    from ..functions.parsing import lit_sql, name_sql

    other, name = "[^0-9A-Za-z]", name_sql(sheet)
    return F.expr(f"CASE WHEN rlike({name}, {lit_sql(f'(?i)^{other}*non{other}+hrp{other}*$')}) THEN 'non_hrp' "
                  f"WHEN rlike({name}, {lit_sql(f'(?i)^{other}*hrp{other}+[0-9A-Za-z]')}) THEN 'hrp' END")


def is_data_sheet(sheet: str) -> Column:
    """False for licence and terms sheets, which stay raw only."""
    return ~snake(sheet).isin(RAW_ONLY_SHEETS)


def add_provenance(df: DataFrame, source_dataset: Column, source_file: Column,
                   sheet: str | None = None) -> DataFrame:
    """Prepend source_dataset and source_file, and for workbook rows the sheet (a column name) and HRP status."""
    lead = [source_dataset.alias("source_dataset"), source_file.alias("source_file")]
    if sheet is not None:
        lead += [F.col(sheet).alias("source_sheet_name"), hrp_status(sheet).alias("hrp_status")]
    rest = [F.col(c) for c in df.columns if c not in ("source_dataset", "source_file", "source_sheet_name", "hrp_status")]
    return df.select(*lead, *rest)
