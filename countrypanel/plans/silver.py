"""Silver tables: every source row with canonical country, time and provenance columns.

Standardizing never drops a row (licence sheets aside, which are not data) and never
shuffles: each builder is one projection over its raw scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import snake_sql
from ..operators.standardize import add_provenance, standardize
from ..sources import tables as t

# The three event workbooks, by file name, in name order.
CIVILIAN_TARGETING_WORKBOOK = "civilian_targeting_events.xlsx"
DEMONSTRATION_WORKBOOK = "demonstration_events.xlsx"
POLITICAL_VIOLENCE_WORKBOOK = "political_violence_events.xlsx"
CONFLICT_WORKBOOKS = [CIVILIAN_TARGETING_WORKBOOK, DEMONSTRATION_WORKBOOK, POLITICAL_VIOLENCE_WORKBOOK]

CONFLICT_SILVER_COLUMNS = [
    "source_dataset", "source_file", "source_sheet_name", "hrp_status", "country", "iso3", "year", "month",
    "month_name", "country_month", "admin1", "admin2", "admin1_pcode", "admin2_pcode", "events", "fatalities",
    "retrieved_at",
]


def workbook_dataset(workbook: str) -> str:
    """Silver dataset name of a workbook file: its snake-cased stem."""
    from ..functions.names import snake_name

    return snake_name(workbook[:-5] if workbook.endswith(".xlsx") else workbook)


def conflict_silver(raw: DataFrame) -> DataFrame:
    """Decoded event-workbook rows standardized, one row per input row.

    ``workbook`` and ``sheet`` become provenance columns; country, code, year, admin
    and count columns are copied unchanged; ``month`` is parsed from its many spellings.
    """
    body = standardize(raw)
    # the usual names are compared, which is much cheaper per row than the rule that also names any other workbook
    usual = " ".join(f"WHEN '{w}' THEN '{workbook_dataset(w)}'" for w in CONFLICT_WORKBOOKS)
    other = snake_sql(r"regexp_replace(`workbook`, r'\.xlsx$', '')")
    dataset = F.expr(f"CASE `workbook` {usual} ELSE {other} END")
    out = add_provenance(body, dataset, F.col("workbook"), "sheet")
    return out.select(*CONFLICT_SILVER_COLUMNS)


def conflict_silver_of(spark: SparkSession, data_dir: str, workbook: str | None = None) -> DataFrame:
    """Silver rows of one workbook (filter pushed into the scan) or of all three."""
    if workbook is not None:
        return silver(spark, data_dir, workbook_dataset(workbook))
    return conflict_silver(t.read_table(spark, data_dir, t.CONFLICT))


# Report-date forms of the daily COVID reports.
COVID_DATE_FORMS = ("date", "datetime", "datetime_offset", "month_day_year", "year_month_day")

# Start-time forms of the alert feed items.
ALERT_START_FORMS = ("datetime", "datetime_offset", "rfc822")

COVID_SILVER_COLUMNS = [
    "source_dataset", "source_file", "country", "iso3", "year", "month", "month_name", "country_month",
    "date_reported", "reported_at", "country_code", "who_region", "new_cases", "cumulative_cases",
    "new_deaths", "cumulative_deaths",
]


def covid_silver(raw: DataFrame) -> DataFrame:
    """Daily reports: iso3 copied from the two-letter country_code, year and month from the UTC report date."""
    body = standardize(raw, instant_column="reported_at", instant_forms=COVID_DATE_FORMS)
    out = add_provenance(body, F.lit(t.COVID), F.lit(f"{t.COVID}.csv"))
    return out.select(*COVID_SILVER_COLUMNS)


ALERT_SILVER_COLUMNS = [
    "source_dataset", "source_file", "country", "iso3", "year", "month", "month_name", "country_month", "id",
    "event_type", "from_date", "to_date", "start_at", "severity_value", "severity_unit", "alert_level", "title",
    "published_at",
]


def alert_silver(raw: DataFrame) -> DataFrame:
    """Alert items: year and month from the start date read as a UTC instant (``start_at``)."""
    body = standardize(raw, instant_column="start_at", instant_forms=ALERT_START_FORMS)
    out = add_provenance(body, F.lit(t.ALERTS), F.lit(f"{t.ALERTS}.csv"))
    return out.select(*ALERT_SILVER_COLUMNS)


def flat_silver(raw: DataFrame, dataset: str) -> DataFrame:
    """Generic standardization of a flat (CSV-like) table with provenance."""
    return add_provenance(standardize(raw), F.lit(dataset), F.lit(f"{dataset}.csv"))


def codebook_silver(raw: DataFrame) -> DataFrame:
    """The risk index codebook is a workbook of two sheets; the sheet becomes provenance."""
    body = standardize(raw)
    out = add_provenance(body, F.lit(t.CODEBOOK), F.lit(f"{t.CODEBOOK}.xlsx"), "sheet")
    return out.drop("sheet")


@dataclass(frozen=True)
class SilverSource:
    """One published Silver dataset and how it is built from its raw table."""

    dataset: str
    table: str
    build: Callable[[DataFrame], DataFrame]
    workbook: str | None = None

    def frame(self, spark: SparkSession, data_dir: str) -> DataFrame:
        raw = t.read_table(spark, data_dir, self.table)
        if self.workbook is not None:
            raw = raw.filter(F.col("workbook") == self.workbook)
        return self.build(raw)


def _flat(dataset: str) -> Callable[[DataFrame], DataFrame]:
    return lambda raw: flat_silver(raw, dataset)


# All Silver datasets, in name order of their source files.  The three event workbooks
# share one raw table and are told apart by a filter pushed into its scan.
SILVER_SOURCES = [
    SilverSource(workbook_dataset(CIVILIAN_TARGETING_WORKBOOK), t.CONFLICT, conflict_silver, CIVILIAN_TARGETING_WORKBOOK),
    SilverSource(workbook_dataset(DEMONSTRATION_WORKBOOK), t.CONFLICT, conflict_silver, DEMONSTRATION_WORKBOOK),
    SilverSource(workbook_dataset(POLITICAL_VIOLENCE_WORKBOOK), t.CONFLICT, conflict_silver, POLITICAL_VIOLENCE_WORKBOOK),
    SilverSource(t.COVID, t.COVID, covid_silver),
    SilverSource(t.ALERTS, t.ALERTS, alert_silver),
    SilverSource(t.FORECASTS, t.FORECASTS, _flat(t.FORECASTS)),
    SilverSource(t.RISK_INDICATORS, t.RISK_INDICATORS, _flat(t.RISK_INDICATORS)),
    SilverSource(t.HEALTH, t.HEALTH, _flat(t.HEALTH)),
    SilverSource(t.RISK_TREND, t.RISK_TREND, _flat(t.RISK_TREND)),
    SilverSource(t.CODEBOOK, t.CODEBOOK, codebook_silver),
    SilverSource(t.REGISTRY, t.REGISTRY, _flat(t.REGISTRY)),
]

SILVER_BY_DATASET = {s.dataset: s for s in SILVER_SOURCES}

# Silver datasets that describe other data and never become features.
METADATA_DATASETS = [t.CODEBOOK, t.REGISTRY]


def silver(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """The Silver rows of one dataset, built lazily from its raw table."""
    return SILVER_BY_DATASET[dataset].frame(spark, data_dir)


def silver_name(dataset: str) -> str:
    """File name of a Silver dataset, as the cleaning rules refer to it."""
    return f"{dataset}__country_month_year"


def silver_datasets() -> list[str]:
    return [s.dataset for s in SILVER_SOURCES]


def conflict_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized rows of all three event workbooks (one table, partitionable by source_dataset)."""
    return conflict_silver_of(spark, data_dir)


def covid_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized daily COVID reports."""
    return silver(spark, data_dir, t.COVID)


def alert_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized hazard alert items."""
    return silver(spark, data_dir, t.ALERTS)


def write_conflict_silver(spark: SparkSession, data_dir: str, out_root: str) -> tuple[str, str]:
    """Write a raw copy per workbook and sheet, and the Silver rows partitioned by source dataset.

    Both are single jobs over one scan each; no row is dropped.  Returns both folders.
    """
    from ..sources.sinks import write_parquet

    raw = t.read_table(spark, data_dir, t.CONFLICT)
    write_parquet(raw, f"{out_root}/raw", partition_by=["workbook", "sheet"])
    write_parquet(conflict_silver(raw), f"{out_root}/silver", partition_by=["source_dataset"])
    return f"{out_root}/raw", f"{out_root}/silver"


def _conflict_silver_sql() -> str:
    from ..functions.duckdb_sql import MONTH, fill
    from ..functions.parsing import MONTH_NAMES

    def snake(x: str) -> str:
        return f"lower(trim(regexp_replace({x}, '[^0-9A-Za-z]+', '_', 'g'), '_'))"

    dataset = snake(r"regexp_replace(workbook, '\.xlsx$', '')")
    month_name = "CASE m " + " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(MONTH_NAMES, 1)) + " END"
    return (
        f"SELECT {dataset} AS source_dataset, workbook AS source_file, sheet AS source_sheet_name, "
        f"CASE WHEN {snake('sheet')} = 'non_hrp' THEN 'non_hrp' WHEN starts_with({snake('sheet')}, 'hrp_') "
        f"THEN 'hrp' END AS hrp_status, country, iso3, year, m AS month, {month_name} AS month_name, "
        "CASE WHEN year BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 THEN make_date(year, m, 1) END AS country_month, "
        "admin1, admin2, admin1_pcode, admin2_pcode, events, fatalities, retrieved_at "
        f"FROM (SELECT *, {fill(MONTH, 'month')} AS m FROM conflict_monthly) "
        f"WHERE {snake('sheet')} NOT IN ('tou', 'terms', 'licensing')")


def _dated_silver_sql(table: str, source: str, instant_name: str, forms: tuple[str, ...],
                      before: list[str], after: list[str]) -> str:
    """Reference statement of a Silver table whose year and month come from a parsed instant."""
    from ..functions.duckdb_sql import fill, instant
    from ..functions.parsing import MONTH_NAMES

    month_name = "CASE month(t) " + " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(MONTH_NAMES, 1)) + " END"
    rest = ", ".join(f"t AS {instant_name}" if c == "{instant}" else c for c in after)
    return (f"SELECT '{table}' AS source_dataset, '{table}.csv' AS source_file, {', '.join(before)}, "
            "CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, "
            f"{month_name} AS month_name, CAST(date_trunc('month', t) AS DATE) AS country_month, {rest} "
            f"FROM (SELECT *, {fill(instant(forms), source)} AS t FROM {table})")


COVID_SILVER_SQL = _dated_silver_sql(
    t.COVID, "date_reported", "reported_at", COVID_DATE_FORMS, ["country", "country_code AS iso3"],
    ["date_reported", "{instant}", "country_code", "who_region", "new_cases", "cumulative_cases", "new_deaths",
     "cumulative_deaths"])

ALERT_SILVER_SQL = _dated_silver_sql(
    t.ALERTS, "from_date", "start_at", ALERT_START_FORMS, ["country", "iso3"],
    ["id", "event_type", "from_date", "to_date", "{instant}", "severity_value", "severity_unit", "alert_level",
     "title", "published_at"])

# Reference statement (DuckDB) of the standardized event rows of all three workbooks.
CONFLICT_SILVER_SQL = _conflict_silver_sql()
