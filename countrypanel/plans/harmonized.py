"""Conflict, COVID and hazard figures under one country code, and how conflict totals were revised.

The sources write countries in their own ways, so each row's code or name is looked up in the country table.  Rows are
summed by their own spelling first; only those sums are matched, so a country with most of the rows costs no more.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import month_start, to_number, utrim
from ..operators.reshape import sum_or_zero
from ..session import configure
from ..sources import tables as t
from ..sources.sinks import write_parquet
from . import silver as s
from . import upsert

PLACE = ["iso3", "country", "year", "month"]


def folded(column: str) -> Column:
    """Text without regard to case, outer white space and Unicode form (NFC); null when blank."""
    @F.arrow_udf("string")
    def composed(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFC")

    return F.nullif(composed(F.upper(utrim(column))), F.lit(""))


def resolve(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace ``iso3`` and ``country`` by the ``iso3`` that the lookup has for the code, else for the name, else null.

    The most frequent one counts where a code or name has several, the smallest among equals.
    """
    known = lookup.select(folded("code").alias("code"), folded("country_name").alias("name"), folded("iso3").alias("found"))

    def best(key: str) -> DataFrame:
        counts = known.where(F.col(key).isNotNull() & F.col("found").isNotNull()).groupBy(key, "found").agg(F.count("*").alias("n"))
        return (counts.groupBy(F.col(key).alias(f"_{key}"))
                .agg(F.min_by("found", F.struct(-F.col("n"), F.col("found"))).alias(f"_by_{key}")))

    asked = rows.withColumn("_asked_code", folded("iso3")).withColumn("_asked_name", folded("country"))
    matched = (asked.join(best("code"), F.col("_asked_code") == F.col("_code"), "left")
               .join(best("name"), F.col("_asked_name") == F.col("_name"), "left"))
    return matched.select(F.coalesce("_by_code", "_by_name").alias("iso3"), *(c for c in rows.columns if c not in ("iso3", "country")))


def source_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of every source by its own spelling of the country; alerts stay one row per id."""
    conflict = (upsert.conflict_snapshot_upsert(spark, data_dir).groupBy(F.col("workbook").alias("source"), *PLACE)
                .agg(F.sum("events").alias("events"), F.sum("fatalities").alias("fatalities")))
    covid = (s.silver(spark, data_dir, t.COVID).withColumn("iso3", F.col("country_code")).groupBy(F.lit(t.COVID).alias("source"), *PLACE)
             .agg(F.sum(to_number("new_cases")).alias("cases"), F.sum(to_number("new_deaths")).alias("deaths")))
    alerts = s.silver(spark, data_dir, t.ALERTS).select(F.lit(t.ALERTS).alias("source"), *PLACE, "id").distinct()
    rows = conflict.unionByName(covid, allowMissingColumns=True).unionByName(alerts, allowMissingColumns=True)
    return rows.where("year is not null and month is not null")


def panel(resolved: DataFrame) -> DataFrame:
    """One row per code and month; a source without rows there gives null, one without values 0."""
    def of(source: str, total) -> Column:
        return F.when(F.count_if(F.col("source") == source) > 0, total(F.col("source") == source))

    def sums(column: str, kind: str = "long"):
        return lambda mine: sum_or_zero(F.when(mine, F.col(column)), kind)

    return resolved.where("iso3 is not null").groupBy("iso3", "year", "month").agg(
        of(s.CIVILIAN_TARGETING_WORKBOOK, sums("events")).alias("civilian_events"),
        of(s.CIVILIAN_TARGETING_WORKBOOK, sums("fatalities")).alias("civilian_fatalities"),
        of(s.DEMONSTRATION_WORKBOOK, sums("events")).alias("demonstration_events"),
        of(s.POLITICAL_VIOLENCE_WORKBOOK, sums("events")).alias("political_events"),
        of(s.POLITICAL_VIOLENCE_WORKBOOK, sums("fatalities")).alias("political_fatalities"),
        of(t.COVID, sums("cases", "double")).alias("covid_new_cases"),
        of(t.COVID, sums("deaths", "double")).alias("covid_new_deaths"),
        of(t.ALERTS, lambda mine: F.count_distinct(F.when(mine, F.col("id")))).alias("alert_count"))


def harmonized_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflict, COVID and hazard figures per country code and month; rows of unknown countries are left out."""
    return panel(resolve(source_sums(spark, data_dir), t.read_table(spark, data_dir, t.COUNTRY_LOOKUP)))


def write_harmonized_panel(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the panel, and beside it the sums whose country stays unknown, with their source and spelling."""
    sums = source_sums(spark, data_dir)
    spelled = sums.withColumn("written_iso3", F.col("iso3")).withColumn("written_country", F.col("country"))
    resolved = resolve(spelled, t.read_table(spark, data_dir, t.COUNTRY_LOOKUP))
    write_parquet(panel(resolved), f"{out}/panel")
    write_parquet(resolved.where("iso3 is null").drop("iso3"), f"{out}/unresolved")


def conflict_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflict totals per country-month as first reported and as they stand now.

    First reported is what had been downloaded by the end of the month after the row's own, so later downloads never
    change it.  Both states take one pass and one shuffle of the event rows.
    """
    configure(spark)
    rows = upsert.identity_rows(t.read_table(spark, data_dir, t.CONFLICT)).where("year is not null and month is not null")
    early = F.col("retrieved_at") < F.add_months(month_start("year", "month"), 2).cast("timestamp")
    values = F.struct(*upsert.VALUES)
    states = rows.groupBy(*upsert.IDENTITY).agg(
        F.min_by(values, upsert.preference()).alias("final"),
        F.min_by(values, F.when(early, upsert.preference())).alias("first"))
    each = states.select("workbook", "year", "month", F.explode(F.create_map(
        F.lit("first"), F.col("first"), F.lit("final"), F.col("final"))).alias("state", "row")).where("row is not null")
    names = ("first", "final")
    sums = (each.groupBy("workbook", F.col("row.iso3").alias("iso3"), F.col("row.country").alias("country"), "year", "month")
            .agg(*(F.count_if(F.col("state") == n).alias(f"rows_{n}") for n in names),
                 *(F.sum(F.when(F.col("state") == n, F.col(f"row.{c}"))).alias(f"{c}_{n}") for c in ("events", "fatalities") for n in names)))
    found = resolve(sums, t.read_table(spark, data_dir, t.COUNTRY_LOOKUP)).where("iso3 is not null")
    return found.groupBy("workbook", "iso3", "year", "month").agg(
        *(F.sum(f"{c}_{n}").alias(f"{c}_{n}") for c in ("rows", "events", "fatalities") for n in names))
