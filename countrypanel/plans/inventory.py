"""Profiling the Silver datasets: a file inventory, a column inventory, findings and a gate.

Each raw table is profiled by one fused aggregate (row count, null counts and value
classes of every column, year and date ranges, duplicate keys), so it is read once however
many statistics are asked for and however many datasets it holds.  Key columns are inferred
from the column names while the plan is built; no data is read to choose them.  A table that
cannot be read, be it from the start or halfway, becomes a finding and the others go on.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import NUMBER_PATTERN, lit_sql, name_sql, parse_instant, to_number
from ..operators.keys import duplicate_rows_expr
from ..session import run_dir
from ..sources.landed import KEY_CANDIDATES, LFS_SIGNATURE
from ..sources.sinks import write_parquet
from ..sources.tables import read_table
from . import silver as s
from .gates import gate_frame

FEATURE_CANDIDATE = "feature_candidate"
METADATA = "metadata"


def dataset_role(dataset: str) -> str:
    return METADATA if dataset in s.METADATA_DATASETS else FEATURE_CANDIDATE


def infer_key_columns(columns: list[str]) -> dict[str, str | None]:
    """First candidate present per role, ignoring case and padding; the original spelling is returned."""
    normalized = {}
    for c in columns:
        normalized.setdefault(c.strip().lower(), c)
    return {role: next((normalized[n] for n in names if n in normalized), None)
            for role, names in KEY_CANDIDATES.items()}


# Value classes in reporting order; a set of them is a number with one bit each, so that sets merge as plain numbers.
CLASSES = ("boolean", "date", "double", "integer", "string", "timestamp")
CLASS_BIT = {name: 1 << i for i, name in enumerate(CLASSES)}


def class_names_sql(bits: str) -> str:
    """SQL for the '|'-joined names of a set of value classes; empty for null."""
    names = ", ".join(f"CASE WHEN {bits} & {bit} > 0 THEN '{name}' END" for name, bit in CLASS_BIT.items())
    return f"array_join(array({names}), '|')"


def value_class_sql(field: T.StructField) -> str:
    """SQL class, as its bit, of each non-null value: the column type, or for text the form of the text."""
    c = name_sql(field.name)
    dt = field.dataType
    for types, name in (((T.IntegerType, T.LongType, T.ShortType, T.ByteType), "integer"),
                        ((T.DoubleType, T.FloatType, T.DecimalType), "double"), ((T.BooleanType,), "boolean"),
                        ((T.DateType,), "date"), ((T.TimestampType, T.TimestampNTZType), "timestamp")):
        if isinstance(dt, types):
            return f"CASE WHEN {c} IS NOT NULL THEN {CLASS_BIT[name]} END"
    text = f"cast({c} as string)"
    # The first character after blanks tells most text values from numbers and truth values, without their costlier tests.
    first = f"ascii(ltrim({text}))"
    numeric_start = f"{first} BETWEEN {ord('+')} AND {ord('9')}"
    truth_start = f"{first} IN ({', '.join(str(ord(x)) for x in 'TtFf')})"
    return (f"CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN {numeric_start} AND rlike({text}, {lit_sql(r'^\s*[+-]?[0-9]+\s*$')}) THEN {CLASS_BIT['integer']} "
            f"WHEN {numeric_start} AND rlike({text}, {lit_sql(rf'^\s*{NUMBER_PATTERN}\s*$')}) THEN {CLASS_BIT['double']} "
            f"WHEN {truth_start} AND lower(trim({text})) IN ('true', 'false') THEN {CLASS_BIT['boolean']} ELSE {CLASS_BIT['string']} END")


def profile(df: DataFrame, datasets: list[str]) -> DataFrame:
    """One row of statistics for each of the ``datasets`` a table holds, from a single aggregate (written as SQL)."""
    keys = infer_key_columns(df.columns)
    country, year, month, date = (keys["country_column"], keys["year_column"], keys["month_column"],
                                  keys["date_column"])
    fields = df.schema.fields

    def per_column(classes, missing) -> Column:
        return F.expr("array(" + ", ".join(
            f"named_struct('column_name', {lit_sql(f.name)}, 'observed_dtypes', {classes(f)}, 'missing_count', {missing(f)})"
            for f in fields) + ")")

    counted = per_column(lambda f: class_names_sql(f"bit_or({value_class_sql(f)})"), lambda f: f"count_if({name_sql(f.name)} IS NULL)")
    aggs = [F.count(F.lit(1)).alias("row_count"), counted.alias("columns")]
    if year:
        aggs += [F.min(to_number(year)).alias("_ymin"), F.max(to_number(year)).alias("_ymax")]
    if date:
        aggs += [F.min(parse_instant(date)).alias("_dmin"), F.max(parse_instant(date)).alias("_dmax")]
    full_key = country and year and month
    if full_key:
        aggs.append(duplicate_rows_expr([f"`{country}`", f"`{year}`", f"`{month}`"]).alias("_dup"))
    listed = df.sparkSession.createDataFrame([(d, s.silver_name(d), dataset_role(d)) for d in datasets],
                                             "source_dataset string, file_name string, dataset_role string")
    # a dataset without rows has no group of its own
    stats = listed.join(df.groupBy("source_dataset").agg(*aggs), "source_dataset", "left")
    empty = per_column(lambda f: "''", lambda f: "0L")
    return stats.select(
        "file_name", "dataset_role",
        F.lit(None).cast("long").alias("file_bytes"),
        F.lit("ok").alias("read_status"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.lit(len(fields)).cast("long").alias("column_count"),
        F.lit(country).cast("string").alias("country_column"),
        F.lit(year).cast("string").alias("year_column"),
        F.lit(month).cast("string").alias("month_column"),
        F.lit(date).cast("string").alias("date_column"),
        (F.col("_ymin") if year else F.lit(None)).cast("long").alias("minimum_year"),
        (F.col("_ymax") if year else F.lit(None)).cast("long").alias("maximum_year"),
        (F.col("_dmin") if date else F.lit(None)).cast("timestamp").alias("minimum_date"),
        (F.col("_dmax") if date else F.lit(None)).cast("timestamp").alias("maximum_date"),
        (F.coalesce("_dup", F.lit(0)) if full_key else F.lit(None)).cast("long").alias("duplicate_key_rows"),
        ((F.coalesce("_dup", F.lit(0)) == 0) if full_key else F.lit(None)).cast("boolean").alias("key_unique"),
        F.coalesce("columns", empty).alias("columns"),
    )


FILE_COLUMNS = ["file_name", "dataset_role", "file_bytes", "read_status", "row_count", "column_count",
                "country_column", "year_column", "month_column", "date_column", "minimum_year", "maximum_year",
                "minimum_date", "maximum_date", "duplicate_key_rows", "key_unique"]


PROFILE_SCHEMA = ("file_name string, dataset_role string, file_bytes long, read_status string, row_count long, column_count long, "
                  "country_column string, year_column string, month_column string, date_column string, minimum_year long, "
                  "maximum_year long, minimum_date timestamp, maximum_date timestamp, duplicate_key_rows long, key_unique boolean, "
                  "columns array<struct<column_name: string, observed_dtypes: string, missing_count: long>>")


def unreadable(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """The row of a dataset whose table cannot be opened: only its name, role and the kind of failure are known."""
    path = f"{data_dir.rstrip('/')}/{s.SILVER_BY_DATASET[dataset].table}.parquet"
    try:
        line = spark.read.text(path).first()
        status = "lfs_pointer" if line and line["value"].strip() == LFS_SIGNATURE else "error"
    except (PySparkException, Py4JJavaError):
        status = "error"
    known = {"file_name": s.silver_name(dataset), "dataset_role": dataset_role(dataset), "read_status": status}
    return spark.createDataFrame([known], PROFILE_SCHEMA)


def inventory_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One statistics row per Silver dataset, readable or not.

    All tables are profiled in one job. If one of them breaks while it is read, each is profiled by itself.
    """
    held: dict[str, list[str]] = {}
    for source in s.SILVER_SOURCES:
        held.setdefault(source.table, []).append(source.dataset)

    def planned(tables: list[str]) -> DataFrame:
        frames = [profile(s.SILVER_BY_DATASET[held[name][0]].build(read_table(spark, data_dir, name)), held[name]) for name in tables]
        return reduce(lambda a, b: a.unionByName(b), frames)

    def failed(tables: list[str]) -> list:
        if len(tables) > 1:
            return [row for name in tables for row in rows([name])]
        return [row for dataset in held[tables[0]] for row in unreadable(spark, data_dir, dataset).collect()]

    def rows(tables: list[str]) -> list:
        try:
            return planned(tables).collect()
        except (PySparkException, Py4JJavaError):
            return failed(tables)

    # one row per dataset, so that what follows reads no table again
    return spark.createDataFrame(rows(list(held)), PROFILE_SCHEMA)


def files_report(profiles: DataFrame) -> DataFrame:
    return profiles.select(*FILE_COLUMNS)


def columns_report(profiles: DataFrame) -> DataFrame:
    long = profiles.select("file_name", "row_count", F.explode("columns").alias("c"))
    pct = F.when(F.col("row_count") > 0, F.bround(F.col("c.missing_count") * 100.0 / F.col("row_count"), 4))
    return long.select("file_name", "c.column_name", "c.observed_dtypes", "c.missing_count",
                       pct.alias("missing_percent"))


def findings_report(files: DataFrame) -> DataFrame:
    """Errors and warnings per dataset, one row per finding."""
    # nothing is known of the columns of a dataset that could not be read
    feature = (F.col("dataset_role") == FEATURE_CANDIDATE) & (F.col("read_status") == "ok")
    incomplete = F.col("country_column").isNull() | F.col("year_column").isNull() | F.col("month_column").isNull()
    dup_message = F.concat(F.lit("duplicate country-month-year rows: "),
                           F.format_number(F.col("duplicate_key_rows"), 0))
    def finding(severity: str, check: str, message) -> Column:
        msg = message if isinstance(message, Column) else F.lit(message)
        return F.struct(F.lit(severity).alias("severity"), F.lit(check).alias("check"), msg.alias("message"))

    candidates = F.array(
        F.when(F.col("read_status") == "lfs_pointer", finding("error", "git_lfs", "file is a Git LFS pointer, not data")),
        F.when(F.col("read_status") == "error", finding("error", "csv_read", "file could not be read")),
        F.when(feature & F.col("country_column").isNull(), finding("error", "country_key", "no country column found")),
        F.when(feature & F.col("year_column").isNull() & F.col("date_column").isNull(),
               finding("error", "time_key", "no year or date column found")),
        F.when(feature & incomplete,
               finding("warning", "country_month_year_grain", "country, year or month column not found")),
        F.when(F.col("duplicate_key_rows") > 0, finding("warning", "country_month_year_grain", dup_message)),
    )
    found = files.select("file_name", F.explode(F.array_compact(candidates)).alias("f"))
    return found.select("file_name", F.col("f.severity").alias("severity"), F.col("f.check").alias("check"),
                        F.col("f.message").alias("message"))


def silver_inventory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files_report(inventory_profiles(spark, data_dir))


def silver_inventory_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns_report(inventory_profiles(spark, data_dir))


def silver_inventory_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings_report(silver_inventory_files(spark, data_dir))


def count_findings(findings: DataFrame) -> DataFrame:
    return findings.agg(F.count_if(F.col("severity") == "error").alias("errors"),
                        F.count_if(F.col("severity") == "warning").alias("warnings"))


def finding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_findings(silver_inventory_findings(spark, data_dir))


def silver_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Silver dataset with its row and column counts (written size is left to the publishing job)."""
    parts = [s.silver(spark, data_dir, d).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(d).alias("source_dataset"), "row_count",
        F.lit(len(s.silver(spark, data_dir, d).columns)).cast("long").alias("column_count"),
        F.lit(None).cast("long").alias("bytes")) for d in s.silver_datasets()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_inventory(spark: SparkSession, data_dir: str, out_root: str | None = None) -> dict[str, str]:
    """Profile every dataset once and write the three reports; returns their locations."""
    root = out_root or run_dir(spark, "inventory")
    write_parquet(inventory_profiles(spark, data_dir).coalesce(1), f"{root}/profiles")
    profiles = spark.read.parquet(f"{root}/profiles")
    paths = {"files": f"{root}/files", "columns": f"{root}/columns", "findings": f"{root}/findings"}
    write_parquet(files_report(profiles), paths["files"])
    write_parquet(columns_report(profiles), paths["columns"])
    write_parquet(findings_report(spark.read.parquet(paths["files"])), paths["findings"])
    return paths


def inventory_checks(spark: SparkSession, expected: list[str], paths: dict[str, str]) -> DataFrame:
    """Gate rows: inputs present, one profile row per dataset, all three reports written."""
    import os

    from ..session import local_path

    def written(path: str) -> bool:
        local = local_path(path)
        if local is not None:
            return os.path.exists(os.path.join(local, "_SUCCESS"))
        try:
            spark.read.parquet(path).schema
            return True
        except Exception:
            return False

    files = spark.read.parquet(paths["files"]) if written(paths["files"]) else None
    expected_df = spark.createDataFrame([(s.silver_name(d),) for d in expected], "file_name string")
    if files is not None:
        per = files.groupBy("file_name").count()
        joined = expected_df.join(per, "file_name", "full")
        bad = joined.agg(F.coalesce(F.sum(F.when(F.col("count").isNull(), 1)
                                          .otherwise(F.col("count") - 1)), F.lit(0)).alias("v"))
    else:
        bad = spark.range(1).select(F.lit(len(expected)).alias("v"))
    missing_reports = sum(0 if written(p) else 1 for p in paths.values())
    absent = files is None or files.where("read_status = 'ok'").isEmpty()
    checks = (spark.range(1).select(F.lit("inputs_present").alias("check"), F.lit(int(absent)).alias("v"))
              .unionByName(bad.select(F.lit("one_row_per_dataset").alias("check"), "v"))
              .unionByName(spark.range(1).select(F.lit("reports_written").alias("check"),
                                                 F.lit(missing_reports).alias("v"))))
    return gate_frame(checks)


def inventory_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory, write its reports, and check the run."""
    paths = run_inventory(spark, data_dir)
    return inventory_checks(spark, s.silver_datasets(), paths)
