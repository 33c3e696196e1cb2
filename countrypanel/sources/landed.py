"""Landed raw files: discovery, checksums, pointer detection and decoding to rows.

Landed files are rows of (path, file_name, length, modification_time, content).  Jobs
that only list files select no ``content``, so the Parquet scan never reads the bytes;
hashing and pointer checks are built-in column expressions; only CSV parsing and xlsx
decoding run as Python on executors, one file at a time, in Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import snake
from ..session import shared_dir
from . import decoders
from . import tables as t

LFS_SIGNATURE = decoders.LFS_SIGNATURE


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return t.read_table(spark, data_dir, t.LANDED_FILES)


def _kind() -> F.Column:
    return F.when(F.col("file_name").endswith(".xlsx"), "xlsx").when(F.col("file_name").endswith(".csv"), "csv")


def discover(files: DataFrame, folder: str = "landed files") -> DataFrame:
    """Input files by extension in processing order: workbooks first, then CSV files, each by path.

    Only the file listing is read, never the files' content.  Raises when no file qualifies.
    """
    listed = (files.select("path", "file_name", F.col("length").alias("bytes"))
              .withColumn("kind", _kind()).filter(F.col("kind").isNotNull()))
    if listed.limit(1).count() == 0:
        raise FileNotFoundError(f"no .xlsx or .csv input files in {folder}")
    return numbered(listed.orderBy(F.when(F.col("kind") == "xlsx", 0).otherwise(1), F.col("path")), "position")


def numbered(ordered: DataFrame, name: str) -> DataFrame:
    """Number the rows of a sorted table from 1 without bringing them into one task.

    The sorted parts are checkpointed, so that their order stands; a row's number is its place in its part after the
    rows of all earlier parts, of which only the sizes are put in one place.
    """
    shared_dir(ordered.sparkSession)
    rows = ordered.checkpoint().withColumn("_id", F.monotonically_increasing_id())
    rows = rows.withColumn("_part", F.shiftright("_id", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(before, "_part").select(*ordered.columns, place.alias(name))


def file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return discover(landed(spark, data_dir), f"{data_dir}/{t.LANDED_FILES}")


def checksums(files: DataFrame) -> DataFrame:
    """Path, name, size and SHA-256 of every landed CSV file (empty and underscore-prefixed included)."""
    csvs = files.filter(F.col("file_name").endswith(".csv"))
    return csvs.select("path", F.col("file_name").alias("filename"),
                       F.octet_length("content").cast("long").alias("byte_count"),
                       F.sha2("content", 256).alias("content_sha256"))


def landed_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    return checksums(landed(spark, data_dir))


def write_json_array(df: DataFrame, order_by: str, path: str) -> str:
    """Write rows as one JSON array document sorted by ``order_by``.

    The document is streamed by a single writer as sorted lines (``[`` before the first
    object, ``,`` before the others, ``]`` at the end), so no task holds all rows.
    """
    objects = df.select(F.col(order_by).alias("_k"), F.to_json(F.struct(*df.columns)).alias("_j"))
    # The first object is the one with the smallest key (keys are unique, e.g. paths).
    smallest = objects.agg(F.min("_k")).first()[0]
    if smallest is None:
        df.sparkSession.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("errorifexists").text(path)
        return path
    first = F.col("_k") == F.lit(smallest)
    lines = objects.select(F.lit(0).alias("_part"), "_k",
                           F.concat(F.when(first, F.lit("[")).otherwise(F.lit(",")), F.col("_j")).alias("value"))
    end = df.sparkSession.range(1).select(F.lit(1).alias("_part"), F.lit(None).cast("string").alias("_k"),
                                          F.lit("]").alias("value"))
    (lines.unionByName(end).orderBy("_part", "_k").coalesce(1).select("value")
     .write.mode("errorifexists").text(path))
    return path


def pointer_flags(files: DataFrame) -> DataFrame:
    """Git LFS pointer detection from the first kilobyte of each file."""
    head = F.substring(F.col("content"), 1, 1024).cast("string")
    first_line = F.regexp_replace(F.substring_index(head, "\n", 1), r"(?U)^\s+|\s+$", "")
    is_pointer = F.coalesce(first_line == F.lit(LFS_SIGNATURE), F.lit(False))
    size = F.nullif(F.regexp_extract(head, r"\nsize ([0-9]+)", 1), F.lit("")).try_cast("long")
    return files.select("path", is_pointer.alias("is_pointer"), F.when(is_pointer, size).alias("pointer_size"))


def pointer_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    return pointer_flags(landed(spark, data_dir))


def _csv_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").endswith(".csv")).select("path", "content")


def _xlsx_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").endswith(".xlsx")).select("path", "content")


def header_rows(files: DataFrame) -> DataFrame:
    """One row per header field of each CSV file (byte-order mark and padding removed)."""
    return _csv_files(files).mapInArrow(decoders.csv_headers, decoders.HEADER_SCHEMA)


def header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_rows(landed(spark, data_dir))


def header_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV header's snake-case form, flagged when another field of the file normalizes the same."""
    headers = header_rows(landed(spark, data_dir)).withColumn("normalized", snake("raw_name"))
    same = Window.partitionBy("path", "normalized")
    return headers.select("path", "position", "raw_name", "normalized",
                          (F.count(F.lit(1)).over(same) > 1).alias("collides"))


# Candidate column names per key role, in priority order.
KEY_CANDIDATES = {
    "country_column": ["iso3", "iso_code", "country_code", "country", "country_name", "location"],
    "year_column": ["year", "observation_year", "reference_year", "target_year"],
    "month_column": ["month", "month_number", "observation_month", "reference_month", "target_month"],
    "date_column": ["date", "event_date", "observation_date", "reference_date", "target_date",
                    "forecast_target_month"],
}


def key_columns(headers: DataFrame, path_col: str = "path") -> DataFrame:
    """Per table: its country, year, month and date column by candidate priority (original spelling)."""
    spark = headers.sparkSession
    cands = spark.createDataFrame(
        [(role, name, i) for role, names in KEY_CANDIDATES.items() for i, name in enumerate(names)],
        "role string, candidate string, priority int")
    # The candidate table is a fixed list of 21 names: a bounded broadcast.
    matched = headers.join(F.broadcast(cands), F.lower(F.trim("raw_name")) == F.col("candidate"))
    picks = matched.groupBy(path_col).agg(*[
        F.min_by(F.when(F.col("role") == role, F.col("raw_name")),
                 F.when(F.col("role") == role, F.struct("priority", "position"))).alias(role)
        for role in KEY_CANDIDATES])
    paths = headers.select(path_col).distinct()
    return paths.join(picks, path_col, "left").select(path_col, *KEY_CANDIDATES)


def key_column_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_columns(header_rows(landed(spark, data_dir)))


def sheet_rows(files: DataFrame) -> DataFrame:
    """Sheet names of every workbook in order, or one error row for an unreadable file."""
    return _xlsx_files(files).mapInArrow(decoders.workbook_sheets, decoders.SHEETS_SCHEMA)


def workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet_rows(landed(spark, data_dir))


def decoded_rows(files: DataFrame) -> DataFrame:
    """Every stored row of every sheet of every readable workbook, as cell texts."""
    return _xlsx_files(files).mapInArrow(decoders.workbook_rows, decoders.ROWS_SCHEMA)


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_rows(landed(spark, data_dir))


def csv_cells(files: DataFrame) -> DataFrame:
    """Every data record of every non-empty, non-pointer CSV file, in long form (one row per cell)."""
    return _csv_files(files).mapInArrow(decoders.csv_cells, decoders.CSV_SCHEMA)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_cells(landed(spark, data_dir))


def write_landed_checksums(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the landed CSV checksums as a table and as one JSON array document sorted by path."""
    from .sinks import write_parquet

    sums = landed_checksums(spark, data_dir)
    write_parquet(sums, f"{out}/table")
    write_json_array(spark.read.parquet(f"{out}/table"), "path", f"{out}/json")
    return spark.read.parquet(f"{out}/table")
