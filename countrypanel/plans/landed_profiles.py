"""Profiling landed CSV files from their own content.

Executors read each file record by record and send on small profiles of parts of it, which Spark adds up. What is wrong
with a file shows while it is read, possibly after much of it went well; it then counts as unreadable as a whole, and all
other files are profiled as usual.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import snake_name
from ..session import run_dir
from ..sources import decoders, landed
from ..sources.sinks import write_parquet
from . import inventory
from . import silver as s

# Records after which a part's profile is sent on.
PART_RECORDS = 50_000

WHOLE_NUMBER = re.compile(r"\s*([+-]?[0-9]+)(\.0*)?\s*")

KEY = "struct<country: string, year: string, month: string, records: long>"
PART_SCHEMA = ("path string, read_status string, column_count long, country_column string, year_column string, month_column string, "
               f"date_column string, row_count long, minimum_year long, maximum_year long, keys array<{KEY}>")


def strict_records(content: bytes) -> Iterator[list[str]]:
    """CSV records that are not blank; raises for text that is not UTF-8 and for a file that ends inside a quoted field."""
    csv.field_size_limit(sys.maxsize)
    end = "\0end of file\0"
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    record = None
    # a line of our own after the last one is read as a record only if no quoted field is open
    for record in csv.reader(chain(lines, [end])):
        if record and record != [end]:
            yield record
    if record != [end]:
        raise ValueError("the file ends inside a quoted field")


def whole_number(text: str | None) -> int | None:
    found = WHOLE_NUMBER.fullmatch(text or "")
    value = int(found[1]) if found and len(found[1]) < 20 else None
    return value if value is not None and -(1 << 63) <= value < 1 << 63 else None


def file_parts(content: bytes) -> Iterator[dict]:
    """Profiles of parts of a CSV file, to be added up; the last one says if the file could be read to its end."""
    if decoders.is_lfs_pointer(content):
        yield {"read_status": "lfs_pointer"}
        return
    if not content:
        yield {"read_status": "error"}
        return
    try:
        records = strict_records(content)
        header = [name.strip() for name in next(records, [])]
        columns = inventory.infer_key_columns(header)
        known = {"column_count": len(header), **columns}
        places = [header.index(columns[c]) if columns[c] is not None else None for c in ("country_column", "year_column", "month_column")]
        rows, years, keys = 0, [], Counter()

        def part() -> dict:
            listed = [dict(zip(("country", "year", "month"), key), records=n) for key, n in keys.items()]
            return {**known, "row_count": rows, "minimum_year": min(years, default=None), "maximum_year": max(years, default=None), "keys": listed}

        for record in records:
            key = tuple(None if at is None or at >= len(record) or record[at] in decoders.NULL_TOKENS else record[at] for at in places)
            rows += 1
            if (year := whole_number(key[1])) is not None:
                years = [min(years[0], year), max(years[1], year)] if years else [year, year]
            if None not in places:
                keys[key] += 1
            if rows == PART_RECORDS:
                yield part()
                rows, years, keys = 0, [], Counter()
        yield part()
    except (ValueError, csv.Error):  # text that is no UTF-8 is a ValueError too
        yield {"read_status": "error"}


def profiled_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in PART_SCHEMA.split(", ")[:10]]
    texts = {"path", "read_status", "country_column", "year_column", "month_column", "date_column"}
    key = pa.struct([("country", pa.string()), ("year", pa.string()), ("month", pa.string()), ("records", pa.int64())])
    schema = pa.schema([*((n, pa.string() if n in texts else pa.int64()) for n in names), ("keys", pa.list_(key))])
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            for part in file_parts(content.as_py() or b""):
                yield pa.RecordBatch.from_pylist([{"path": path.as_py(), **part}], schema=schema)


def write_landed_inventory(files: DataFrame, out: str) -> tuple[str, str]:
    """Write a profile of every landed CSV file and the findings with severity and message; returns both folders."""
    spark = files.sparkSession
    csvs = files.where(F.col("file_name").endswith(".csv"))
    write_parquet(csvs.select("path", "content").mapInArrow(profiled_parts, PART_SCHEMA), f"{out}/parts")
    parts = spark.read.parquet(f"{out}/parts")
    repeated = (parts.select("path", F.explode("keys").alias("k")).groupBy("path", "k.country", "k.year", "k.month").agg(F.sum("k.records").alias("records"))
                .groupBy("path").agg(F.sum(F.col("records") - 1).alias("repeats")))
    first = ["column_count", "country_column", "year_column", "month_column", "date_column"]
    whole = parts.groupBy("path").agg(
        # every part of a file has the same columns; one that failed says so in a part of its own
        F.coalesce(F.max("read_status"), F.lit("ok")).alias("read_status"), F.sum("row_count").alias("row_count"), *(F.max(c).alias(c) for c in first),
        F.min("minimum_year").alias("minimum_year"), F.max("maximum_year").alias("maximum_year"))
    full_key = F.col("country_column").isNotNull() & F.col("year_column").isNotNull() & F.col("month_column").isNotNull()
    counted = whole.join(repeated, "path", "left").withColumn("duplicate_key_rows", F.when(full_key, F.coalesce("repeats", F.lit(0))))
    measures = ["row_count", *first, "minimum_year", "maximum_year", "duplicate_key_rows"]
    stem = F.regexp_replace("file_name", r"\.[^.]*$", "")
    metadata = landed.snake("stem").isin([snake_name(name) for name in s.METADATA_DATASETS])
    role = F.when(metadata, inventory.METADATA).otherwise(inventory.FEATURE_CANDIDATE)
    profiles = (csvs.select("path", stem.alias("stem")).join(counted, "path")
                .select("path", role.alias("dataset_role"), "read_status", *(F.when(F.col("read_status") == "ok", F.col(c)).alias(c) for c in measures)))
    write_parquet(profiles, f"{out}/files")
    findings = inventory.findings_report(spark.read.parquet(f"{out}/files").withColumnRenamed("path", "file_name")).withColumnRenamed("file_name", "path")
    write_parquet(findings, f"{out}/findings")
    return f"{out}/files", f"{out}/findings"


def landed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landed CSV file, write the reports, and list each file with the checks it fails."""
    files, findings = write_landed_inventory(landed.landed(spark, data_dir), run_dir(spark, "landed_inventory"))
    checks = spark.read.parquet(findings).groupBy("path").agg(F.sort_array(F.collect_set("check")).alias("findings"))
    found = spark.read.parquet(files).join(checks, "path", "left")
    return found.select("path", "dataset_role", "read_status", "row_count", "column_count", "country_column", "year_column", "month_column",
                        "minimum_year", "maximum_year", "duplicate_key_rows", F.coalesce("findings", F.array().cast("array<string>")).alias("findings"))
