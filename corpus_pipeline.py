"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read again by the next: low-quality texts go, near-duplicates go but for one,
repeated passages are cut, sources are mixed to target weights, and what is left is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countrypanel.llm import mixing, packing, passages, quality, simhash
from countrypanel.llm.text import table
from countrypanel.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not."""
    judged = quality.judge(docs, docs.columns, name="_quality")
    return judged.where("_quality.kept").drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest ``doc_id``; rows without an id stay.

    Groups are of rows, so different texts under one id stay apart and each that is no copy is kept.
    """
    content = F.xxhash64("text")
    numbered = docs.where("doc_id is not null").select(F.monotonically_increasing_id().alias("_row"), "doc_id", content.alias("_content"), "text")
    rows = simhash.near_duplicates(numbered, key="_row", carry=("doc_id", "_content"))
    kept = (rows.groupBy("component", "doc_id", "_content").agg(F.count("*").alias("_rows"))
            .groupBy("component").agg(F.min(F.struct("doc_id", "_content", "_rows")).alias("_first")))
    this = (F.col("doc_id") == F.col("_first.doc_id")) & (content == F.col("_first._content"))
    found = docs.join(kept.where("_first._rows = 1"), this, "left_semi")
    repeated = docs.join(kept.where("_first._rows > 1"), this, "left_semi").dropDuplicates(["doc_id", "text"])
    return found.union(repeated).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those of which no word is left go."""
    left = passages.without_repeats(docs, removed="_cut")
    left = left.where((F.col("_cut") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("_cut") > 0, size).otherwise(F.col("n_chars")))
    return left.drop("_cut")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; rows that share a ``doc_id`` are taken alike."""
    times = mixing.mix(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("repeats").cast("int").alias("_times"))
    taken = docs.join(times.where("_times > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's output stays in a new folder of this run."""
    docs, folder = table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
