"""Benchmark passages in training documents.

Every run of ``WINDOW`` words of a benchmark item is searched for, word for word. A window can only stand where its
rarest run of ``GRAM`` words stands, so that one alone is joined with the places of the documents; how rare each is, is
counted over all documents first. At each place the words around it are then compared with the window's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import ranges, small_batches, steps, stored, strings, table
from .tokens import MIX, KeyFilter, Tokens, byte_kinds

WINDOW = 10
GRAM = 3

# Words are runs of digits, letters and all characters beyond ASCII.
KINDS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalnum()))

PLACE = "struct<gram: long, at: int, before: string, onward: string>"


class Runs:
    """Hashes of all runs of up to ``GRAM`` words in many texts."""

    def __init__(self, texts: pa.Array):
        self.words = Tokens(texts, KINDS)
        self.hashes = self.words.hashes()[self.words.codes] if len(self.words.codes) else np.zeros(0, np.uint64)
        # the first word of each text, and of the text after it
        self.edges = np.searchsorted(self.words.doc, np.arange(self.words.texts + 1))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``size`` words within one text."""
        number = max(0, len(self.hashes) - size + 1)
        keys = np.full(number, size, np.uint64)
        for step in range(size):
            keys = keys * MIX + self.hashes[step:step + number]
        at = np.flatnonzero(self.words.doc[:number] == self.words.doc[size - 1:])
        return at, keys[at]

    def joined(self, start: np.ndarray, end: np.ndarray, lead: bool) -> pa.Array:
        """The words from ``start`` up to ``end``, each with a space before it (``lead``) or after it."""
        spaced = self.words.distinct.cast(pa.large_string())
        space = pa.scalar(" ", spaced.type)
        spaced = pc.binary_join_element_wise(*((space, spaced) if lead else (spaced, space)), pa.scalar("", spaced.type))
        length = np.maximum(0, end - start)
        lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(length)), spaced.take(pa.array(self.words.codes[ranges(start, length)])))
        return pc.binary_join(lists, pa.scalar("", spaced.type)).cast(pa.string())


def item_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """``item``, the ``window`` text, its ``length`` in words and the hashes of its ``grams``, for all windows of all items."""
    kind = items.schema[key].dataType.simpleString()

    def cut(batches):
        for batch in steps(batches, "text"):
            runs = Runs(strings(batch.column("text")))
            count = np.diff(runs.edges)
            # an item shorter than a window is one by itself
            length = np.minimum(count, window)
            number = np.where(count > 0, count - length + 1, 0)
            item = np.repeat(np.arange(len(count)), number)
            start, length = ranges(runs.edges[:-1], number), length[item]
            keys = np.zeros((GRAM + 1, len(runs.hashes)), np.uint64)
            for size in range(1, GRAM + 1):
                at, hashes = runs.grams(size)
                keys[size, at] = hashes
            size = np.minimum(length, GRAM)
            inside = length - size + 1
            grams = keys[np.repeat(size, inside), ranges(start, inside)].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(item)), runs.joined(start, start + length, lead=False), pa.array(length.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(inside)).astype(np.int32)), pa.array(grams))],
                names=["item", "window", "length", "grams"])

    return items.select(F.col(f"`{key}`").alias("item"), F.col(f"`{text}`").alias("text")).mapInArrow(
        cut, f"item {kind}, window string, length int, grams array<long>")


def rarest_grams(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Each of the ``windows`` that can occur, with the ``gram`` in it that the documents hold least often, and its ``place`` there."""
    grams = windows.select("id", F.posexplode("grams").alias("place", "gram"))
    known = KeyFilter(stored(grams.select("gram").distinct()), "gram")

    def counted(batches):
        for batch in steps(batches, "text"):
            runs = Runs(strings(batch.column("text")))
            keys = np.concatenate([runs.grams(size)[1] for size in sizes])
            keys, count = np.unique(keys[known.among(keys)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(count)], names=["gram", "count"])

    frequency = docs.mapInArrow(counted, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
    chosen = (grams.join(frequency, "gram", "left").groupBy("id")
              .agg(F.min(F.struct("count", "gram", "place")).alias("rarest"), F.count_if(F.col("count").isNull()).alias("missing"))
              # a window with a run that no document holds stands nowhere
              .where("missing = 0"))
    return windows.join(chosen, "id").selectExpr("id", "window", "length", "rarest.gram", "rarest.place")


def overlaps(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
             item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: its words, those inside a passage of an item, and the items that such passages come from.

    A passage is a run of ``window`` words of an item, or a whole shorter item; an item without words has none. Rows that
    repeat a document's or an item's key count by themselves; an item without a key hits words but is not among the
    items. Null and empty texts have no words. Without items nothing is hit; an empty table stays empty.
    """
    spark = docs.sparkSession
    small_batches(spark)
    cut = stored(item_windows(items, item_key, item_text, window))
    windows = stored(cut.groupBy("window", "length").agg(F.first("grams").alias("grams")).withColumn("id", F.monotonically_increasing_id()))
    sizes = [r["size"] for r in windows.select(F.least("length", F.lit(GRAM)).alias("size")).distinct().collect()] or [GRAM]
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rarest = stored(rarest_grams(texts.select("text"), windows, sizes))
    known = KeyFilter(rarest, "gram")
    kind = docs.schema[key].dataType.simpleString()

    def searched(batches):
        for batch in steps(batches, "text"):
            runs = Runs(strings(batch.column("text")))
            at, keys = (np.concatenate(x) for x in zip(*(runs.grams(size) for size in sizes)))
            found = known.among(keys)
            order = np.argsort(at[found], kind="stable")
            at, keys = at[found][order], keys[found][order]
            doc = runs.words.doc[at]
            first, end = runs.edges[doc], runs.edges[doc + 1]
            places = pa.StructArray.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array((at - first).astype(np.int32)),
                 runs.joined(np.maximum(first, at - window), at, lead=True), runs.joined(at, np.minimum(end, at + window), lead=False)],
                names=["gram", "at", "before", "onward"])
            offsets = np.searchsorted(doc, np.arange(runs.words.texts + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.diff(runs.edges)), pa.ListArray.from_arrays(pa.array(offsets), places)],
                                             names=["key", "n_words", "places"])

    # rows get numbers of their own, since keys may repeat
    read = stored(texts.mapInArrow(searched, f"key {kind}, n_words long, places array<{PLACE}>").withColumn("row", F.monotonically_increasing_id()))
    parts = rarest.selectExpr("id", "gram", "length", "place", "substring_index(window, ' ', place) first",
                              "substring(window, length(substring_index(window, ' ', place)) + if(place > 0, 2, 1)) rest")
    parts = parts.withColumn("first", F.expr("if(place > 0, ' ' || first, '')"))
    same = (F.col("d.gram") == F.col("i.gram")) & F.endswith("before", "first") & F.startswith("onward", "rest")
    hits = stored(read.select("row", F.explode("places").alias("p")).select("row", "p.*").alias("d").join(parts.alias("i"), same)
                  .select("row", "id", "length", (F.col("at") - F.col("place")).alias("start")))
    # passages overlap, so each adds only the words beyond all earlier ones
    earlier = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max(F.col("start") + F.col("length")).over(earlier), F.lit(0))
    words = (hits.select("row", "start", "length").withColumn("reach", reach)
             .groupBy("row").agg(F.sum(F.expr("greatest(0, start + length - greatest(start, reach))")).alias("n_hit")))
    owners = cut.where("item is not null").join(windows.select("window", "id"), "window").select("id", F.col("item").cast("string").alias("item")).distinct()
    names = (hits.select("row", "id").distinct().join(owners, "id").groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    found = read.select("row", "key", "n_words").join(words, "row", "left").join(names, "row", "left")
    return found.select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and a digest of the items it comes from."""
    found = overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
