"""Phrases of several words that stand together far more often than apart, per language.

Each task indexes its share of the texts: word numbers in the order of their following words, with the word before each
place (the Burrows-Wheeler transform), for the text and for the reversed text. A phrase is an interval of either order,
and one step finds the intervals of all phrases that are a word longer. Only what is counted leaves the task, and Spark
adds the counts of all tasks.

The texts are read twice. The first pass counts hashed words and pairs, so that the second extends and sends only
phrases whose parts may be frequent enough. All figures come from the second pass, which counts the phrases themselves.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import ranges, small_batches, stored, strings, table
from .tokens import MIX, KeyFilter, Tokens, byte_kinds

LEAST = 10
LONGEST = 3
TOP = 2000
# A phrase goes if a longer one makes up this percentage of its places.
INSIDE = 50
NO_LANGUAGE = "und"

# Phrases end at these characters.
KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")

# Bytes of text that one index covers; a longer text is still taken whole.
SHARD_BYTES = 8 << 20
# First rankings of a language are spread over this many groups.
RANK_GROUPS = 64


class Order:
    """All places of a text in the order of the ``depth`` symbols that start there, with the symbol before each."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.size, width = len(ids), max(1, int(ids.max()).bit_length())
        columns, fit = [], max(1, 63 // width)
        for start in range(0, depth, fit):
            key = np.zeros(len(ids), np.int64)
            for step in range(start, min(depth, start + fit)):
                key = key << width | np.roll(ids, -step)
            columns.append(key)
        order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
        self.before = ids[order - 1]
        self.sorted = np.sort(self.before * self.size + np.arange(self.size))

    def first(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the places start that hold ``symbol`` and then what starts at ``row``."""
        return np.searchsorted(self.sorted, symbol * self.size + row)


class Intervals:
    """Phrases as rows of symbols, the start of each in both orders, and their number of places."""

    def __init__(self, words: np.ndarray, starts: tuple[np.ndarray, np.ndarray], count: np.ndarray):
        self.words, self.starts, self.count = words, starts, count

    def where(self, kept: np.ndarray) -> Intervals:
        return Intervals(self.words[kept], (self.starts[0][kept], self.starts[1][kept]), self.count[kept])


class PhraseIndex:
    """An index of word numbers from 1 on; 0 stands between pieces and at the end."""

    def __init__(self, ids: np.ndarray, longest: int):
        self.ids, self.longest, self.symbols = ids, longest, int(ids.max()) + 1

    @cached_property
    def forward(self) -> Order:
        return Order(self.ids, self.longest)

    @cached_property
    def backward(self) -> Order:
        return Order(self.ids[::-1], self.longest)

    def words(self) -> Intervals:
        count = np.bincount(self.ids, minlength=self.symbols)
        start = np.cumsum(count) - count
        return Intervals(np.arange(self.symbols)[:, None], (start, start), count).where(np.arange(self.symbols) > 0)

    def extended(self, phrases: Intervals, left: bool) -> Intervals:
        """All phrases with one more word, on the left or on the right."""
        order = self.forward if left else self.backward
        here, there = phrases.starts if left else phrases.starts[::-1]
        symbol = order.before[ranges(here, phrases.count)]
        pairs, count = np.unique(np.repeat(np.arange(len(here)), phrases.count) * self.symbols + symbol, return_counts=True)
        parent, symbol = np.divmod(pairs, self.symbols)
        earlier = np.cumsum(count) - count
        # in the other order the new word comes last, so smaller words of the same phrase stand before it
        beside = there[parent] + earlier - earlier[np.searchsorted(parent, parent)]
        starts = order.first(symbol, here[parent]), beside
        words = phrases.words[parent], symbol[:, None]
        return Intervals(np.hstack(words[::-1] if left else words), starts if left else starts[::-1], count).where(symbol > 0)


def shards(batches, size: int = SHARD_BYTES):
    """(language, Tokens, PhraseIndex input) of the texts of a task, in shares of about ``size`` bytes."""
    held, held_bytes = [], 0

    def split():
        rows = pa.Table.from_batches(held).combine_chunks()
        for language in pc.unique(rows["lang"]).to_pylist():
            texts = strings(rows.filter(pc.equal(rows["lang"], language))["text"].combine_chunks())
            words = Tokens(texts, KINDS)
            if len(words.codes):
                # word numbers with a 0 wherever the next word belongs to another piece
                breaks = np.append(np.flatnonzero(np.diff(words.piece)) + 1, len(words.codes))
                yield language, words, np.insert(words.codes + 1, breaks, 0)

    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield from split()
            held, held_bytes = [], 0
            pa.default_memory_pool().release_unused()
    if held:
        yield from split()


def phrase_keys(language: str, hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A 64-bit key of every row of word numbers, different between languages."""
    from xxhash import xxh64_intdigest

    keys = np.full(len(words), xxh64_intdigest(language), np.uint64)
    for column in words.T:
        keys = keys * MIX + hashes[column - 1]
    return keys


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases up to ``longest`` words that occur ``least`` times or more.

    A row with a null phrase per language counts all its words.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(f"`{text}`").alias("text"))

    def hashed(batches):
        for language, words, ids in shards(batches):
            index, hashes = PhraseIndex(ids, 2), words.hashes()
            single = index.words()
            for found in (single, index.extended(single, left=True)):
                yield pa.RecordBatch.from_arrays([pa.array(phrase_keys(language, hashes, found.words).view(np.int64)), pa.array(found.count)],
                                                 names=["key", "count"])

    frequent = stored(texts.mapInArrow(hashed, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
                      .where(F.col("count") >= least).select("key"))
    known = KeyFilter(frequent, "key")

    def counted(batches):
        for language, words, ids in shards(batches):
            index, hashes, distinct = PhraseIndex(ids, longest), words.hashes(), words.distinct.cast(pa.large_string())
            yield pa.RecordBatch.from_pydict({"lang": [language], "phrase": pa.array([None], pa.string()), "count": [len(words.codes)]})
            found = index.words()
            for size in range(1, longest + 1):
                if size > 1:
                    found = index.extended(found, left=size == 2)
                # a phrase is no more frequent than its last words, of which its other words are known already
                found = found.where(known.among(phrase_keys(language, hashes, found.words[:, -2:])))
                phrase = pc.binary_join_element_wise(*(distinct.take(pa.array(column - 1)) for column in found.words.T), pa.scalar(" ", distinct.type)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([language]).take(pa.array(np.zeros(len(phrase), np.int64))), phrase, pa.array(found.count)],
                                                 names=["lang", "phrase", "count"])

    counts = texts.mapInArrow(counted, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return stored(counts.where(F.col("phrase").isNull() | (F.col("count") >= least)))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST,
                 inside: int = INSIDE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most, with their counts.

    A phrase is cut after every word but the last; its score is the lowest of ``1000000 * a * a / (l * r)``, rounded
    down, where ``a``, ``l`` and ``r`` are the places of the phrase and of both parts. Phrases that stand mostly within
    a longer one are left out. Null texts are empty, a null language is ``und``, repeated rows count each time, and an
    empty table gives no phrases.
    """
    counts = phrase_counts(docs, text, lang, least, longest).withColumn("words", F.split("phrase", " "))
    phrases = counts.where("size(words) > 1").withColumnRenamed("count", "a")
    part = counts.where("phrase is not null").select("lang", "phrase", "count")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') first", "array_join(slice(words, k + 1, size(words)), ' ') rest")
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
              .join(part.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
              # decimals of 38 digits hold these products exactly
              .withColumn("score", F.expr("(cast(a as decimal(19)) * cast(a as decimal(19)) * 1000000) div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # every phrase of two words or more that a longer one holds, with the most frequent longer one
    held = (phrases.select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("n")).where("size(words) > 2")
            .select("lang", "a", "words", "n", F.explode(F.expr("sequence(1, size(words) - n + 1)")).alias("start"))
            .selectExpr("lang", "array_join(slice(words, start, n), ' ') phrase", "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = scored.join(held, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {inside} * a")
    found = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANK_GROUPS))).orderBy(*best)
    ranked = (found.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top))
    total = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in the documents of each language."""
    return collocations(table(spark, data_dir, "documents"))
