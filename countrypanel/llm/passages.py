"""Removal of passages that repeat across documents.

A span is a run of consecutive sentences: from each sentence on, the fewest that are at least ``SENTENCES`` and hold
at least ``WORDS`` words. A sentence of ``LONG`` words or more is a passage by itself too. Spans are hashed and matched
over the whole corpus; every sentence in a span that has stood earlier (in the order of keys, then of places) is cut
out, so the first copy stays.

Passages of ``RUN`` words or more are found wherever they begin and end, also within sentences. Of every ``WINDOW``
runs of ``GRAM`` words the one with the least hash is an anchor, so equal passages have equal anchors. The words on both
sides of an anchor are compared with those around its first copy, and all that are shared are cut.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import small_batches, steps, strings, table, written
from .tokens import MIX, KeyFilter, Tokens, byte_kinds

SENTENCES = 2
WORDS = 20
LONG = 40
RUN, GRAM = 50, 25
# A passage of RUN words holds this many runs of GRAM words; no two anchors in it are further apart.
WINDOW = RUN - GRAM + 1
# Parts into which the places of one span are split, so that a passage found everywhere is no single task's work.
PARTS = 64
# A sentence with the white space after it; lines end sentences too.
SENTENCE = re.compile(r"[^\n]*?(?:[.!?。！？]+[\"'”’»)\]]*(?:\s+|$)|\n\s*|$)")

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A word that ends a sentence, and white space, of which line ends part sentences.
CLOSING = "[.!?。！？][\"'”’»)\\]]*$"
KINDS = byte_kinds(b" \t\x0b\x0c\r", b"\n")


def sentences(text: str) -> list[str]:
    """The text's sentences; joined, they are the text."""
    return [s for s in SENTENCE.findall(text) if s]


class Marked:
    """Word hashes of many texts with the text each word stands in, and where sentences end."""

    def __init__(self, texts: pa.Array):
        found = Tokens(texts, KINDS)
        self.words, self.doc = found.hashes()[found.codes], found.doc
        # a word ends a sentence by its own end, or if a line or the text ends after it
        closing = np.asarray(pc.match_substring_regex(found.distinct.cast(pa.large_string()), CLOSING))
        last = closing[found.codes]
        last[np.flatnonzero(np.diff(found.piece))] = True
        last[-1:] = True
        self.ends = np.flatnonzero(last) + 1
        self.edges = np.searchsorted(self.doc, np.arange(len(texts) + 1))


def spans(marked: Marked, least: int = SENTENCES, words: int = WORDS, long: int = LONG) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first word, number of words) of each run of sentences, on words in lower case; places count over all texts."""
    ends = marked.ends
    starts = np.append(0, ends[:-1]) if len(ends) else ends
    # from each sentence on, the fewest that hold enough words and are enough sentences
    last = np.maximum(np.searchsorted(ends, starts + words), np.arange(len(ends)) + least - 1)
    inside = last < len(ends)
    first, end = starts[inside], ends[last[inside]]
    whole = marked.doc[first] == marked.doc[end - 1]
    alone = ends - starts >= long
    first, end = np.append(first[whole], starts[alone]), np.append(end[whole], ends[alone])
    # hashes of all beginnings give that of every run
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(marked.words), MIX)), dtype=np.uint64)
    begun = np.append(np.uint64(0), np.cumsum(marked.words * powers[:-1], dtype=np.uint64))
    inverse = np.uint64(pow(int(MIX), -1, 1 << 64))
    back = np.cumprod(np.append(np.uint64(1), np.full(len(marked.words), inverse)), dtype=np.uint64)
    value = (begun[end] - begun[first]) * back[first] + (end - first).astype(np.uint64)
    return value ^ value >> np.uint64(31), first, end - first


def least_places(values: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` (up to 64) values, the place of its least one.

    The last six bits of a value give way to those of its place. Each run is the end of one block and the start of the
    next, whose least values so far are known from both sides.
    """
    place = np.arange(len(values), dtype=np.uint64)
    low = np.uint64(63)
    keys = np.full(-(-len(values) // window) * window, np.iinfo(np.uint64).max)
    keys[:len(values)] = values & ~low | place & low
    blocks = keys.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    runs = len(values) - window + 1
    least = np.minimum(behind[:runs], ahead[window - 1:window - 1 + runs])
    return (place[:runs] + ((least - place[:runs]) & low)).astype(np.int64)


def anchors(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of the anchors of all texts, from the hash and the text of every word; places count over all texts."""
    starts = len(words) - RUN + 1
    if starts < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.zeros(len(words) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(grams)]
    least = least_places(grams, WINDOW)
    chosen = np.unique(least[doc[:starts] == doc[RUN - 1:]])
    text, span = doc[chosen], grams[chosen]
    block = (chosen - np.searchsorted(doc, text)) // GRAM
    # where few words repeat over and over, one anchor in GRAM words is enough
    new = np.ones(len(chosen), bool)
    new[1:] = (span[1:] != span[:-1]) | (text[1:] != text[:-1]) | (block[1:] != block[:-1])
    return span[new], chosen[new]


def sides(words: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per anchor, short hashes of the ``WINDOW`` words before it, nearest first, and after it; 0 beyond the text.

    Two different words look alike once in 65,536 cases, and a cut then takes one word more.
    """
    short = np.maximum(words & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
    step = np.arange(WINDOW)
    near = at[:, None] + np.concatenate([-1 - step, GRAM + step])
    inside = near.clip(0, max(0, len(words) - 1))
    return np.where((inside == near) & (doc[inside] == doc[at][:, None]), short[inside], np.uint16(0))


def span_rows(marked: Marked, known: KeyFilter | None = None) -> tuple[np.ndarray, ...]:
    """(hash, first word, number of words) of all spans and anchors, or of those whose hash is ``known``; 0 words for anchors."""
    value, at, number = spans(marked)
    anchor, word = anchors(marked.words, marked.doc)
    value, at, number = np.append(value, anchor), np.append(at, word), np.append(number, np.zeros(len(word), np.int64))
    kept = known.among(value) if known else slice(None)
    return value[kept], at[kept], number[kept]


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans that stood earlier: ``key`` and ``content`` of their text, the first word ``at`` and the ``number`` of words.

    For anchors the number is 0 and ``around`` holds the ``sides`` of the first copy. Texts are read
    three times: to count hashes, to find the first place of those that repeat, and to find the later ones.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.where(F.col(f"`{key}`").isNotNull() & (F.length(f"`{text}`") > 0)).select(
        F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("content"), F.col(f"`{text}`").alias("text"))
    small_batches(docs.sparkSession)

    def counted(batches):
        for batch in steps(batches, "text"):
            value, places = np.unique(span_rows(Marked(strings(batch.column("text"))))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(places)], names=["span", "places"])

    repeated = written(texts.select("text").mapInArrow(counted, "span long, places long")
                      .groupBy("span").agg(F.sum("places").alias("places")).where("places > 1").select("span"), "repeated_spans")
    known = KeyFilter(repeated, "span")

    def located(with_sides: bool):
        def run(batches):
            for batch in steps(batches, "text"):
                marked = Marked(strings(batch.column("text")))
                value, at, number = span_rows(marked, known)
                row = marked.doc[at]
                columns = {**{c: batch.column(c).take(pa.array(row)) for c in ("key", "content")}, "span": pa.array(value.view(np.int64)),
                           "at": pa.array((at - marked.edges[row]).astype(np.int32)), "number": pa.array(number.astype(np.int32))}
                if with_sides:
                    anchor = np.flatnonzero(number == 0)
                    near = np.ascontiguousarray(sides(marked.words, marked.doc, at[anchor]))
                    near = pa.Array.from_buffers(pa.binary(4 * WINDOW), len(anchor), [None, pa.py_buffer(near)]).cast(pa.binary())
                    columns["around"] = near.take(pa.array(np.cumsum(number == 0) - 1, mask=number > 0))
                yield pa.RecordBatch.from_pydict(columns)

        schema = f"key {kind}, content long, span long, at int, number int" + (", around binary" if with_sides else "")
        return texts.mapInArrow(run, schema).withColumn("part", F.pmod(F.hash("key", "content", "at"), F.lit(PARTS)))

    # the parts a span occurs in are the bits of one number, so its first place is sent to those alone
    place = F.struct("key", "content", "at")
    first = written(located(True).groupBy("span").agg(F.min(F.struct("key", "content", "at", "around")).alias("first"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts")), "first_places")
    sent = first.select("span", F.struct("first.key", "first.content", "first.at").alias("first"), F.col("first.around").alias("around"),
                        F.explode(F.expr(f"filter(sequence(0, {PARTS - 1}), i -> getbit(parts, i) = 1)")).alias("part"))
    return located(False).join(sent, ["span", "part"]).where(place != F.col("first")).select("key", "content", "at", "number", "around")


def cut(text: str, at: list[int], number: list[int], around: list[bytes | None]) -> tuple[str, int]:
    """The text without the given spans and what its anchors share with first copies; the number of sentences cut or shortened."""
    places = np.array([m.span() for m in WORD.finditer(text)], np.int64).reshape(-1, 2)
    sentence = np.searchsorted(np.cumsum([len(s) for s in sentences(text)]), places[:, 0], "right")
    at, number = np.array(at, np.int64), np.array(number, np.int64)
    change = np.zeros(len(places) + 1, np.int64)
    np.add.at(change, at[number > 0], 1)
    np.add.at(change, (at + number)[number > 0], -1)
    out = np.cumsum(change)[:-1] > 0
    if (number == 0).any():
        marked, at = Marked(pa.array([text], pa.large_string())), at[number == 0]
        there = np.frombuffer(b"".join(a for a in around if a is not None), np.uint16).reshape(-1, 2, WINDOW)
        here = sides(marked.words, marked.doc, at).reshape(-1, 2, WINDOW)
        before, after = np.cumprod((here == there) & (here > 0), axis=2).sum(2).T
        for start, end in zip(at - before, at + GRAM + after):
            if end - start >= RUN:
                out[start:end] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[0], out, [0]])))
    left, done = [], 0
    for first, end in edges.reshape(-1, 2).tolist():
        start, stop = places[first, 0], places[end, 0] if end < len(places) else len(text)
        lead = places[first - 1, 1] if first else 0
        # of the white space on both sides, the one that ends a line stays
        if first and "\n" in text[places[end - 1, 1]:stop] and "\n" not in text[lead:start]:
            start, stop = lead, places[end - 1, 1]
        left.append(text[done:start])
        done = stop
    return "".join([*left, text[done:]]).rstrip(), len(np.unique(sentence[out]))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "removed_sentences") -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut from the text, and the number of sentences cut or shortened.

    Null and empty texts and rows with a null key stay as they are. Different texts under one key are documents of their
    own; rows equal in key and text are one document and come out alike. An empty table stays empty.
    """
    gone = repeated_spans(docs, key, text).groupBy("key", "content").agg(F.collect_list(F.struct("at", "number", "around")).alias("gone"))

    @F.arrow_udf("text string, number int")
    def cut_text(texts: pa.Array, at: pa.Array, number: pa.Array, around: pa.Array) -> pa.Array:
        rows = [cut(t.as_py(), a.as_py(), n.as_py(), w.as_py()) if len(a) else ("", 0) for t, a, n, w in zip(texts, at, number, around)]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())], names=["text", "number"])

    gone = written(gone, "later_places")
    known = KeyFilter(gone.select("content").distinct(), "content")

    @F.arrow_udf("boolean")
    def touched(content: pa.Array) -> pa.Array:
        return pa.array(known.among(np.asarray(content).view(np.uint64)))

    own = F.col(f"row.`{text}`")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).withColumn("touched", touched(F.xxhash64(own)))
    # texts without a repeat are not sent anywhere
    joined = (rows.where("touched").join(gone, (F.col(f"row.`{key}`") == F.col("key")) & (F.xxhash64(own) == F.col("content")), "left")
              .select("row", "gone")
              .union(rows.where("not touched").select("row", F.lit(None).cast(gone.schema["gone"].dataType).alias("gone"))))
    hit = F.col("gone").isNotNull() & own.isNotNull()
    # texts without a repeat stay in the JVM: the function sees empty ones for them
    spans_of = (F.when(hit, F.col(f"gone.{c}")).otherwise(F.array().cast(f"array<{t}>")) for c, t in (("at", "int"), ("number", "int"), ("around", "binary")))
    new = cut_text(F.when(hit, own).otherwise(""), *spans_of)
    found, changed = joined.select("row", new.alias("new")), F.col("new.number") > 0
    return found.select(*(F.when(changed, F.col("new.text")).otherwise(F.col(f"row.`{c}`")).alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns),
                        F.col("new.number").alias(removed))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document or place holds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs)
