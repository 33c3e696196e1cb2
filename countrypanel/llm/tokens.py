"""Words of many texts at once, by byte kinds, and a filter for hashed keys that fits into a worker's memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import LOWER_ASCII

# Kinds of bytes: part of a word, between words, and between words of which no phrase holds both.
WORD, GAP, BREAK = 0, 1, 2

MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """The kind of every byte; all bytes that are neither gaps nor breaks are parts of words."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


class Tokens:
    """The lower-cased (A-Z) words of many texts: ``codes`` into ``distinct``, each word's text and its piece."""

    def __init__(self, texts: pa.Array, kinds: np.ndarray):
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        start, end = int(offsets[0]), int(offsets[-1])
        data = np.frombuffer(texts.buffers()[2], np.uint8)[start:end] if end > start else np.zeros(0, np.uint8)
        kind = kinds[data]
        inside = kind == WORD
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        # a text that begins with a word begins a new one, whatever the text before it ends with
        begins = np.minimum(offsets[:-1] - start, max(len(data) - 1, 0))[np.diff(offsets) > 0]
        first[begins] = inside[begins]
        places = np.flatnonzero(first)
        letters = np.frombuffer(LOWER_ASCII, np.uint8)[data[inside]]
        edges = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        self.distinct, self.codes = coded.dictionary, np.asarray(coded.indices).astype(np.int64)
        self.texts, self.doc = len(texts), np.searchsorted(offsets[1:] - start, places, "right")
        self.piece = self.doc + np.searchsorted(np.flatnonzero(kind == BREAK), places)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every distinct word."""
        from xxhash import xxh64_intdigest

        return np.fromiter(map(xxh64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))


class KeyFilter:
    """Tells of 64-bit keys whether they may be among those of a table; it never misses one that is.

    Its size follows the number of keys up to ``MOST_BITS``. Beyond that it lets more other keys pass, so callers
    match what passes exactly and only their speed depends on it.
    """

    MOST_BITS = 1 << 27

    def __init__(self, keys: DataFrame, column: str):
        count = keys.count()
        self.bits = min(self.MOST_BITS, 1 << (16 * count + 1024).bit_length())
        slot = F.col(column).bitwiseAND(F.lit(self.bits - 1))
        filled = keys.select(slot.alias("slot")).selectExpr("slot div 64 at", "shiftleft(1L, cast(slot % 64 as int)) bit")
        rows = filled.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.table = np.zeros(self.bits // 64, np.uint64)
        self.table[np.asarray(rows["at"])] = np.asarray(rows["bits"]).view(np.uint64)

    def among(self, keys: np.ndarray) -> np.ndarray:
        slot = keys & np.uint64(self.bits - 1)
        return (self.table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
