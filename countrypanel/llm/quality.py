"""Quality rules: how much of a text repeats itself.

Rolling hashes of several n-gram lengths, in numpy over many texts at once, find the word windows that occur again in
their text. A text is rejected when too large a share of its characters lies in repeated windows or repeated lines,
or when symbols are frequent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import Words, table, with_measures

# Largest share of characters inside windows of so many words that the text had before. One repeated line in a short
# text stays below it.
REPEATED_SHARE = dict.fromkeys(range(5, 11), 0.20)
# Largest share of characters inside lines that the text had before.
REPEATED_LINES_SHARE = 0.30
# Most symbols a word.
SYMBOLS_PER_WORD = 0.1
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# Odd multipliers, so that arithmetic modulo 2^64 loses nothing.
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, line_share double, "
          "ngram_shares array<double>, base_failed boolean, kept boolean")


def scatter(codes: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for each small code."""
    x = (codes.astype(np.uint64) + np.uint64(1)) * STEP
    x = (x ^ (x >> np.uint64(30))) * MIX
    return x ^ (x >> np.uint64(29))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether it stood earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` from one of the starts."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + width, size), -1)
    return np.cumsum(edge[:-1]) > 0


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines with a word that equal an earlier line, and the share of characters they hold."""
    lists = pc.split_pattern(texts, "\n")
    coded = lists.flatten().dictionary_encode()
    codes, doc = np.asarray(coded.indices), np.repeat(np.arange(len(texts)), np.diff(np.asarray(lists.offsets)))
    with_word = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary))) > 0
    chars = np.asarray(pc.utf8_length(coded.dictionary)).astype(np.int64)[codes]
    later = repeats(doc * len(with_word) + codes)[1] & with_word[codes]
    inside, whole = np.bincount(doc, later * chars, len(texts)), np.bincount(doc, chars, len(texts))
    return np.bincount(doc, later, len(texts)).astype(np.int64), inside / np.maximum(1, whole)


def measure(texts: pa.Array) -> list:
    words = Words(texts)
    n, size = words.count(), len(words.codes)
    chars = np.asarray(pc.utf8_length(words.distinct)).astype(np.int64)[words.codes]
    word_chars = words.count(weights=chars)
    dup_lines, line_share = repeated_lines(texts)

    one = scatter(words.codes)
    place, rolling, shares = np.arange(size), one ^ scatter(words.doc + (1 << 40)), []
    repeated = np.zeros(len(texts), np.int64)
    for width in range(2, max(REPEATED_SHARE) + 1):
        # a window can only repeat if the shorter one at its start does, so each length looks at what is left
        fits = place + width <= size
        place, rolling = place[fits], rolling[fits]
        fits = words.doc[place + width - 1] == words.doc[place]
        place = place[fits]
        rolling = rolling[fits] * STEP + one[place + width - 1]
        again, later = repeats(rolling)
        if width == 3:
            repeated = words.count(covered(place[again], width, size))
        if width in REPEATED_SHARE:
            inside = words.count(covered(place[later], width, size), chars)
            shares.append(inside / np.maximum(1, word_chars))
        place, rolling = place[again], rolling[again]
    shares = np.array(shares).T
    symbols = np.asarray(pc.count_substring_regex(texts, f"[{SYMBOLS}]")).astype(np.int64)
    failed = (n < MIN_WORDS) | (100 * repeated > 50 * n)
    kept = (~failed & (shares <= np.array(list(REPEATED_SHARE.values()))).all(1) & (line_share <= REPEATED_LINES_SHARE)
            & (symbols <= SYMBOLS_PER_WORD * n))
    return [n, word_chars, symbols, dup_lines, repeated, line_share,
            list(shares), failed, kept]


def judge(docs: DataFrame, carry: list[str], text: str = "text", name: str = "quality") -> DataFrame:
    """The ``carry`` columns and a struct of measures with the verdict ``kept``.

    A null or empty text has no words and is not kept; equal texts get equal measures; an empty table stays empty.
    """
    return with_measures(docs, text, carry, FIELDS, measure, name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and symbol measures of every document, with the verdict whether to keep it."""
    judged = judge(table(spark, data_dir, "documents"), ["doc_id"])
    return judged.select("doc_id", *(F.col(f"quality.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "line_share",
        "ngram_shares")))
