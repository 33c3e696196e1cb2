"""Packing against a document-by-document best fit and the plain tokenizer."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from countrypanel.llm import packing


def best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - n)
        else:
            rooms.append(capacity - n)
    return len(rooms)


def test_plan_equals_placing_one_by_one():
    rng = random.Random(3)
    for _ in range(60):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(1, 120))] + [rng.randint(1, 50)] * rng.randint(0, 40)
        counts = {n: lengths.count(n) for n in set(lengths)}
        runs = packing.plan_runs(counts, 50)
        assert best_fit(lengths, 50) == _used(runs, counts)


def _used(runs, counts):
    places = set()
    for length in counts:
        own = [r for r in runs if r[0] == length]
        for i in range(counts[length]):
            _, first, sequence, each, _ = max((r for r in own if r[1] <= i), key=lambda r: r[1])
            places.add(sequence + (i - first) // each)
    return len(places)


def test_documents_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    # texts made up for the test, with odd white space, accents and a long one
    texts = [None, "", "  ", "It's  a\ttest.\n", "é́ ÉÇ ß 12,5%", "word " * 900, "same text", "same text", " x　y"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = packing.token_pieces(docs, path, capacity=64)
    rows = packing.pack(pieces, 64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["token_ids"], "<u4") for r in own])
        assert list(ids) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == [64 * k for k in range(len(own))]
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) == best_fit([r["length"] for r in rows], 64)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, path)).count() == 0


def test_checksums_are_of_the_ids(spark, data_root):
    rows = packing.packed_documents(spark, f"{data_root}/odd").where(F.col("piece") == 0).limit(5).collect()
    assert rows and all(0 <= r["ids_crc32"] < 2 ** 32 for r in rows)
    assert zlib.crc32(b"\0\0\0\0") in {r[0] for r in packing.packed_documents(spark, f"{data_root}/odd").select("ids_crc32").collect()}
