"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from countrypanel.llm import contamination


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_overlaps(docs, items, window=10):
    out = []
    for key, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for item, wanted in items:
            wanted = plain_words(wanted)
            size = min(window, len(wanted))
            for i in range(len(wanted) - size + 1) if size else ():
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == wanted[i:i + size]:
                        hit.update(range(at, at + size))
                        found |= {str(item)} - {"None"}
        out.append((key, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def collected(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def made_tables(seed, small):
    rng = random.Random(seed)
    words = lambda n: [rng.choice(["Ab", "b", "c2", "é", "the"] if small else [f"w{i}" for i in range(3000)]) for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([3, 9, 10, 11, 25, 60])))) for i in range(12)]
    items += [(3, items[4][1]), (20, items[4][1]), (21, None), (22, " - "), (None, " ".join(words(14))), (23, "only"), (24, "only two")]
    docs = []
    for i in range(60):
        text = words(rng.randrange(80))
        for _ in range(rng.randrange(3)):
            source = items[rng.randrange(len(items))][1] or ""
            part = source.split()
            first = rng.randrange(max(1, len(part)))
            text += part[first:first + rng.randrange(8, 40)] + words(rng.randrange(3))
        docs.append((i, "".join(w.upper() + rng.choice([" ", ", ", "\n", "_"]) for w in text)))
    return docs + [(5, docs[6][1]), (None, items[0][1]), (60, None), (61, ""), (62, "only"), (63, "x only two y"), (64, "lonely")], items


def test_same_as_a_plain_search(spark):
    for seed, small in ((1, False), (2, True)):
        docs, items = made_tables(seed, small)
        left = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, row int, items string").repartition(3)
        right = spark.createDataFrame([(*d, "x") for d in items], "item_id long, text string, gram string")
        assert collected(contamination.overlaps(left, right)) == plain_overlaps(docs, items)
    few = [i for i in items if i[1] and len(i[1]) > 40]
    assert collected(contamination.overlaps(left, right.where("length(text) > 40"), window=5)) == plain_overlaps(docs, few, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert collected(contamination.overlaps(docs, items.limit(0))) == [(1, 3, 0, [])]
    assert contamination.overlaps(docs.limit(0), items).count() == 0


def test_digest_of_the_items(spark, tmp_path):
    spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "b"), (9, "c")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert collected(contamination.document_contamination(spark, str(tmp_path))) == [(1, 3, 2, 2, digest("10,9"), True), (2, 1, 0, 0, digest(""), False)]
