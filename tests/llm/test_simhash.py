"""Fingerprints and groups against comparing all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from countrypanel.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(900)}" for _ in range(rng.choice((3, 60, 300)))] for _ in range(25)]
    texts = [None, "", " ", "One", "one", "A b", "a  B", "É x", "é x"]
    for words in base:
        for _ in range(6):
            copy = list(words)
            copy[rng.randrange(len(copy))] = f"v{rng.randrange(3)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component long")
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2 ** 64 for i, r in rows.items()} == prints
    assert {i: r["component"] for i, r in rows.items()} == plain_groups(prints)


def test_masks_cover_every_pair_within_the_radius():
    masks = simhash.covering_masks(3)
    for bits in combinations(range(64), 3):
        changed = sum(1 << b for b in bits)
        assert any(not m & changed for m in masks)


def test_links_connect_a_dense_bucket():
    rng = random.Random(4)
    prints = [rng.getrandbits(12) for _ in range(300)]
    links = simhash.bucket_links(np.array(prints, np.uint64), 3)
    group = plain_groups(dict(enumerate(prints)))
    found = {k: k for k in group}
    for _ in found:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    assert found == group and len(links) < 300


def test_rows_without_key_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "x y z"), (None, "q r s t u v w"), (4, "x y z"), (4, "x y z")], "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted(str(r["component"]) for r in rows) == ["4", "4", "4", "None"]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
