"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Each of the 64 bit positions gets a random non-zero vector of ``radius + 1`` bits. For every non-zero vector of that
length there is one table, whose mask leaves out the positions whose vector is orthogonal to it. Any ``radius``
positions have a common orthogonal vector, so two fingerprints within the radius agree under at least one mask: no
linked pair is missed.
"""

from __future__ import annotations

import random
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import LOWER_ASCII, stored, table, with_measures

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Shingles whose bits are counted in one step, and fingerprint pairs compared in one step.
BLOCK = 1 << 16


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the XXH64 values of the text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", max(1, len(words) - width + 1))
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), BLOCK):
        part = hashes[lo:lo + BLOCK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int = RADIUS, seed: int = 1) -> list[int]:
    """The tables' bit masks."""
    rng = random.Random(seed)
    vectors = [rng.randrange(1, 1 << (radius + 1)) for _ in range(64)]
    return [sum(1 << i for i, v in enumerate(vectors) if (v & table).bit_count() % 2)
            for table in range(1, 1 << (radius + 1))]


def bucket_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of places that connect the same fingerprints as all pairs within the radius would.

    Each fingerprint first joins a leader within the radius. Two groups can only touch if their leaders are within
    three radii, and groups that are connected already need no comparison.
    """
    links, groups, rest = [], [], np.arange(len(prints))
    while len(rest):
        near = np.bitwise_count(prints[rest] ^ prints[rest[0]]) <= radius
        groups.append(rest[near])
        links += [(int(rest[0]), int(x)) for x in rest[near][1:]]
        rest = rest[~near]
    leaders = prints[[g[0] for g in groups]]
    root = np.arange(len(groups))
    for i in range(1, len(groups)):
        for j in np.flatnonzero(np.bitwise_count(leaders[:i] ^ leaders[i]) <= 3 * radius):
            if root[i] != root[j] and (pair := touching(prints, groups[i], groups[j], radius)):
                links.append(pair)
                root[root == root[i]] = root[j]
    return links


def touching(prints: np.ndarray, one: np.ndarray, other: np.ndarray, radius: int) -> tuple[int, int] | None:
    """Some pair of the two groups within the radius."""
    rows = max(1, BLOCK // len(other))
    for lo in range(0, len(one), rows):
        part = one[lo:lo + rows]
        found = np.argwhere(np.bitwise_count(prints[part][:, None] ^ prints[other][None, :]) <= radius)
        if len(found):
            return int(part[found[0][0]]), int(other[found[0][1]])
    return None


def whole_buckets(batches):
    """Arrays (fingerprint, id) of each bucket with two or more rows, from rows sorted by table and key."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([np.asarray(batch.column(i)).astype(np.int64) for i in range(4)], axis=1)
        edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
        if held and (rows[0, :2] != held[-1][-1, :2]).any():
            edges = np.concatenate([[0], edges])
        if not len(edges):
            held.append(rows)
            continue
        first = np.concatenate([*held, rows[:edges[0]]])
        held = [rows[edges[-1]:]]
        if len(first) > 1:
            yield first
        for k in np.flatnonzero(np.diff(edges) > 1):
            yield rows[edges[k]:edges[k + 1]]
    if held and sum(map(len, held)) > 1:
        yield np.concatenate(held)


def linked(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b), a < b, that connect distinct fingerprints within the radius; input: ``fingerprint``, ``node``."""
    masks = covering_masks(radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))
    tables = prints.select(F.posexplode(keys).alias("mask", "key"), "fingerprint", "node")

    def links(batches):
        for bucket in whole_buckets(batches):
            pairs = bucket_links(bucket[:, 2].view(np.uint64), radius)
            if pairs:
                ends = np.sort(bucket[:, 3][np.array(pairs)], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return (tables.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(links, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node it reaches as ``component``.

    Every round hangs the larger neighbours of a node, then the smaller ones, on their smallest (alternating stars).
    Rounds grow with the logarithm of the component size. Each is stored, so a lost executor costs one round.
    """
    edges, before = stored(links), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").where("a < b").distinct()
        lower = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(lower, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        edges = stored(small.where("a < b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                    radius: int = RADIUS, carry: tuple[str, ...] = ()) -> DataFrame:
    """``fingerprint`` (as a signed long) and ``component`` (smallest key reachable) of every row.

    A null text counts as empty; texts without words have fingerprint 0 and link like any other. Rows with a null key
    keep their fingerprint and have a null component unless a row with a key has the same one; repeated keys share
    their component. The key column and those of ``carry`` are kept.
    """
    def measure(texts):
        return [np.array([fingerprint(t.as_buffer().to_pybytes(), width) for t in texts], np.uint64).view(np.int64)]

    prints = stored(with_measures(docs, text, [key, *carry], "value long", measure, "_print")
                    .select(F.col(key).alias("key"), F.col("_print.value").alias("fingerprint"), *carry))
    nodes = prints.groupBy("fingerprint").agg(F.min("key").alias("node"))
    found = components(linked(nodes.where("node is not null"), radius))
    classes = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component", *carry)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
