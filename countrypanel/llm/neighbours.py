"""Approximate nearest neighbours by inner product over balanced posting lists.

Centroids are fitted on a bounded sample so that lists get about equal shares. Every vector is posted to its nearest
list and, near a boundary, to the next ones too. A graph over the centroids, held in memory, finds the lists near a
vector. A query reads the lists whose distance is within a ratio of its nearest; the ratio is calibrated on the sample
for the recall wanted. Where the nearest lists hold too few vectors, the ratio counts from the list that completes the
answer. Scores are then computed exactly on the original vectors.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import table

NEAREST = 20
QUERY_STEP = 20
# Bound of the sample that centroids and the ratio are fitted on.
SAMPLE = 20_000
MOST_LISTS, LIST_SAMPLE = 256, 60
REPLICAS, BOUNDARY = 3, 1.05
LINKS, BEAM = 12, 24
RECALL, TRIALS = 0.97, 200
# Postings of one list that one task compares at a time.
BLOCK_ROWS = 4096


class Lists:
    """Centroids with their neighbour graph, and the distance ratio within which a query reads lists."""

    def __init__(self, sample: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        number = max(1, min(MOST_LISTS, len(sample) // LIST_SAMPLE))
        centres = sample[rng.choice(len(sample), number, replace=False)]
        price = np.ones(number)
        for _ in range(12):
            own = (self.distances(sample, centres) * price).argmin(1)
            share = np.bincount(own, minlength=number) * number / len(sample)
            # a long list becomes dearer, a short one cheaper
            price *= np.clip(share, 0.5, 2.0) ** 0.1
            sums = np.zeros_like(centres)
            np.add.at(sums, own, sample)
            centres = np.where(share[:, None] > 0, sums / np.maximum(1, np.bincount(own, minlength=number))[:, None], centres)
        self.centres = centres
        order = self.distances(centres, centres).argsort(1)
        links = [set(row[1:LINKS + 1].tolist()) for row in order]
        for i, row in enumerate(links.copy()):
            for j in row:
                links[j].add(i)
            # a ring keeps every centroid reachable
            links[i].add((i + 1) % number)
        self.links = [np.array(sorted(x - {i})) for i, x in enumerate(links)]
        self.ratio = 1.0
        # vectors whose nearest list this is, so that none counts twice
        self.sizes = np.zeros(number, np.int64)

    @staticmethod
    def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))

    def near(self, vector: np.ndarray, ratio: float) -> list[tuple[float, int]]:
        """(distance, list) of the lists within ``ratio`` times the nearest, found along the graph, nearest first."""
        first = float(np.linalg.norm(self.centres[0] - vector))
        seen, ahead, found = {0}, [(first, 0)], []
        best = [-first]
        while ahead:
            distance, node = heapq.heappop(ahead)
            if distance > max(-best[0], ratio * found[0][0] if found else math.inf) and len(best) >= BEAM:
                break
            heapq.heappush(found, (distance, node))
            new = [x for x in self.links[node].tolist() if x not in seen]
            if new:
                seen.update(new)
                apart = np.sqrt(((self.centres[new] - vector) ** 2).sum(1)).tolist()
                for item in zip(apart, new):
                    heapq.heappush(ahead, item)
                    heapq.heappush(best, -item[0])
                    if len(best) > BEAM:
                        heapq.heappop(best)
        return sorted(x for x in found if x[0] <= ratio * found[0][0])

    def posts(self, vector: np.ndarray) -> list[int]:
        return [node for _, node in self.near(vector, BOUNDARY)[:REPLICAS]]

    def reads(self, vector: np.ndarray, nearest: int) -> list[int]:
        """The lists a query reads; together they hold more than ``nearest`` different vectors if there are as many."""
        found = [node for _, node in self.near(vector, self.ratio)]
        if self.sizes[found[0]] > nearest:
            return found
        apart = np.sqrt(((self.centres - vector) ** 2).sum(1))
        order = apart.argsort(kind="stable")
        last = min(int(np.searchsorted(self.sizes[order].cumsum(), nearest, "right")), len(order) - 1)
        return sorted({*found, *order[:last + 1].tolist(), *np.flatnonzero(apart <= self.ratio * apart[order[last]]).tolist()})

    def calibrate(self, sample: np.ndarray, queries: np.ndarray, vectors: np.ndarray, seed: int = 6) -> None:
        """Set the ratio at which sample queries would have met ``RECALL`` of their true neighbours' lists."""
        some = np.random.default_rng(seed).choice(len(sample), min(TRIALS, len(sample)), replace=False)
        true = np.argsort(-(vectors[some] @ vectors.T), axis=1)[:, 1:NEAREST + 1]
        apart = self.distances(queries[some], self.centres)
        posts = {i: self.posts(sample[i]) for i in np.unique(true)}
        needed = [apart[k, posts[i]].min() / max(apart[k].min(), 1e-12) for k, row in enumerate(true) for i in row]
        self.ratio = float(np.quantile(needed, RECALL)) if needed else 1.0


def usable(frame: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite components, not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return frame.where(F.col(vector).isNotNull() & fine & F.exists(vector, lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def search(vectors: DataFrame, is_query: str, nearest: int = NEAREST, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The nearest rows of every row for which ``is_query`` holds, by largest inner product, ties to smaller keys.

    Returns ``query_id``, ``rank`` (from 1), the key and ``score``. A row is no neighbour of itself. Vectors that are
    null, zero, not finite or not of the usual length take no part; equal vectors count each; keys are unique and not
    null; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                                 F.expr(is_query).alias("asks")).where("id is not null"), "v")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    facts = rows.agg(F.mode(F.size("v")).alias("width"), F.max(norm).alias("longest"), F.count("*").alias("n")).first()
    if not facts["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double").withColumnRenamed("vec_id", key)
    rows = rows.where(F.size("v") == facts["width"])
    longest = facts["longest"]

    def lifted(x: np.ndarray) -> np.ndarray:
        """One more component gives all vectors the same length, so the largest inner product is the least distance."""
        return np.hstack([x, np.sqrt(np.maximum(0, longest ** 2 - (x * x).sum(1)))[:, None]])

    # the hash order picks the same bounded sample on every run
    picked = rows.select("v").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < math.ceil(2 * SAMPLE / facts["n"] * (1 << 20)))
    sample = np.array([r["v"] for r in picked.limit(SAMPLE).collect()])
    lists = Lists(lifted(sample))
    flat = np.hstack([sample, np.zeros((len(sample), 1))])
    lists.calibrate(lifted(sample), flat, sample)
    plain = spark.sparkContext.broadcast(lists)

    def nearest_lists(batches):
        for batch in batches:
            if batch.num_rows:
                own = [plain.value.posts(v)[0] for v in lifted(matrix(batch.column("v")))]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32())], names=["list"])

    for r in rows.select("v").mapInArrow(nearest_lists, "list int").groupBy("list").agg(F.count("*").alias("n")).collect():
        lists.sizes[r["list"]] = r["n"]
    index = spark.sparkContext.broadcast(lists)
    blocks = max(1, round(2 * facts["n"] / len(lists.centres) / BLOCK_ROWS))

    # only the smallest keys among equal vectors can be answers; one of equal queries asks for all
    equal = Window.partitionBy("v").orderBy("id")
    stock = rows.select("id", "v", F.row_number().over(equal).alias("n")).where(F.col("n") <= nearest + 1).select("id", "v")
    askers = rows.where("asks").groupBy("v").agg(F.min("id").alias("id"))

    def to_lists(ask: bool):
        def run(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = matrix(batch.column("v"))
                x = np.hstack([x, np.zeros((len(x), 1))]) if ask else lifted(x)
                found = [index.value.reads(v, nearest) if ask else index.value.posts(v) for v in x]
                row = np.repeat(np.arange(len(x)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int32)), *(c.take(pa.array(row)) for c in batch.columns)],
                                                 names=["list", "id", "v"])
        return run

    schema = "list int, id long, v array<double>"
    posts = stock.mapInArrow(to_lists(False), schema).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    asked = askers.select("id", "v").mapInArrow(to_lists(True), schema).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def compare(ask: pa.Table, post: pa.Table) -> pa.Table:
        out = []
        if ask.num_rows and post.num_rows:
            q, x = (matrix(t.column("v").combine_chunks()) for t in (ask, post))
            ask_id, post_id = (np.asarray(t.column("id")) for t in (ask, post))
            for lo in range(0, len(q), 256):
                rough = q[lo:lo + 256] @ x.T
                least = -np.partition(-rough, min(nearest, len(x) - 1), axis=1)[:, min(nearest, len(x) - 1)]
                i, j = np.nonzero(rough >= least[:, None] - 1e-9)
                # summed row by row, so that equal vectors score equally wherever they stand
                out.append((ask_id[lo + i], post_id[j], (q[lo + i] * x[j]).sum(1)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("asker", "id", "score"), columns)))

    pairs = asked.groupBy("list", "block").cogroup(posts.groupBy("list", "block")).applyInArrow(compare, "asker long, id long, score double")
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "id")
    # a vector posted twice has the same score and key each time, hence the same dense rank
    top = pairs.withColumn("n", F.dense_rank().over(best)).where(F.col("n") <= nearest + 1).select("asker", "id", "score").distinct()
    same = rows.where("asks").select("v", F.col("id").alias("query_id")).join(askers.withColumnRenamed("id", "asker"), "v").select("asker", "query_id")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (same.join(top, "asker").where("id != query_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, searched among all."""
    return search(table(spark, data_dir, "embeddings"), f"vec_id % {QUERY_STEP} = 0")
