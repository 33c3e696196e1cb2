"""Whitening of embeddings: principal components with unit deviation in each.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X. Each step sends one direction
to all blocks of rows and gets back the sums of Xv and of its product with X transposed; the basis of directions, each
as long as one vector, stays on the driver and is kept orthogonal in full. A left vector has an entry per row and is
never stored: it is X times a known combination of the directions, so every task finds its own entries again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import small_batches, stored, table

COMPONENTS = 32
# Entries are counted in steps of 1/64 from this origin; whole numbers make sums and deviations exact.
STEPS, ORIGIN = 64, 1_000_000
# Entries beyond this many steps, far from any real embedding, count as this many.
FARTHEST = 1 << 24
# Bytes of vectors in one block.
BLOCK_BYTES = 4 << 20
# A direction with less than this share of the largest deviation holds rounding errors of the covariance only.
NOTHING = 1e-8
# Relative residual at which a component counts as found, and after how many steps it is looked at again.
EXACT, LOOK = 1e-14, 8
# Partial sums of tasks are added up in this many groups before the last sum.
SUM_GROUPS = 64


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The vectors without null or non-finite entries, of the most frequent length, and that length."""
    entry = F.forall(F.col(column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & entry)
    longest = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = longest["size"] if longest else 0
    return whole.where(F.size(column) == size), size


def blocks(vectors: DataFrame, key: str, column: str, size: int) -> DataFrame:
    """Vectors as blocks of rows: their keys, and their whole-numbered entries in one binary value."""
    kind = vectors.schema[key].dataType.simpleString()

    def packed(batches):
        rows = max(1, BLOCK_BYTES // (8 * size))
        for batch in batches:
            entries = np.floor(np.asarray(batch.column("vector").flatten(), np.float64) * STEPS).clip(-FARTHEST, FARTHEST).astype(np.int64) + ORIGIN
            for start in range(0, batch.num_rows, rows):
                part = batch.column("key").slice(start, rows)
                keys = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)
                yield pa.RecordBatch.from_arrays([keys, pa.array([entries[start * size:(start + rows) * size].tobytes()], pa.binary())], names=["keys", "entries"])

    return vectors.select(F.col(key).alias("key"), F.col(column).cast("array<double>").alias("vector")).mapInArrow(
        packed, f"keys array<{kind}>, entries binary")


class Rows:
    """The centred rows of a table of blocks, and sums over all of them."""

    def __init__(self, stored_blocks: DataFrame, size: int):
        self.blocks, self.size = stored_blocks, size
        # sums of whole numbers, in two halves so that none passes 64 bits
        high, low, rows = np.split(self.total(lambda x: np.concatenate([(x >> 20).sum(0), (x & 0xFFFFF).sum(0), [len(x)]]), "long"), [size, 2 * size])
        self.n = int(rows[0])
        self.sums = [(h << 20) + l for h, l in zip(high.tolist(), low.tolist())]
        # x - S/n as (x - whole part) - rest, without a rounding of large numbers
        self.whole = np.array([s // self.n for s in self.sums] if self.n else [0] * size, np.int64)
        self.rest = np.array([s % self.n / self.n for s in self.sums] if self.n else [0.0] * size)

    def total(self, measure, kind: str = "double") -> np.ndarray:
        """The sum over all blocks of what ``measure`` returns for each, an array of one length."""
        size = self.size

        def partial(batches):
            found = None
            for batch in batches:
                for entries in batch.column("entries"):
                    part = measure(np.frombuffer(entries.as_buffer(), np.int64).reshape(-1, size))
                    found = part if found is None else found + part
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array([found.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], names=["part"])

        parts = (self.blocks.select("entries").mapInArrow(partial, f"part array<{kind}>")
                 .select((F.spark_partition_id() % SUM_GROUPS).alias("group"), F.posexplode("part").alias("at", "value")))
        sums = parts.groupBy("group", "at").agg(F.sum("value").alias("value")).groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(sums.num_rows, np.int64 if kind == "long" else float)
        out[np.asarray(sums["at"])] = np.asarray(sums["value"])
        return out

    def centred(self):
        """A function that centres a block's entries; it holds no reference to the table."""
        whole, rest = self.whole, self.rest
        return lambda x: (x - whole) - rest


def orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of a vector outside an orthonormal basis; the second time removes the first time's rounding."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


class Bidiagonal:
    """Directions v of the centred rows X outside the ``known`` ones, and the numbers that connect them to left vectors u.

    X v = alpha u + beta' u' and X' u = alpha v + beta v'', where u' is the left vector before and v'' the next direction.
    """

    def __init__(self, rows: Rows, known: np.ndarray, seed: int):
        self.rows, self.known, self.most = rows, known, rows.size - len(known)
        self.right = np.zeros((0, rows.size))
        # left vector i is X times ways[i]; images[i] is X transposed times it
        self.ways, self.images = self.right, self.right
        self.alpha, self.beta = [], []
        self.draw, self.next = np.random.default_rng(seed), None

    @property
    def complete(self) -> bool:
        return len(self.right) == self.most

    def step(self) -> None:
        before = self.beta[-1] if self.next is not None else 0.0
        if self.next is None:
            start = orthogonal(self.draw.standard_normal(self.rows.size), np.vstack([self.known, self.right]))
            self.next = start / np.linalg.norm(start)
        direction, ways, centred = self.next, self.ways, self.rows.centred()
        way = direction - before * ways[-1] if before else direction

        def products(x):
            y = centred(x)
            u = y @ way
            return np.concatenate([[u @ u], y.T @ u, (y @ ways.T).T @ u])

        found = self.rows.total(products)
        square, image, shared = found[0], found[1:self.rows.size + 1], found[self.rows.size + 1:]
        alpha = np.sqrt(max(0.0, square - shared @ shared))
        self.right = np.vstack([self.right, direction])
        least = NOTHING * max([alpha, *self.alpha])
        if alpha > least:
            # what the new left vector shares with earlier ones goes
            way, image = (way - shared @ ways) / alpha, (image - shared @ self.images) / alpha
            rest = orthogonal(image - alpha * direction, np.vstack([self.known, self.right]))
            beta = float(np.linalg.norm(rest))
        else:
            way, image, alpha, beta = np.zeros(self.rows.size), np.zeros(self.rows.size), 0.0, 0.0
        self.ways, self.images = np.vstack([ways, way]), np.vstack([self.images, image])
        self.alpha.append(alpha)
        # where nothing leads on, the next step starts anew outside all directions so far
        self.next, beta = (rest / beta, beta) if beta > least else (None, 0.0)
        self.beta.append(beta)

    def solved(self, wanted: int) -> tuple[np.ndarray, np.ndarray, bool]:
        """Largest singular values, their directions, and whether all of them are found exactly."""
        left, values, turned = np.linalg.svd(np.diag(self.alpha) + np.diag(self.beta[:-1], 1))
        exact = self.complete or (self.beta[-1] * np.abs(left[-1, :wanted]) <= EXACT * values[0]).all()
        return values[:wanted], turned[:wanted] @ self.right, bool(exact and len(values) >= min(wanted, self.most))


def components(rows: Rows, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Deviations and unit directions of the ``wanted`` largest principal components, largest first.

    Steps end early once these are exact. Of components with equal deviations one start finds a single one, so a search
    outside those found follows, until its largest is no longer among the ``wanted``.
    """
    values, ways, more, seed = np.zeros(0), np.zeros((0, rows.size)), rows.n > 0, 1
    while more and len(ways) < rows.size:
        number, state = 1 if len(ways) else wanted, Bidiagonal(rows, ways, seed)
        exact = False
        while not exact:
            state.step()
            if state.complete or len(state.right) % LOOK == 0:
                new, found, exact = state.solved(number)
        more = not (state.complete and number == wanted) and (len(values) < wanted or new[0] > np.sort(values)[-wanted])
        values, ways, seed = np.append(values, new), np.vstack([ways, found]), seed + 1
    order = np.argsort(-values, kind="stable")[:wanted]
    order = order[values[order] > NOTHING * max(values, default=0.0)]
    return values[order] / np.sqrt(max(1, rows.n)), ways[order]


def whitened(vectors: DataFrame, key: str, column: str, wanted: int = COMPONENTS) -> DataFrame:
    """Every usable vector in coordinates of the main components, each with mean 0 and deviation 1 over all vectors.

    Returns the key, ``n`` (vectors used), ``deviation`` (n squared times the squared distance from the mean, exact; null
    where it passes 64 bits), ``whitened`` and ``explained`` (arrays with an entry per component) and ``identity_error``,
    the largest difference of the result's covariance from the identity. Left out are null and empty vectors, those with
    null or non-finite entries, and those of another length than most. Repeated rows and null keys count like others.
    Directions in which the vectors do not differ are no components; of equal vectors, or one alone, none is left.
    """
    chosen, size = usable(vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{column}`").alias("vector")), "vector")
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    small_batches(vectors.sparkSession)
    rows = Rows(stored(blocks(chosen, "key", "vector", size)), size)
    deviations, ways = components(rows, wanted)
    n, whole, centred = rows.n, rows.whole, rows.centred()
    variance = float(rows.total(lambda x: np.array([(centred(x) ** 2).sum()]))[0]) / n
    explained, scaled = deviations ** 2 / (variance or 1.0), ways.T / deviations
    number = len(deviations)
    mean = rows.total(lambda x: (centred(x) @ scaled).sum(0)) / n if number else np.zeros(0)

    def spread(x):
        z = centred(x) @ scaled - mean
        return (z.T @ z).ravel()

    error = float(np.abs(rows.total(spread).reshape(number, number) / n - np.eye(number)).max()) if number else 0.0
    # S - n * whole, by which sums exceed whole means; in halves, so that products stay within 64 bits
    over = np.array([s % n for s in rows.sums], np.int64)
    squares = sum(int(v) ** 2 for v in over)

    def turned(batches):
        for batch in batches:
            for keys, entries in zip(batch.column("keys"), batch.column("entries")):
                x = np.frombuffer(entries.as_buffer(), np.int64).reshape(-1, size)
                z, y = centred(x) @ scaled, x - whole
                exact = [n * n * a - 2 * n * ((b << 20) + c) + squares
                         for a, b, c in zip((y * y).sum(1).tolist(), (y @ (over >> 20)).tolist(), (y @ (over & 0xFFFFF)).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array([n] * len(x), pa.int64()), pa.array([d if d < 1 << 63 else None for d in exact], pa.int64()),
                     pa.FixedSizeListArray.from_arrays(pa.array(z.ravel()), number).cast(pa.list_(pa.float64())) if number
                     else pa.array([[]] * len(x), pa.list_(pa.float64())),
                     pa.array([explained.tolist()] * len(x), pa.list_(pa.float64())), pa.array([error] * len(x))],
                    names=["key", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.blocks.mapInArrow(turned, schema).withColumnRenamed("key", key)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and main component, with the whitened coordinate."""
    found = whitened(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    each = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
