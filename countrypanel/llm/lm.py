"""Language-model scores from a hierarchical Pitman-Yor model.

One Chinese restaurant per previous word seats the words that follow it. All of them share a parent, the restaurant of
single words, whose customers are their tables and whose own parent is uniform. Gibbs sampling draws how many tables
each word has in each restaurant, and predictive probabilities are averaged over the samples.

Pairs of words are spread over blocks, and the restaurant of a frequent word over all of them, so none is too large a task.
In a sweep every block draws the tables of its pairs, and sends their sums per word to the word's home. There the sums
of all blocks meet, the parent's tables are drawn, and the totals go back to the blocks that asked.

A block also keeps the places of its pairs in the texts. So texts are scored from the blocks, without reading them again.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import Words, lower_ascii, ranges, small_batches, steps, strings, table, written

BURN_IN, SAMPLES, SEED = 2, 3, 11
STRENGTH = 1.0
# Customers of one dish that are seated by exact weights; more come in growing groups.
EXACT = 64
# Most frequent words, which travel as short codes; all others as their hashes.
FREQUENT = 250_000
# Hashes from END to RESERVED stand for no word, so that they are free for the end of a text and for codes.
END, RESERVED = -1, 1 << 20
# Tokens whose pairs make one block, and blocks whose words share one home.
BLOCK_TOKENS, HOME_BLOCKS = 3 << 19, 4
# Sums of logarithms travel as multiples of this, which take half the room of doubles and add up in any order.
UNIT = 2.0 ** -28
MIX = np.uint64(0x9E3779B97F4A7C15)
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, code, previous code, text) of all tokens: lower-case words, then one end per text.

    The first token of a text follows an end.
    """
    from xxhash import xxh64_intdigest

    words = Words(lower_ascii(texts))
    distinct = words.distinct.cast(pa.large_binary())
    _, offsets, letters = distinct.buffers()
    letters = letters.to_pybytes() if letters else b""
    offsets = np.frombuffer(offsets, np.int64)[distinct.offset:distinct.offset + len(distinct) + 1].tolist() if len(distinct) else []
    hashes = np.fromiter((xxh64_intdigest(letters[lo:hi]) for lo, hi in zip(offsets, offsets[1:])), np.uint64, len(distinct)).view(np.int64)
    hashes = np.append(np.where((hashes >= END) & (hashes < RESERVED), hashes + 2 * RESERVED, hashes), END)
    doc = np.concatenate([words.doc, np.arange(len(texts))])
    order = np.argsort(doc, kind="stable")
    code = np.concatenate([words.codes, np.full(len(texts), len(distinct))])[order].astype(np.int64)
    doc = doc[order]
    previous = np.full(len(code), len(distinct))
    inner = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    previous[inner] = code[inner - 1]
    return hashes, code, previous, doc


def spread(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part, of so many, that each hash belongs to."""
    return ((hashes.view(np.uint64) * MIX >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)


def packed(values: np.ndarray, kind=np.int32) -> bytes:
    """Compressed numbers; all their first bytes come first, then all second ones, since small numbers share the high bytes."""
    data = np.ascontiguousarray(values, kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize)
    return pa.compress(data.T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind=np.int32) -> np.ndarray:
    with pa.input_stream(pa.py_buffer(data), compression="zstd") as stream:
        data = np.frombuffer(stream.read(), np.uint8)
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def shortened(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashes with those of frequent words replaced by their places in ``frequent``."""
    if not len(frequent):
        return hashes
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at, hashes)


def restored(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The hashes that were shortened."""
    hashes, short = codes.copy(), (codes >= 0) & (codes < RESERVED)
    hashes[short] = frequent[codes[short]]
    return hashes


def kept(frame: DataFrame) -> DataFrame:
    """The same rows from a new Parquet table; what was shuffled for them is given free at once."""
    conf = frame.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        return written(frame, "language-model")
    finally:
        conf.set(CLEANUP, before)


def word_counts(docs: DataFrame, held_out: str, text: str) -> DataFrame:
    """Per word: its ``count`` in training texts and in ``all`` texts."""
    def count(batches):
        for batch in steps(batches, "text"):
            hashes, code, _, doc = tokens(strings(batch.column("text")))
            learnt = np.asarray(batch.column("learnt"))[doc]
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.bincount(code[learnt], minlength=len(hashes))),
                                              pa.array(np.bincount(code, minlength=len(hashes)))], names=["word", "count", "all"])

    small_batches(docs.sparkSession)
    return (learnt_texts(docs, held_out, text).mapInArrow(count, "word long, count long, all long")
            .groupBy("word").agg(F.sum("count").alias("count"), F.sum("all").alias("all")))


def learnt_texts(docs: DataFrame, held_out: str, text: str, *more: Column) -> DataFrame:
    return docs.select(F.col(text).alias("text"), F.coalesce(~F.col(held_out), F.lit(False)).alias("learnt"), *more)


def most_frequent(words: DataFrame) -> np.ndarray:
    """Sorted hashes of at most ``FREQUENT`` words; how many words have each count says which counts they have."""
    least, many = None, 0
    for r in sorted(words.groupBy("all").agg(F.count("*").alias("n")).collect(), reverse=True):
        many += r["n"]
        if many > FREQUENT:
            break
        least = r["all"]
    rows = words.where(F.col("all") >= least).select("word").collect() if least else []
    return np.sort(np.array([r["word"] for r in rows], np.int64))


def pairs(texts: pa.Array, blocks: int, frequent: np.ndarray):
    """Per block: (block, previous words, words, places of each pair, text of every place), words as they travel."""
    hashes, code, previous, doc = tokens(texts)
    key = previous * len(hashes) + code
    order = np.argsort(key)
    key = key[order]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    size = np.diff(np.append(start, len(key)))
    first, second = np.divmod(key[start], len(hashes))
    short = shortened(hashes, frequent)
    # the restaurant of a frequent word lies in all blocks, that of any other word in one
    many = (short >= 0) & (short < RESERVED)
    block = spread(hashes[first] * 3 + np.where(many[first], hashes[second], 0), blocks)
    # numbers of 16 bits are sorted in linear time
    order_of_blocks = np.argsort(block.astype(np.uint16) if blocks < 1 << 16 else block, kind="stable")
    edges = np.searchsorted(block[order_of_blocks], np.arange(blocks + 1))
    for b in np.flatnonzero(np.diff(edges)):
        here = order_of_blocks[edges[b]:edges[b + 1]]
        yield int(b), short[first[here]], short[second[here]], size[here], doc[order[ranges(start[here], size[here])]]


def pair_blocks(docs: DataFrame, held_out: str, text: str, key: str | None, blocks: int, homes: int, shared) -> DataFrame:
    """Per block: its words in the order of their homes, its pairs with their counts in training texts, and their places.

    Pairs of texts that are only scored are there too, with a count of zero. ``places`` has a row for each group of
    texts that were read together: the id of the first, how many they are, and the sorted numbers
    ``pair * texts + text`` as differences. One block of each group also has the keys of its texts.
    """
    row = F.monotonically_increasing_id()
    named = learnt_texts(docs, held_out, text, row.alias("row"), (F.col(key) if key else row).alias("key"))
    kind = named.schema["key"].dataType.simpleString()

    def count(batches):
        for batch in steps(batches, "text"):
            learnt = np.asarray(batch.column("learnt")).astype(np.int64)
            rows = [(b, packed(first, np.int64), packed(second, np.int64), packed(np.add.reduceat(learnt[doc], np.cumsum(size) - size)),
                     packed(size), packed(doc)) for b, first, second, size, doc in pairs(strings(batch.column("text")), blocks, shared.value)]
            start = batch.column("row")[0].as_py()
            lengths = np.where(np.arange(len(rows)) == start % len(rows), batch.num_rows, 0)
            keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), batch.column("key"))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x) for x in zip(*rows)), pa.array([start] * len(rows)), pa.array([batch.num_rows] * len(rows)), keys],
                names=["block", "first", "second", "count", "size", "doc", "start", "texts", "keys"])

    def combine(key, part):
        first, second, count = (np.concatenate([unpacked(x.as_py(), kind) for x in part.column(name)])
                                for name, kind in (("first", np.int64), ("second", np.int64), ("count", np.int32)))
        at, words = pd.factorize(np.concatenate([first, second]))
        words = restored(words, shared.value)
        order = np.lexsort((words, spread(words, homes)))
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        pair = rank[at[:len(first)]] * len(words) + rank[at[len(first):]]
        at = np.argsort(pair)
        pair = pair[at]
        new = np.append(True, pair[1:] != pair[:-1])
        start = np.flatnonzero(new)
        count = np.add.reduceat(count[at], start)
        first, second = np.divmod(pair[start], len(words))
        number = np.empty(len(at), np.int64)
        number[at] = np.cumsum(new) - 1
        places, lo = [], 0
        for size, doc, texts in zip(part.column("size"), part.column("doc"), part.column("texts")):
            size = unpacked(size.as_py())
            place = np.sort(np.repeat(number[lo:lo + len(size)], size) * texts.as_py() + unpacked(doc.as_py()))
            places.append(packed(np.diff(place, prepend=0), np.int64))
            lo += len(size)
        places = pa.StructArray.from_arrays([*(part.column(c).combine_chunks() for c in ("start", "texts")), pa.array(places),
                                             part.column("keys").combine_chunks()], names=["start", "texts", "places", "keys"])
        return pa.table({"block": [key[0].as_py()], "words": [packed(shortened(words[order], shared.value), np.int64)],
                         "first": [packed(np.diff(first, prepend=0))], "second": [packed(second)], "count": [packed(count)],
                         "once": [int((count == 1).sum())], "twice": [int((count == 2).sum())],
                         "places": pa.ListArray.from_arrays(pa.array([0, len(places)], pa.int32()), places)})

    small_batches(docs.sparkSession)
    return (named.mapInArrow(count, "block long, first binary, second binary, count binary, size binary, doc binary, start long, texts long, "
                                    f"keys array<{kind}>")
            .repartition(blocks, "block").groupBy("block")
            .applyInArrow(combine, "block long, words binary, first binary, second binary, count binary, once long, twice long, "
                                   f"places array<struct<start: long, texts: long, places: binary, keys: array<{kind}>>>"))


def table_weights(discount: float) -> np.ndarray:
    """Logarithms of the generalized Stirling numbers: ways to seat ``c`` customers at ``t`` tables."""
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[1, 1] = 0.0
    t = np.arange(1, EXACT + 1)
    for c in range(1, EXACT):
        with np.errstate(divide="ignore"):
            ways[c + 1, 1:] = np.logaddexp(ways[c, :-1], ways[c, 1:] + np.log(np.maximum(c - discount * t, 0)))
    return ways


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, ways: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of each dish; ``fresh`` is the weight of opening a table for it."""
    tables = np.ones(len(customers), np.int64)
    seated = np.minimum(customers, EXACT)
    for c in np.unique(seated[seated > 1]):
        here = np.flatnonzero(seated == c)
        for lo in range(0, len(here), 1 << 14):
            part = here[lo:lo + (1 << 14)]
            weight = ways[c, 1:c + 1] + np.arange(1, c + 1) * np.log(fresh[part])[:, None]
            tables[part] = 1 + np.argmax(weight + rng.gumbel(size=weight.shape), axis=1)
    left = np.flatnonzero(customers > EXACT)
    while len(left):
        group = np.minimum(seated[left] // 4, customers[left] - seated[left])
        chance = fresh[left] / (fresh[left] + seated[left] - discount * tables[left])
        tables[left] += rng.binomial(group, chance)
        seated[left] += group
        left = left[seated[left] < customers[left]]
    return tables


class Restaurants:
    """Discounts, and after each sweep the parent restaurant's customers and tables.

    ``known`` holds a word's totals after a sweep, in rows: its count, the tables in its own restaurant, and its
    customers and tables in the parent restaurant.
    """

    def __init__(self, words: int):
        self.uniform = 1.0 / (words + 1)
        self.totals: list[tuple[int, int]] = []

    def set_discounts(self, discount: float, parent_discount: float) -> None:
        self.discount, self.parent_discount = discount, parent_discount
        self.ways, self.parent_ways = table_weights(discount), table_weights(parent_discount)

    def parent(self, sweep: long, known: np.ndarray) -> np.ndarray:
        """Words' probabilities in the parent restaurant."""
        (all_customers, all_tables), d = self.totals[sweep], self.parent_discount
        return (known[2] - d * known[3] + (STRENGTH + d * all_tables) * self.uniform) / (STRENGTH + all_customers)

    def tables(self, sweep: int, block: int, first, second, count, known) -> np.ndarray:
        """Draw the tables of a block's pairs, given the totals after the sweep before; always the same for a sweep."""
        tables = np.minimum(count, 1).astype(np.int64)
        many = np.flatnonzero(count > 1)
        if sweep and len(many):
            fresh = (STRENGTH + self.discount * known[1])[first[many]] * self.parent(sweep - 1, known)[second[many]]
            tables[many] = seat(count[many], fresh, self.discount, self.ways, np.random.default_rng([SEED, sweep, 0, block]))
        return tables

    def parent_tables(self, sweep: long, home: long, customers: np.ndarray) -> np.ndarray:
        """Draw the parent restaurant's tables of a home's words."""
        tables = np.minimum(customers, 1)
        many = np.flatnonzero(customers > 1)
        if sweep and len(many):
            fresh = np.full(len(many), (STRENGTH + self.parent_discount * self.totals[sweep - 1][1]) * self.uniform)
            tables[many] = seat(customers[many], fresh, self.parent_discount, self.parent_ways, np.random.default_rng([SEED, sweep, 1, home]))
        return tables

    def chances(self, block: int, first, second, count, known: dict[int, np.ndarray]) -> np.ndarray:
        """Probability of each pair's word after its previous word, averaged over the samples."""
        total = np.zeros(len(count))
        for k in range(BURN_IN + 1, BURN_IN + SAMPLES + 1):
            tables, now = self.tables(k, block, first, second, count, known[k - 1]), known[k]
            shared = (STRENGTH + self.discount * now[1])[first] * self.parent(k, now)[second]
            total += (count - self.discount * tables + shared) / (STRENGTH + now[0][first])
        return total / SAMPLES


class Model:
    """Blocks of pairs, the words' totals after each sweep (``known``), and what all tasks share."""

    def __init__(self, docs: DataFrame, held_out: str, text: str, key: str | None = None):
        words = kept(word_counts(docs, held_out, text))
        sums = words.agg(F.sum("count"), F.count_if(F.col("count") > 0), F.sum("all")).first()
        self.train_tokens, self.words, every = (x or 0 for x in sums)
        self.blocks = 1 + every // BLOCK_TOKENS
        self.homes = 1 + self.blocks // HOME_BLOCKS
        self.frequent = docs.sparkSession.sparkContext.broadcast(most_frequent(words))
        self.pairs = kept(pair_blocks(docs, held_out, text, key, self.blocks, self.homes, self.frequent))
        self.restaurants = Restaurants(self.words)
        self.known: list[DataFrame] = []
        for sweep in range(BURN_IN + SAMPLES + 1):
            self.sweep(sweep)

    def seated(self, sweeps: list[int], column: str = "words") -> DataFrame:
        """The blocks' pairs with their words' totals after the given sweeps, beside the words or the places."""
        pairs = self.pairs.select("block", column, "first", "second", "count").repartition(self.blocks, "block")
        if not sweeps:
            return pairs.withColumn("known", F.expr("cast(null as array<struct<sweep: long, home: long, totals: binary>>)"))
        # the words' counts come with the first sweep
        known = self.known[0]
        for k in sorted({*sweeps} - {0}):
            known = known.union(self.known[k])
        known = known.repartition(self.blocks, "block").groupBy("block").agg(F.collect_list(F.struct("sweep", "home", "totals")).alias("known"))
        return pairs.join(known, "block")

    def sweep(self, sweep: long) -> None:
        """Draw all tables once, first one for each pair, and keep the words' new totals."""
        homes, shared, restaurants = self.homes, self.frequent, self.restaurants

        def letters(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    words, first, second, count, known = opened(row)
                    tables = restaurants.tables(sweep, row["block"], first, second, count, known.get(sweep - 1))
                    sums = np.stack([np.bincount(at, n, len(words)) for at, n in ((second, count), (first, tables), (second, tables))])
                    edges = np.searchsorted(spread(restored(words, shared.value), homes), np.arange(homes + 1))
                    parts = [(h, row["block"], packed(words[lo:hi], np.int64), packed(sums[:, lo:hi]))
                             for h, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])) if hi > lo]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*parts)], names=["home", "block", "words", "sums"])

        def answers(key, part):
            home = key[0].as_py()
            part = part.sort_by("block")
            words = [unpacked(x.as_py(), np.int64) for x in part.column("words")]
            edges = np.cumsum([0, *map(len, words)])
            at, distinct = pd.factorize(np.concatenate(words))
            order = np.argsort(restored(distinct, shared.value))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            at = rank[at]
            sums = np.hstack([unpacked(x.as_py()).reshape(3, -1) for x in part.column("sums")])
            known = np.stack([np.bincount(at, x, len(distinct)).astype(np.int64) for x in sums])
            known = np.vstack([known, restaurants.parent_tables(sweep, home, known[2])])
            once, twice = ((known[2] == n).sum() for n in (1, 2))
            # most words have nearly as many tables as customers, and small differences take little room
            sent = np.stack([known[0] * (sweep == 0), known[0] - known[1], known[0] - known[2], known[3]])
            # the home's own totals stand in one of its rows
            own = np.zeros((4, len(words)), np.int64)
            own[:, 0] = known[2].sum(), known[3].sum(), once, twice
            return pa.table({"block": part.column("block"), "sweep": [sweep] * len(words),
                             "home": [home] * len(words),
                             "totals": [packed(sent[:, at[lo:hi]], np.int64) for lo, hi in zip(edges[:-1], edges[1:])],
                             **dict(zip(("customers", "tables", "once", "twice"), own))})

        asked = self.seated([sweep - 1] if sweep else []).mapInArrow(letters, "home long, block long, words binary, sums binary")
        known = kept(asked.repartition(homes, "home").groupBy("home").applyInArrow(
            answers, "block long, sweep long, home long, totals binary, customers long, tables long, once long, twice long"))
        customers, tables, *parent = (x or 0 for x in known.agg(*map(F.sum, ("customers", "tables", "once", "twice"))).first())
        self.known.append(known.select("block", "sweep", "home", "totals"))
        restaurants.totals.append((customers, tables))
        if not sweep:
            own = [x or 0 for x in self.pairs.agg(F.sum("once"), F.sum("twice")).first()]
            # the usual estimate of a discount from what was seen once and twice, kept inside the open interval
            restaurants.set_discounts(*(min(0.95, max(0.05, once / max(1, once + 2 * twice))) for once, twice in (own, parent)))


def opened(row: dict) -> tuple[np.ndarray | None, np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """(words as they travel, if there, first and second word of each pair, count, totals of the words by sweep) of a block."""
    known: dict[int, list[np.ndarray]] = {}
    for x in sorted(row["known"] or [], key=lambda x: x["home"]):
        known.setdefault(x["sweep"], []).append(unpacked(x["totals"], np.int64).reshape(4, -1))
    totals = {k: np.hstack(x) for k, x in known.items()}
    if totals:
        count = totals[0][0].copy()
        totals = {k: np.stack([count, count - x[1], count - x[2], x[3]]) for k, x in totals.items()}
    words = unpacked(row["words"], np.int64) if "words" in row else None
    # pairs are sorted, so their first words are stored as differences
    return words, np.cumsum(unpacked(row["first"])), unpacked(row["second"]), unpacked(row["count"]), totals


def score(docs: DataFrame, held_out: str = "held_out", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model learnt from the rows whose ``held_out`` is false.

    Returns the key, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single
    words with 0.1 added to each count) and ``score``, both as log10 probability of the whole text. A null or empty text is one end token.
    Rows that repeat a key are scored each; a null key stays null; without training rows all words are unknown.
    """
    model = Model(docs, held_out, text, key)
    train_tokens, restaurants = model.train_tokens, model.restaurants
    smooth = math.log10(train_tokens + 0.1 * (model.words + 1))
    kind = docs.schema[key].dataType.simpleString()

    def rate(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.drop_columns(["places"]).slice(i, 1).to_pylist()[0]
                _, first, second, count, known = opened(row)
                chance = np.log10(restaurants.chances(row["block"], first, second, count, known))
                seen = known[BURN_IN + SAMPLES][0][second]
                rates = (seen > 0).astype(float), np.log10(seen + 0.1) / UNIT, chance / UNIT
                start, texts, places, keys = batch.column("places")[i].values.flatten()
                sums = []
                for n, place in zip(texts.to_pylist(), places):
                    at, doc = np.divmod(np.cumsum(unpacked(place.as_py(), np.int64)), n)
                    tokens = np.bincount(doc)
                    here = np.flatnonzero(tokens)
                    sums.append(packed(np.stack([here, tokens[here], *(np.rint(np.bincount(doc, x[at])[here]) for x in rates)]), np.int64))
                yield pa.RecordBatch.from_arrays([start, keys, pa.array(sums)], names=["start", "keys", "sums"])

    def total(part):
        keys = pa.concat_arrays([x.values for x in part.column("keys") if len(x)])
        doc, *sums = np.hstack([unpacked(x.as_py(), np.int64).reshape(5, -1) for x in part.column("sums")])
        tokens, known, base, chance = (np.bincount(doc, x, len(keys)) for x in sums)
        return pa.table([keys, pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array([train_tokens] * len(keys), pa.int64()),
                         pa.array(base * UNIT - tokens * smooth), pa.array(chance * UNIT)],
                        names=["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    seated = model.seated(list(range(BURN_IN, BURN_IN + SAMPLES + 1)), "places")
    return (seated.mapInArrow(rate, f"start long, keys array<{kind}>, sums binary").groupBy("start")
            .applyInArrow(total, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("key", key))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them, chosen by key, takes no part in training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score(docs).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
