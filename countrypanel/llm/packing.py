"""Packing token sequences: texts are tokenized and placed into training sequences of a fixed capacity.

The packing is best-fit decreasing over all pieces at once: longest pieces first, each into the open sequence with
the least room that still takes it. A segment tree over the remaining capacities finds that sequence in logarithmic
time. Pieces of one length are alike, so the plan handles them in runs: it needs only the number of pieces per
length, whose size is bounded by the capacity, and gives the same sequences as placing documents one by one.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import ranges, small_batches, steps, stored, strings, table

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a worker keeps between batches; rarer ones are encoded again.
KEPT_WORDS = 300_000
# A full stop or comma that ends a word: the tokenizer parts it from the letter before it in any case.
LAST_MARK = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,])(\s|$)"

_tokenizers: dict[int, tuple] = {}


class RoomTree:
    """Segment tree over remaining capacities that tells the smallest occupied one of at least a given size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, room: int, used: bool) -> None:
        node = room + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = least + self.leaves
        while not self.used[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.used[2 * node])
        return node - self.leaves


def plan_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Each row (length, first, sequence, each, offset) says: the pieces of this length from number ``first`` on go to
    sequences counted from ``sequence``, ``each`` of them in a row per sequence, beginning at ``offset``.
    """
    tree, opened, runs, sequences = RoomTree(capacity), {}, [], 0

    def put(room: int, first: int, number: int) -> None:
        if number and room:
            opened.setdefault(room, []).append((first, number))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        left, done = counts[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                each = room // length
                first, number = sequences, -(-left // each)
                sequences += number
            else:
                each = room // length
                first, number = opened[room].pop()
                if not opened[room]:
                    tree.mark(room, False)
            runs.append((length, done, first, each, capacity - room))
            full, rest = divmod(left, each)
            if number <= full:
                put(room - each * length, first, number)
                placed = number * each
            else:
                put(room - each * length, first, full)
                if rest:
                    put(room - rest * length, first + full, 1)
                put(room, first + full + bool(rest), number - full - bool(rest))
                placed = left
            left, done = left - placed, done + placed
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def _tokenizer(model: str):
    """The worker's tokenizer for this model text, one for plain words, and the ids of words it has met.

    A word of Latin letters in lower case needs no normalizing or splitting, so the second one leaves that out.
    """
    key = hash(model)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        plain = Tokenizer.from_str(model)
        plain.normalizer = normalizers.Sequence([])
        plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        _tokenizers[key] = (Tokenizer.from_str(model), plain, {})
    return _tokenizers[key]


def encode_texts(texts: pa.Array, model: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and each text's number of ids.

    The tokenizer never joins characters across white space, so each distinct word is encoded once.
    """
    import pyarrow.compute as pc

    tokenizer, plain, known = _tokenizer(model)
    # the same ids with fewer distinct words; special tokens are told by their case
    texts = pc.replace_substring_regex(texts, LAST_MARK, r"\1 \2\3")
    if not pc.any(pc.match_substring(texts, "<|")).as_py():
        texts = pc.ascii_lower(texts)
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    new = [w for w in distinct if w not in known]
    latin = [w for w in new if w.isalpha() and max(w) < "\u0100"]
    other = [w for w in new if not (w.isalpha() and max(w) < "\u0100")]
    fresh = {w: array("I", e.ids).tobytes() for words_, coder, given in (
        (latin, plain, [w.lower() for w in latin]), (other, tokenizer, other))
        for w, e in zip(words_, coder.encode_batch_fast(given, add_special_tokens=False))}
    ids = [known[w] if w in known else fresh[w] for w in distinct]
    if len(known) < KEPT_WORDS:
        known.update(fresh)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), dtype="<u4")
    codes = np.asarray(coded.indices)
    lengths = sizes[codes]
    out = flat[ranges((np.cumsum(sizes) - sizes)[codes], lengths)] if len(codes) else flat
    edges = np.concatenate([[0], np.cumsum(lengths)])[np.asarray(words.offsets) - words.offsets[0].as_py()]
    return out, np.diff(edges)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every text, add ``end_id``, and cut what is longer than ``capacity``.

    ``tokenizer`` is the path, on the submitting machine, of a ``tokenizers`` file of the kind that lower-cases text and
    drops white space. Returns the key, ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``token_ids`` (little-endian unsigned 32-bit). A null or empty text
    gives one piece that holds only ``end_id``; other columns are ignored; repeated rows are tokenized each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches):
        for batch in steps(batches, "text"):
            ids, sizes = encode_texts(strings(batch.column("text")), model.value)
            ends = np.cumsum(sizes + 1)
            whole = np.full(int(ends[-1]), end_id, dtype="<u4")
            starts = ends - sizes - 1
            whole[ranges(starts, sizes)] = ids
            number = -(-(sizes + 1) // capacity)
            row = np.repeat(np.arange(len(sizes)), number)
            piece = ranges(np.zeros(len(sizes), np.int64), number)
            start = piece * capacity
            length = np.minimum(sizes[row] + 1 - start, capacity)
            # pieces stand in the order of their ids, so their ends are the offsets of one binary column
            offsets = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int64)
            tokens = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(whole)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 tokens.cast(pa.binary())], names=[key, "piece", "start", "length", "token_ids"])

    kind = docs.schema[key].dataType.simpleString()
    small_batches(docs.sparkSession)
    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(
        pieces, f"`{key}` {kind}, piece int, start long, length long, token_ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there; ``length`` must be from 1 to ``capacity``.

    All other columns are kept. Rows are stored once, since a piece's place follows from its number among the pieces
    of its length, and that number must not change between the two passes. An empty table stays empty.
    """
    spark = pieces.sparkSession
    names = pieces.columns

    def number(batches):
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = np.asarray(batch.column("length")).astype(np.int64)
            order = np.argsort(length, kind="stable")
            count = np.bincount(length, minlength=capacity + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(count) - count, count)
            nth += seen[length]
            seen += count
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(nth)],
                                             names=[*names, "_part", "_nth"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    rows = stored(pieces.mapInArrow(number, f"{schema}, _part int, _nth long"))
    parts = rows.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # at most one row per length up to the capacity
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(plan_runs(counts, capacity))

    def place(batches):
        length, start, sequence, each, offset = runs.value.T
        # runs come by falling length and rising number, so one sorted key finds a piece's run
        order = np.lexsort((start, length))
        length, start, sequence, each, offset = (x[order] for x in (length, start, sequence, each, offset))
        edge = np.searchsorted(length, np.arange(capacity + 2))
        for batch in batches:
            size, rank = (np.asarray(batch.column(c)).astype(np.int64) for c in ("length", "_rank"))
            run = np.empty(len(size), np.int64)
            for one in np.unique(size):
                here = size == one
                run[here] = edge[one] + np.searchsorted(start[edge[one]:edge[one + 1]], rank[here], side="right") - 1
            step, turn = np.divmod(rank - start[run], each[run])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence[run] + step), pa.array(offset[run] + turn * size)],
                names=[*names, "sequence_id", "offset"])

    ranked = rows.join(first, ["_part", "length"]).select(*names, (F.col("_nth") + F.col("_before")).alias("_rank"))
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(table(spark, data_dir, "documents"), tokenizer)
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
