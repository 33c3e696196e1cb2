"""Helpers the text operators share: reading tables, and Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..session import configure, run_dir, shared_dir

# Bytes of text that one vectorised step works on; a single longer text is still taken whole.
STEP_BYTES = 4 << 20

BATCH_ROWS = 1000

# Maps bytes A-Z to a-z and leaves all others, so UTF-8 text keeps its non-ASCII characters.
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, read through Spark, in a session set up for the operators."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the cluster's shared checkpoint folder and read from there."""
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return frame.checkpoint()


def written(frame: DataFrame, job: str) -> DataFrame:
    """The same rows from a Parquet table in a new folder of the shared folder; smaller on disk than a checkpoint."""
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Send at most as many rows at a time to Python as long texts allow in a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def strings(column: pa.Array) -> pa.Array:
    """A text column with nulls read as empty text."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case.

    Arrow's own function returns other rows' bytes for slices that were cast, so the bytes are mapped here.
    """
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    letters = pa.py_buffer(data[offsets[0]:offsets[-1]].to_pybytes().translate(LOWER_ASCII) if data else b"")
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), letters])


def steps(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``STEP_BYTES`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = np.cumsum(size) // STEP_BYTES
        edges = np.flatnonzero(np.diff(part)) + 1
        for lo, hi in zip([0, *edges], [*edges, batch.num_rows]):
            yield batch.slice(lo, hi - lo)
    # workers live on between tasks and stages; what this one held goes back
    pa.default_memory_pool().release_unused()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def with_measures(frame: DataFrame, text: str, carry: list[str], fields: str, measure, name: str) -> DataFrame:
    """The ``carry`` columns of a table and one struct column ``name`` measured from its text column.

    ``measure`` gets an Arrow array of texts (nulls as empty) and returns one array per field of ``fields``. The
    struct keeps the measures apart from carried columns of any name.
    """
    kind = T._parse_datatype_string(fields)
    schema = T.StructType([*(frame.schema[c] for c in carry), T.StructField(name, kind)])
    names, types = [*carry, name], [to_arrow_type(f.dataType) for f in kind]

    def run(batches):
        for batch in steps(batches, "_text"):
            arrays = [pa.array(x, t) if not isinstance(x, pa.Array) else x.cast(t)
                      for x, t in zip(measure(strings(batch.column(batch.num_columns - 1))), types)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.StructArray.from_arrays(arrays, names=kind.names)], names=names)

    small_batches(frame.sparkSession)
    return frame.select(*(F.col(f"`{c}`") for c in carry), F.col(text).alias("_text")).mapInArrow(run, schema)


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of many texts: ``codes`` into ``distinct``, and each word's text in ``doc``."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        self.distinct = coded.dictionary
        codes = np.asarray(coded.indices)
        doc = np.repeat(np.arange(len(texts)), np.diff(np.asarray(lists.offsets)))
        # white space at either end of a text gives an empty part, which is no word
        real = np.asarray(pc.binary_length(self.distinct)) > 0
        keep = real[codes] if len(codes) else np.zeros(0, bool)
        self.codes, self.doc, self.texts = codes[keep], doc[keep], len(texts)

    def count(self, chosen: np.ndarray | None = None, weights: np.ndarray | None = None) -> np.ndarray:
        """Per text, the number (or the summed weights) of all or the chosen words."""
        doc = self.doc if chosen is None else self.doc[chosen]
        if weights is not None and chosen is not None:
            weights = weights[chosen]
        return np.bincount(doc, weights, minlength=self.texts).astype(np.int64)
