"""Arrow plumbing shared by the operators: whole columns in, whole columns out.

Every operator runs as ``DataFrame.mapInArrow``, so Spark decides where rows
live and a lost executor only repeats its own tasks. The helpers here bound
what one task holds: texts are handed on about a megabyte at a time, and rows
sorted by a key are handed on one key at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python 1,000 rows at a time if the session has its default of
    10,000, with which a batch and its copies on both sides can take hundreds of megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, "1000")


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds about ``max_bytes`` at most
    (a single longer text is a slice of its own). Empty batches are dropped."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(column: pa.Array) -> list[str]:
    """Python strings of a text column; null counts as the empty text."""
    return pc.fill_null(column, "").to_pylist()


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; null counts as the empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def ragged(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column: row i takes the next ``counts[i]`` values."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              work: Callable[[pa.Array, pa.Array], list]) -> DataFrame:
    """``work(ids, texts)`` on slices of (id, text); its columns make up ``schema``.

    Other columns of ``docs`` are never read, so their names cannot clash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            columns = work(part.column("id"), part.column("text"))
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)

    small_batches(docs.sparkSession)
    names = StructType.fromDDL(schema).names
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                .mapInArrow(run, schema))


def rewrite_texts(docs: DataFrame, text_col: str,
                  work: Callable[[pa.RecordBatch, pa.Array], pa.RecordBatch]) -> DataFrame:
    """Whole rows through ``work(rows, texts)``, which returns rows of the same
    columns: a filter or a changed text that needs no join back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield work(part, part.column(text_col))

    small_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def with_column(rows: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    at = rows.schema.get_field_index(name)
    return rows.set_column(at, rows.schema.field(at), values.cast(rows.schema.field(at).type))


def runs(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, one table for each run of equal keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in key]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            mine = tuple(c[a] for c in columns)
            if held and mine != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = mine
    if held:
        yield pa.Table.from_batches(held)
