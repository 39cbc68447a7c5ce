"""From candidate pairs to verified links and classes, without pairs of a whole group.

Items that are likely alike arrive as a sparse graph of candidate edges. Its
connected components say which items can be linked at all. Each component is
then compared exactly, block by block: a block holds a bounded amount of data,
every pair of blocks is one group of rows in some task, and what leaves the
task is a count for each item and one edge for each item that joins a cluster,
never a row for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.batches import runs
from tally.operators.graph import connected_components
from tally.session import scratch_path

#: compare(a, b) -> boolean matrix: which rows of table a are linked with which of table b.
Compare = Callable[[pa.Table, pa.Table], np.ndarray]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, of known size."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_bounded_broadcast(small: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``small``, a stored table of a few numbers a row, marked for broadcast if it has ``max_rows``
    at most (some 30 MB as a hash table), so that the texts joined with it stay where they are.
    A larger one is joined by a shuffle."""
    return F.broadcast(small) if small.count() <= max_rows else small


def spanning(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from one member of each cluster of a boolean matrix to all others."""
    new_a, new_b = linked.any(1), linked.any(0)
    src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while new_a.any():
        root = int(new_a.argmax())
        row = np.array([root])
        while len(row):
            new_a[row] = False
            column = np.flatnonzero(linked[row].any(0) & new_b)
            new_b[column] = False
            dst += [a[row], b[column]]
            row = np.flatnonzero(linked[:, column].any(1) & new_a)
        src.append(np.full(sum(map(len, dst)) - sum(map(len, src)), a[root]))
    src, dst = np.concatenate(src), np.concatenate(dst)
    return src[src != dst], dst[src != dst]


def linked_classes(edges: DataFrame, attach: Callable[[DataFrame], DataFrame], compare: Compare,
                   block_weight: int) -> DataFrame:
    """(id, n_links, class_id) of every item that has a link; a class is named by its smallest id.

    ``edges`` is (src, dst) of candidates. ``attach`` turns (id, grp) of the items in question
    into (id, grp, copies, weight, payload...): ``copies`` rows stand behind an item and count as
    so many links, ``weight`` is its share of a block's ``block_weight``.
    """
    groups = stored(connected_components(edges, "src", "dst")
                    .select(F.col("node").alias("id"), F.col("component").alias("grp")), "candidate-groups")
    members = stored(attach(groups), "group-members")
    # Blocks by a hash of the id, as many as the group's weight asks for.
    sizes = members.groupBy("grp").agg(F.ceil(F.sum("weight") / block_weight).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (members.join(sizes, "grp").withColumn("block", block)
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
                     .drop("blocks", "other", "weight"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["grp", "low", "high"]):
            low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
            where = table.column("block").to_numpy()
            a, b = table.filter(pa.array(where == low)), table.filter(pa.array(where == high))
            if not a.num_rows or not b.num_rows:
                continue
            linked = compare(a, b)
            ids_a, ids_b = a.column("id").to_numpy(), b.column("id").to_numpy()
            if low == high:
                np.fill_diagonal(linked, False)
            ids, counts = [ids_a], [linked @ b.column("copies").to_numpy()]
            if low != high:
                ids.append(ids_b)
                counts.append(linked.T @ a.column("copies").to_numpy())
            src, dst = spanning(linked, ids_a, ids_b)
            ids, counts = np.concatenate([*ids, src]), np.concatenate([*counts, np.zeros(len(src), np.int64)])
            other = np.concatenate([ids[:len(ids) - len(src)], dst])
            some = (counts > 0) | (ids != other)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(other[some]), pa.array(counts[some].astype(np.int64))],
                ["id", "other", "links"])

    found = stored(placed.repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high")
                         .mapInArrow(verify, "id long, other long, links long"), "verified-links")
    classes = connected_components(found.where("id <> other"), "id", "other")
    return (found.groupBy("id").agg(F.sum("links").alias("n_links")).where("n_links > 0")
                 .join(classes.select(F.col("node").alias("id"), F.col("component").alias("class_id")), "id"))
