"""Join documents whose sets of five-word shingles are alike (Jaccard 0.8 or more).

Equal texts are one item from the start. Each item gets MinHash values in
several sequences, the keys of an LSH forest: in every tree, items that share a
longer prefix are more alike. Every text is given a made-up twin right at the
threshold. Matching starts from the full key and shortens the prefix until enough
of these twins meet in some tree. The items under one prefix are a subtree; all are
tied to the smallest of them, so a crowded one costs an edge for each item, not for each pair.
The groups that arise are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import ragged, slices, small_batches, utf8_buffer
from tally.llm.classes import linked_classes, stored, with_bounded_broadcast
from tally.llm.hashing import Words, minhashes, mix, powers, shingles
from tally.llm.samples import hashed_sample
from tally.sources.tables import load_table


#: What a document adds to the weight of its block besides its shingles. Comparing two blocks
#: holds a cell for each pair of documents, so many short texts fill a block as a few long ones do.
DOCUMENT_WEIGHT = 800


def twin_depths(texts: DataFrame, width: int, trees: int, longest: int, threshold: float) -> DataFrame:
    """(text_hash, depth): for each text, the longest prefix that it shares in some tree with a
    made-up twin.

    A twin has as many of the text's shingles exchanged for new ones as ``threshold`` allows, or
    one left out. Texts too short for either are only similar to equal ones and have no row.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, first = shingles(Words(*utf8_buffer(part.column("text"))), width)
            sets, rows = [], []  # two sets for each of these rows
            for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
                own = np.unique(values[a:b])
                changed = int(len(own) * (1 - threshold) / (1 + threshold))
                order = np.argsort(mix(own))
                if changed:
                    twin = np.concatenate([own[order[changed:]], mix(own[order[:changed]] + np.uint64(1))])
                elif len(own) and len(own) - 1 >= threshold * len(own):
                    twin = own[order[1:]]
                else:
                    continue
                sets += [own, twin]
                rows.append(row)
            if sets:
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                low = minhashes(np.concatenate(sets), ends, trees * longest).reshape(-1, 2, trees, longest)
                depth = np.logical_and.accumulate(low[:, 0] == low[:, 1], axis=2).sum(2).max(1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_hash").take(pa.array(rows)), pa.array(depth.astype(np.int32))],
                    ["text_hash", "depth"])

    return (texts.select("text", F.xxhash64("text").alias("text_hash"))
                 .mapInArrow(work, "text_hash long, depth int"))


def recall_by_prefix(texts: DataFrame, width: int, trees: int, longest: int, threshold: float,
                     sample: int | None = None) -> list[float]:
    """Measured on all different texts, or on about ``sample`` of them: the share of twins found with
    prefixes of 0, 1, ... ``longest`` hashes. All 1 if no text can have a similar one that differs."""
    some = texts if sample is None else hashed_sample(texts, "id", sample)
    counts = dict(twin_depths(some, width, trees, longest, threshold).distinct().groupBy("depth").count().collect())
    total = sum(counts.values())
    return [sum(n for d, n in counts.items() if d >= length) / total if total else 1.0 for length in range(longest + 1)]


def prefix_length(found: list[float], recall: float) -> int:
    """Shorten the prefix from its full length until the measured recall is reached; one hash at least."""
    length = len(found) - 1
    while length > 1 and found[length] < recall:
        length -= 1
    return length


def signatures(docs: DataFrame, width: int, trees: int, prefix: int) -> DataFrame:
    """(id, high, low, weight, prefixes): the text's 128-bit key, shingle count and tree keys.
    The key is null for texts without words and rows without id."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(*utf8_buffer(part.column("text")))
            count = np.diff(words.first)
            some = np.flatnonzero(count)
            keys = np.zeros((2, len(count)), np.int64)
            for k, own in enumerate((words.hash, mix(words.hash + np.uint64(1)))):
                # A word's factor grows with its place in the text.
                place = np.arange(len(own)) - np.repeat(words.first[:-1], count)
                if len(some):
                    keys[k, some] = mix(np.add.reduceat(own * powers(int(count.max()))[0][place],
                                                        words.first[some])).view(np.int64)
            values, first = shingles(words, width)
            low = minhashes(values, first, trees * prefix).reshape(len(some), trees, prefix).astype(np.uint64)
            tree_key = np.tile(np.arange(trees, dtype=np.uint64), (len(some), 1))
            for k in range(prefix):
                tree_key = mix(tree_key ^ low[:, :, k]) + np.uint64(1)
            absent = (count == 0) | part.column("id").is_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(keys[0], mask=absent), pa.array(keys[1], mask=absent),
                 pa.array(np.diff(first)), ragged(tree_key.view(np.int64).ravel(), np.where(count > 0, trees, 0), pa.int64())],
                ["id", "high", "low", "weight", "prefixes"])

    return docs.mapInArrow(work, "id long, high long, low long, weight long, prefixes array<long>")


def shingle_sets(members: DataFrame, width: int) -> DataFrame:
    """(id, grp, copies, weight, text) with the sorted distinct shingles in place of the text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, first = shingles(Words(*utf8_buffer(part.column("text"))), width)
            sets = [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]
            size = np.array([len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("id", "grp", "copies")), pa.array(size + DOCUMENT_WEIGHT),
                 ragged(np.concatenate(sets).view(np.int64), size, pa.int64())],
                ["id", "grp", "copies", "weight", "shingles"])

    return (members.select("id", "grp", "copies", "text")
                   .mapInArrow(work, "id long, grp long, copies long, weight long, shingles array<long>"))


def jaccard_at_least(threshold: float, columns: int = 2048):
    """Compare two tables of shingle sets by products of their incidence matrices."""
    def compare(a: pa.Table, b: pa.Table) -> np.ndarray:
        sides = []
        for table in (a, b):
            sets = table.column("shingles").combine_chunks()
            size = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            sides.append((sets.flatten().to_numpy(), np.repeat(np.arange(len(size)), size), size))
        (va, ra, sa), (vb, rb, sb) = sides
        common = np.intersect1d(va, vb)
        shared = np.zeros((len(sa), len(sb)), np.float32)
        for start in range(0, len(common), columns):
            some = common[start:start + columns]
            parts = []
            for v, r, size in sides:
                at = np.minimum(np.searchsorted(some, v), len(some) - 1)
                hit = some[at] == v
                matrix = np.zeros((len(size), len(some)), np.float32)
                matrix[r[hit], at[hit]] = 1
                parts.append(matrix)
            shared += parts[0] @ parts[1].T
        return shared >= threshold / (1 + threshold) * (sa[:, None] + sb) - 1e-3

    return compare


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                      width: int = 5, trees: int = 12, longest: int = 8, recall: float = 0.995,
                      block_weight: int = 2_000_000) -> DataFrame:
    """(doc_id, n_links, class_id, kept) of each document.

    ``n_links`` counts the other documents at ``threshold`` or more; a class holds all
    documents linked directly or through others and is named by its smallest id, the one
    ``kept``. Words are split at white space, A-Z in lower case; a text of fewer than
    ``width`` words is one shingle. Texts without words are linked with nothing. Rows
    without id have no class and are kept. Repeated rows are one item; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prefix = prefix_length(recall_by_prefix(texts, width, trees, longest, threshold), recall)
    signed = stored(signatures(texts, width, trees, prefix), "signatures")
    items = stored(signed.where("high is not null").groupBy("high", "low")
                         .agg(F.min("id").alias("item"), F.count(F.lit(1)).alias("copies"),
                              F.first("prefixes").alias("prefixes")), "distinct-texts")
    keys = items.select("item", F.explode("prefixes").alias("prefix"))
    hubs = keys.groupBy("prefix").agg(F.min("item").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = (keys.join(hubs, "prefix").where("item <> hub")
                 .select(F.col("hub").alias("src"), F.col("item").alias("dst")).distinct())

    def attach(groups: DataFrame) -> DataFrame:
        wanted = stored(groups.join(items.select(F.col("item").alias("id"), "copies"), "id"), "wanted-texts")
        return shingle_sets(texts.join(with_bounded_broadcast(wanted), "id"), width).dropDuplicates(["id"])

    linked = linked_classes(edges, attach, jaccard_at_least(threshold), block_weight)
    classes = items.join(linked, items["item"] == linked["id"], "left").select(
        "high", "low", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_id", "item").alias("class_id"))
    return (signed.select("id", "high", "low").join(classes, ["high", "low"], "left")
                  .select(F.col("id").alias("doc_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                          F.coalesce("class_id", "id").alias("class_id"),
                          F.coalesce(F.coalesce("class_id", "id") == F.col("id"), F.lit(True)).alias("kept")))


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows, all columns kept, without those that ``similar_documents`` doesn't keep."""
    gone = stored(similar_documents(docs, id_col, text_col, **settings).where("not kept")
                  .select(F.col("doc_id").alias("gone")).distinct(), "similar-documents")
    return docs.join(with_bounded_broadcast(gone), docs[id_col] == gone["gone"], "left_anti")


def similar_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the documents table."""
    return similar_documents(load_table(spark, root, "documents"))
