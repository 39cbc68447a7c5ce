"""Drop lines that many documents share, keeping each in one document.

Lines are compared by 128-bit hashes of their stripped, lower-cased bytes. One
aggregation finds the hashes held by enough documents. They are packed into a
minimal perfect hash in shards: every key gets its own slot in compact arrays
of fingerprints, document counts and keepers, at about three extra bits a key.
Documents then probe the arrays where they stand: no line is joined and no
document text is shuffled.

The arrays travel to the tasks in blocks of bounded size. If they need more
than one block, the documents are rewritten once for each further block.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import rewrite_texts, runs, slices, small_batches, with_column
from tally.llm.hashing import mix
from tally.session import scratch_path
from tally.sources.tables import load_table

WHITE = b" \t\n\v\f\r"
MARK = 0x9E3779B97F4A7C15


def line_key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """Two 64-bit hashes of a line, or None if it is too short to count.
    Continuation bytes don't count as code points."""
    key = line.strip(WHITE).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    both = xxhash.xxh3_128_intdigest(key)
    return both >> 64, both & (1 << 64) - 1


class LineIndex:
    """Minimal perfect hash over the keys of one shard.

    Level after level, keys that land alone in a bit array twice their number
    are settled there, and the rest go on. A key's slot is the number of set
    bits before its own. Foreign keys get some slot too; the fingerprint tells.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray, count: np.ndarray, keeper: np.ndarray):
        self.levels: list[np.ndarray] = []
        left = np.arange(len(high))
        while len(left):
            spot = self._spot(high[left], low[left], len(self.levels), 2 * len(left))
            hits = np.bincount(spot, minlength=2 * len(left))
            self.levels.append(np.packbits(hits == 1))
            left = left[hits[spot] != 1]
        self.sizes = [len(high)]
        self._prepare()
        slot, _ = self.slots(high, low)
        self.fingerprint, self.count = np.empty_like(low), np.empty(len(high), np.uint32)
        self.keeper = np.empty_like(keeper)
        self.fingerprint[slot], self.keeper[slot] = low, keeper
        self.count[slot] = np.minimum(count, 2 ** 32 - 1)

    @staticmethod
    def _spot(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        """Both halves count anew on every level, so keys that share one half part sooner or later."""
        start = mix(high + np.uint64((level + 1) * MARK % (1 << 64)))
        return (mix(start + low) % np.uint64(size)).astype(np.int64)

    def _prepare(self) -> None:
        """Bit-array sizes and running counts of set bits, by byte."""
        sizes, ranks, before = [], [], 0
        left = self.sizes[0]
        for bits in self.levels:
            ones = np.bitwise_count(bits).astype(np.int64)
            ranks.append(before + np.concatenate([[0], np.cumsum(ones)]))
            sizes.append(2 * left)
            settled = int(ones.sum())
            before, left = before + settled, left - settled
        self.sizes, self.ranks = [self.sizes[0], *sizes], ranks

    def slots(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(slot, found): found is False where no level holds the key."""
        slot, found = np.zeros(len(high), np.int64), np.zeros(len(high), bool)
        open_ = np.arange(len(high))
        for level, bits in enumerate(self.levels):
            spot = self._spot(high[open_], low[open_], level, self.sizes[level + 1])
            byte, shift = spot >> 3, 7 - (spot & 7)
            hit = (bits[byte] >> shift & 1).astype(bool)
            inside = np.bitwise_count(bits[byte].astype(np.uint16) >> (shift + 1))
            slot[open_[hit]] = self.ranks[level][byte[hit]] + inside[hit]
            found[open_[hit]] = True
            open_ = open_[~hit]
        return slot, found

    def shared(self, high: np.ndarray, low: np.ndarray, doc: np.ndarray, min_docs: int) -> np.ndarray:
        """True for lines that ``min_docs`` documents hold and another one keeps."""
        slot, found = self.slots(high, low)
        return (found & (self.fingerprint[slot] == low) & (self.count[slot] >= min_docs)
                & (self.keeper[slot] != doc))


def line_holders(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """(high, low, n_docs, keeper) of every line key found in ``min_docs`` documents."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keys, owner = [], []
            for doc, text in zip(part.column("id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                mine = {k for line in (text or b"").split(b"\n") if (k := line_key(line, min_chars))}
                keys += mine
                owner += [doc] * len(mine)
            table = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(table[:, 0]), pa.array(table[:, 1]), pa.array(owner, pa.int64())], ["high", "low", "doc"])

    known = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    return (known.mapInArrow(work, "high long, low long, doc long").groupBy("high", "low")
                 .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("keeper"))
                 .where(F.col("n_docs") >= min_docs))


def build_index(holders: DataFrame, shards: int) -> DataFrame:
    """(shard, bytes, body): the pickled ``LineIndex`` of each shard, built where its keys are."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["shard"]):
            high, low, count, keeper = (table.column(c).to_numpy() for c in ("high", "low", "n_docs", "keeper"))
            body = pickle.dumps(LineIndex(high.view(np.uint64), low.view(np.uint64), count, keeper))
            yield pa.RecordBatch.from_arrays(
                [table.column("shard").slice(0, 1).combine_chunks(), pa.array([len(body)], pa.int64()),
                 pa.array([body], pa.binary())], ["shard", "bytes", "body"])

    return (holders.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
                   .repartition("shard").sortWithinPartitions("shard")
                   .mapInArrow(build, "shard int, bytes long, body binary"))


def drop_lines(docs: DataFrame, index: Broadcast, shards: int, id_col: str, text_col: str,
               min_chars: int, min_docs: int) -> DataFrame:
    """The same rows without the lines that the broadcast shards know and another document keeps."""
    def work(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        lines = [None if t is None else t.split(b"\n") for t in texts.cast(pa.binary()).to_pylist()]
        keys, place = [], []
        for i, own in enumerate(lines):
            for j, line in enumerate(own or ()):
                if key := line_key(line, min_chars):
                    keys.append(key)
                    place.append((i, j))
        if not keys:
            return rows
        high, low = np.array(keys, np.uint64).T
        at = np.array(place)
        ids = pc.fill_null(rows.column(id_col).cast(pa.int64()), -1 << 63).to_numpy()[at[:, 0]]
        shard = np.mod(high.view(np.int64), shards)
        drop = np.zeros(len(high), bool)
        for number, body in index.value.items():
            mine = np.flatnonzero(shard == number)
            drop[mine] = body.shared(high[mine], low[mine], ids[mine], min_docs)
        for i, j in at[drop]:
            lines[i][j] = None
        for i in np.unique(at[drop][:, 0]):
            lines[i] = [line for line in lines[i] if line is not None]
        return with_column(rows, text_col, pa.array(
            [None if own is None else b"\n".join(own) for own in lines], pa.binary()).cast(pa.string()))

    return rewrite_texts(docs, text_col, work)


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                 min_docs: int = 5, shard_keys: int = 100_000, block_bytes: int = 64 << 20) -> DataFrame:
    """The same rows and columns; lines whose key has ``min_chars`` code points or more and
    occurs in ``min_docs`` documents or more stay only in the document of the largest id.

    A key is the line stripped of ASCII white space, A-Z in lower case. Each row counts as a
    document; rows with a null id hold no line against others but lose shared ones. Null and
    empty texts stay as they are; other columns are passed on.
    """
    spark = docs.sparkSession
    small_batches(spark)
    holders_path = scratch_path(spark, "line-holders")
    line_holders(docs, id_col, text_col, min_chars, min_docs).write.parquet(holders_path)
    holders = spark.read.parquet(holders_path)
    shards = -(-holders.count() // shard_keys)
    if not shards:
        return docs
    index_path = scratch_path(spark, "line-index")
    build_index(holders, shards).write.parquet(index_path)
    index = spark.read.parquet(index_path)
    blocks: list[list[int]] = [[]]
    room = block_bytes
    for row in index.select("shard", "bytes").sort("shard").collect():
        if row["bytes"] > room and blocks[-1]:
            blocks.append([])
            room = block_bytes
        blocks[-1].append(row["shard"])
        room -= row["bytes"]
    for number, block in enumerate(blocks):
        if number:  # one block in memory at a time
            path = scratch_path(spark, "line-pass")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
        loaded = {r["shard"]: pickle.loads(r["body"])
                  for r in index.where(F.col("shard").isin(block)).select("shard", "body").toLocalIterator()}
        docs = drop_lines(docs, spark.sparkContext.broadcast(loaded), shards, id_col, text_col, min_chars, min_docs)
    return docs


def shared_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) of every document after ``dedupe_lines``."""
    docs = load_table(spark, root, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    # A document whose only lines were all dropped has an empty text: a marker line that is
    # too short to be shared keeps "no line left" apart from "one empty line".
    marked = docs.select("doc_id", count.alias("n_lines"), F.concat("text", F.lit("\n.")).alias("text"))
    kept = dedupe_lines(marked)
    return kept.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"),
                       (F.col("n_lines") + 1 - count).cast("long").alias("n_dropped"),
                       F.sha2(F.substr("text", F.lit(1), F.greatest(F.length("text") - 2, F.lit(0))), 256)
                        .alias("kept_sha256"))
