"""Pack documents into training sequences so that neighbours are alike.

Each document becomes a hashed bag of words, projected to a few dimensions by
fixed random signs. The document's place on the Hilbert curve through that
space is its sort key. Spark range-sorts the tokenized documents by it (copies
are spread by a hash of the id), and every task lays its stretch of the curve
end to end and cuts it into full sequences. The tail of a stretch is cut into
powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import ragged, slices, small_batches, utf8_buffer
from tally.llm.hashing import Words, mix
from tally.llm.vocabulary import KnownIds
from tally.session import scratch_path
from tally.sources.tables import load_table

DIMENSIONS, BITS = 4, 10
#: ``ids`` holds little-endian integers of ``width`` bytes: two, if they fit, halve what is written and shuffled.
TOKENIZED = "id long, curve long, spread long, width int, ids binary"
PIECES = "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def hilbert_key(grid: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of integer points, one row each, ``bits`` per axis.

    Works from the highest bit down (Skilling, "Programming the Hilbert curve", 2004):
    each step undoes the reflection and rotation of the cell just entered.
    """
    x = grid.astype(np.int64).copy()
    axes = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(axes):
            inverted = (x[:, axis] >> level & 1).astype(bool)
            swap = np.where(inverted, 0, (x[:, 0] ^ x[:, axis]) & low)
            x[:, 0] ^= np.where(inverted, low, swap)
            x[:, axis] ^= swap
    for axis in range(1, axes):
        x[:, axis] ^= x[:, axis - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[:, -1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = key << 1 | (x[:, axis] >> level & 1)
    return key


def curve_keys(words: Words) -> np.ndarray:
    """Hilbert keys of the texts' hashed word vectors, projected and scaled to unit length."""
    count = np.diff(words.first)
    some = np.flatnonzero(count)
    place = np.zeros((len(count), DIMENSIONS))
    for axis in range(DIMENSIONS):
        # A word's weight on an axis is uniform between -1 and 1 by its hash.
        weight = (words.hash >> np.uint64(16 * axis) & np.uint64(0xFFFF)).astype(float) / 32767.5 - 1
        if len(some):
            place[some, axis] = np.add.reduceat(weight, words.first[some]) / np.sqrt(count[some])
    # The sums are about normal with deviation 0.577; the logistic curve evens them out.
    even = 1 / (1 + np.exp(-1.702 * place / 0.577))
    return hilbert_key(np.minimum((even * (1 << BITS)).astype(np.int64), (1 << BITS) - 1), BITS)


#: ASCII letters and digits are 1, signs but the apostrophe 2: a token never holds both.
CLASS = np.array([0 if not chr(c).isascii() or not chr(c).isprintable() or chr(c) in " '"
                  else 1 if chr(c).isalnum() else 2 for c in range(256)], np.uint8)


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> KnownIds:
    """The ids of words met by this process. Words of plain letters skip the tokenizer's
    normalizing and splitting, which would leave them as they are once in lower case."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, normalizers, pre_tokenizers
    whole, plain = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    plain.normalizer = normalizers.Sequence([])
    plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(words: list[str]) -> list[list[int]]:
        out: list = [None] * len(words)
        easy = np.fromiter((w.isascii() and w.isalpha() for w in words), bool, len(words))
        for tokenizer, chosen in ((plain, easy), (whole, ~easy)):
            at = np.flatnonzero(chosen).tolist()
            for some in (at[i:i + 5000] for i in range(0, len(at), 5000)):  # each result is large
                texts = [words[i].lower() if tokenizer is plain else words[i] for i in some]
                for i, found in zip(some, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                    out[i] = found.ids
        return out

    return KnownIds(encode)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(id, curve, spread, ids) of each document; ``end_id`` closes every document."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_file)
        for part in slices(batches, "text"):
            data, offsets = utf8_buffer(part.column("text"))
            kind = CLASS[data]
            cuts = np.zeros(len(data), bool)
            cuts[1:] = kind[1:] + kind[:-1] == 3
            words = Words(data, offsets, cuts=cuts)
            ids, sizes = known.ids_of(words, data)
            ends = np.concatenate([[0], np.cumsum(sizes)])[words.first[1:]]
            ids = np.insert(ids, ends, end_id)
            doc = part.column("id")
            spread = mix(doc.fill_null(-1).to_numpy().view(np.uint64)).view(np.int64)
            width = 2 if ids.max() < 1 << 16 else 4
            stops = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int64) * width
            body = pa.Array.from_buffers(pa.large_binary(), len(doc), [
                None, pa.py_buffer(stops), pa.py_buffer(ids.astype(f"<u{width}"))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(curve_keys(words)), pa.array(spread), pa.array(np.full(len(doc), width, np.int32)), body],
                ["id", "curve", "spread", "width", "ids"])

    return docs.mapInArrow(work, TOKENIZED)


def cut_points(length: int, size: int) -> list[int]:
    """Sequence lengths of a stretch: full ones, then a tail of falling powers of two."""
    full, rest = divmod(length, size)
    return [size] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(tokenized: DataFrame, size: int, partitions: int) -> DataFrame:
    """Pieces of documents in sequences of ``size`` ids, in curve order."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number = TaskContext.get().partitionId() << 40
        ends: list[int] = []
        filled = 0

        def cut(documents: list, room: list[int]) -> Iterator[pa.RecordBatch]:
            """Lay documents into sequences of the given lengths; the last may stay open."""
            nonlocal number, filled
            out: list[tuple] = []
            bodies = []
            at = 0
            for doc, start, ids, total in documents:
                taken = 0
                while taken < len(ids):
                    step = min(room[at] - filled, len(ids) - taken)
                    out.append((doc, start + taken, step, total, number, filled))
                    taken += step
                    filled += step
                    if filled == room[at]:
                        number, filled, at = number + 1, 0, at + 1
                bodies.append(ids)
            if out:
                doc, start, length, total, sequence, offset = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
                     ragged(np.concatenate(bodies, dtype=np.int32, casting="unsafe"), length, pa.int32()),
                     pa.array(total, pa.int64()),
                     pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                    ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        open_: list = []  # documents, or ends of them, that don't fill a sequence yet
        for batch in batches:
            for doc, width, body in zip(batch.column("id").to_pylist(), batch.column("width").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(body.as_buffer(), f"<u{width}")
                open_.append((doc, 0, ids, len(ids)))
            length = sum(len(d[2]) for d in open_)
            usable = length - length % size
            ready, left = [], []
            for doc, start, ids, total in open_:
                take = min(usable, len(ids))
                usable -= take
                if take:
                    ready.append((doc, start, ids[:take], total))
                if take < len(ids):
                    left.append((doc, start + take, ids[take:].copy(), total))
            open_ = left
            yield from cut(ready, [size] * (length // size + 1))
        yield from cut(open_, [*cut_points(sum(len(d[2]) for d in open_), size), 0])

    return (tokenized.repartitionByRange(partitions, "curve", "spread")
                     .sortWithinPartitions("curve", "spread").mapInArrow(work, PIECES))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, ids, doc_tokens, sequence_id, offset): every id of every document in one piece.

    ``start`` counts the document's ids before the piece and ``offset`` those before it in its
    sequence. Null and empty texts are documents of ``end_id`` alone; repeated rows are packed
    each; ids may be null; other columns are ignored. ``tokenizer_file`` must be readable on
    every executor and defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    small_batches(spark)
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Written once: range partitioning reads its input twice, and the second time needs only keys.
    path = scratch_path(spark, "tokenized")
    tokenize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
             tokenizer_file, end_id).write.parquet(path)
    return pack(spark.read.schema(TOKENIZED).parquet(path), size,
                int(spark.conf.get("spark.sql.shuffle.partitions")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the length and CRC-32 of their ids (little-endian 32-bit) in place of the ids."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            length = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(length) * 4
            crc = [zlib.crc32(flat[a:b]) for a, b in zip((ends - length * 4).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(length), pa.array(crc, pa.int64()),
                 *(batch.column(c) for c in ("doc_tokens", "sequence_id", "offset"))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return pieces.mapInArrow(work, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                   "sequence_id long, offset long")


def packed_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie after packing the documents table."""
    return piece_digests(pack_documents(load_table(spark, root, "documents")))
