"""Fingerprint documents so that two versions tell which passages differ.

A text is cut into passages: at line ends, and within long paragraphs after
words whose hash says so, so that an edit moves only the cuts beside it. The
set of passage digests goes into an invertible Bloom lookup table: every
digest is added to three cells, each a count, a sum of digests and a sum of
checksums. Subtracting two tables cancels what both texts share. The rest is
peeled: a cell left with one digest gives it away, which is then taken from
its other cells. If peeling stops early, both texts get larger tables.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.llm.batches import map_texts, slices, small_batches, utf8_buffer
from tally.llm.hashing import Words, mix
from tally.sources.tables import load_table

CELLS = 24          # of the smallest table; a multiple of three
CUT_EVERY = 5       # mean words between cuts within a paragraph
SALTS = np.array([0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x3C6EF372FE94F82B], np.uint64)
EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, n_differing long")
CHECK = np.uint64(0xA54FF53A5F1D36F1)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(digests, row): the distinct passage digests of each text, sorted by text."""
    data, offsets = utf8_buffer(texts)
    words = Words(data, offsets, fold_case=False)
    n = len(words.start)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    first = np.ones(n, bool)
    first[1:] = ((lines[words.start[1:]] != lines[words.start[:-1]])
                 | (words.hash[:-1] >> np.uint64(32)) % np.uint64(CUT_EVERY) == 0)
    first[words.first[:-1][np.diff(words.first) > 0]] = True
    head = np.flatnonzero(first)
    digest = words.span(words.start[head], words.end[np.append(head[1:], n) - 1])
    row = np.searchsorted(words.first, head, "right") - 1
    order = np.lexsort((digest, row))
    digest, row = digest[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (digest[1:] != digest[:-1]) | (row[1:] != row[:-1])
    return digest[new], row[new]


def places(digest: np.ndarray, cells: int) -> np.ndarray:
    """Three cells of a digest, one in each third of the table."""
    third = np.uint64(cells // 3)
    return np.stack([(mix(digest ^ salt) % third + np.uint64(k) * third).astype(np.int64)
                     for k, salt in enumerate(SALTS)], axis=1)


def tables(digest: np.ndarray, row: np.ndarray, rows: int, cells: int) -> np.ndarray:
    """(rows, cells, 3) sums modulo 2**64: count, digests, checksums."""
    out = np.zeros((rows * cells, 3), np.uint64)
    at = (row[:, None] * cells + places(digest, cells)).ravel()
    np.add.at(out[:, 0], at, np.uint64(1))
    np.add.at(out[:, 1], at, np.repeat(digest, 3))
    np.add.at(out[:, 2], at, np.repeat(mix(digest ^ CHECK), 3))
    return out.reshape(rows, cells, 3)


def peel(difference: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(digests, row, done): what is left of subtracted tables, and which rows came out whole."""
    left = difference.copy()
    cells = left.shape[1]
    flat = left.reshape(-1, 3)
    found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    minus = np.uint64(2 ** 64 - 1)
    at = np.flatnonzero(flat[:, 0])  # cells that changed last
    while len(at):
        sign, digest, check = flat[at].T
        good = (sign == 1) | (sign == minus)
        at, sign = at[good], sign[good]
        digest, check = digest[good] * sign, check[good] * sign
        good = mix(digest ^ CHECK) == check
        row, digest, sign = at[good] // cells, digest[good], sign[good]
        _, one = np.unique(digest ^ mix(row.astype(np.uint64)), return_index=True)  # seen in several cells
        row, digest, sign = row[one], digest[one], sign[one]
        found.append(digest)
        owner.append(row)
        at = (row[:, None] * cells + places(digest, cells)).ravel()
        for k, part in enumerate((sign, digest * sign, mix(digest ^ CHECK) * sign)):
            np.subtract.at(flat[:, k], at, np.repeat(part, 3))
    return np.concatenate(found), np.concatenate(owner), ~left.any(axis=(1, 2))


class Sketches:
    """The passages and smallest tables of some texts."""

    def __init__(self, texts: pa.Array):
        self.rows = len(texts)
        self.digest, self.row = passages(texts)
        self.size = np.bincount(self.row, minlength=self.rows)
        self.table = tables(self.digest, self.row, self.rows, CELLS)

    def part(self, start: int, stop: int) -> Sketches:
        """The texts from ``start`` to ``stop``."""
        out = object.__new__(Sketches)
        a, b = np.searchsorted(self.row, [start, stop])
        out.rows, out.digest, out.row = stop - start, self.digest[a:b], self.row[a:b] - start
        out.size, out.table = self.size[start:stop], self.table[start:stop]
        return out

    def strings(self) -> list[str]:
        """Each table in text form: counts of 32 bits, sums cut to 64 and 32 bits."""
        body = np.concatenate([self.table[:, :, 0].astype("<u4").view(np.uint8).reshape(self.rows, -1),
                               np.ascontiguousarray(self.table[:, :, 1]).view(np.uint8).reshape(self.rows, -1),
                               self.table[:, :, 2].astype("<u4").view(np.uint8).reshape(self.rows, -1)], axis=1)
        return [base64.b64encode(b.tobytes()).decode() for b in body]

    def of(self, rows: np.ndarray, cells: int) -> np.ndarray:
        """Tables of the chosen rows with the given number of cells."""
        if cells == CELLS:
            return self.table[rows]
        place = np.full(self.rows, -1)
        place[rows] = np.arange(len(rows))
        mine = place[self.row] >= 0
        return tables(self.digest[mine], place[self.row[mine]], len(rows), cells)


def differing(a: Sketches, b: Sketches) -> tuple[np.ndarray, np.ndarray]:
    """(digests, row): the passages that only one of the two texts of a row has."""
    found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    waiting, cells = np.arange(a.rows), np.full(a.rows, CELLS)
    while len(waiting):
        left = []
        for size in np.unique(cells).tolist():
            mine = waiting[cells == size]
            for part in np.array_split(mine, -(-len(mine) * size >> 18)):
                digest, row, done = peel(a.of(part, size) - b.of(part, size))
                good = done[row]
                found.append(digest[good])
                owner.append(part[row[good]])
                left.append(np.stack([part[~done], np.full((~done).sum(), size)]))
        # The next table has room for every passage of both texts, and twice as much each time after.
        waiting, cells = np.concatenate(left, axis=1)
        room = np.maximum(1.5 * (a.size + b.size)[waiting] / CELLS, 2 * cells / CELLS)
        cells = CELLS << np.ceil(np.log2(room)).astype(int)
    return np.concatenate(found), np.concatenate(owner)


def likeness(a: Sketches, b: Sketches) -> tuple[np.ndarray, np.ndarray]:
    """Shared passages over all passages of each pair, from 0 to 1 (1 if both have none), and
    the number of passages that only one has."""
    differ = np.bincount(differing(a, b)[1], minlength=a.rows)
    total = a.size + b.size
    return np.where(total > 0, (total - differ) / np.maximum(total + differ, 1), 1.0), differ


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of each document. Texts equal but for white space have equal ones;
    null and empty texts have that of no passage; other columns are ignored."""
    def work(ids: pa.Array, texts: pa.Array) -> list:
        return [ids, Sketches(texts).strings()]

    return map_texts(docs, id_col, text_col, "doc_id long, fingerprint string", work)


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(bucket, lead, id, text) sorted so that the next row of a bucket is the next document
    by falling id, in one shuffle of the texts.

    Buckets are ranges of ids that end at existing ids. The document at a range's top
    also goes to the end of the range above, marked ``lead``; the topmost goes to the end
    of the lowest range. Null ids count as the smallest.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)).alias("id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = [i / wanted for i in range(1, wanted)] + [1.0]
    tops = rows.select(F.percentile_approx("id", share, 100_000), F.max("id")).first()
    bounds = sorted({*(tops[0] or ()), tops[1]} - {None})
    if not bounds:
        return rows.select(F.lit(0).alias("bucket"), F.lit(False).alias("lead"), "id", "text")
    edges = F.array(*map(F.lit, bounds))
    bucket = F.size(F.filter(edges, lambda b: b < F.col("id")))
    here = F.struct(bucket.alias("bucket"), F.lit(False).alias("lead"))
    above = F.struct(F.pmod(bucket + 1, F.lit(len(bounds))).alias("bucket"), F.lit(True).alias("lead"))
    place = F.explode(F.when(F.array_contains(edges, F.col("id")), F.array(here, above)).otherwise(F.array(here)))
    return (rows.select(place.alias("place"), "id", "text").select("place.*", "id", "text")
                .repartitionById(len(bounds), "bucket")
                .sortWithinPartitions("lead", F.desc("id"), "text"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare each document with an edited version and with the next document by falling id.

    In the edited version the last third of the characters gives way to the first as many of
    the next document. Returns (doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, n_differing). Null texts are empty; repeated
    rows follow each other; other columns are ignored.
    """
    def compare(ids: list, texts: list[str]) -> pa.RecordBatch:
        """The last text is only the successor of the one before."""
        own, after = texts[:-1], texts[1:]
        edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(own, after)]
        both = Sketches(pa.array(texts, pa.string()))
        changed = Sketches(pa.array(edited, pa.string()))
        mine, following = both.part(0, len(own)), both.part(1, len(texts))
        near_edited, differ = likeness(mine, changed)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in own], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
             pa.array(mine.strings()), pa.array(changed.strings()),
             pa.array(near_edited), pa.array(likeness(mine, following)[0]), pa.array(differ, pa.int64())],
            names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, closed = [], [], False
        for part in slices(batches, "text", 2 << 20):
            if closed:  # further copies of the document at the next range's top
                continue
            for lead, doc, text in zip(*(part.column(c).to_pylist() for c in ("lead", "id", "text"))):
                texts.append(text)
                if lead:
                    closed = True
                    break
                ids.append(doc)
            if len(texts) > 1:
                ready = len(texts) - 1
                yield compare([None if i == -1 << 63 else i for i in ids[:ready]], texts)
                ids, texts = ids[ready:], texts[ready:]

    small_batches(docs.sparkSession)
    names = StructType.fromDDL(EDITED).names
    return with_next(docs, id_col, text_col).mapInArrow(work, EDITED)


def edited_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """``edited_fingerprints`` of the documents table."""
    return edited_fingerprints(load_table(spark, root, "documents"))
