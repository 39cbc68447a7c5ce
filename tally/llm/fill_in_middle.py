"""Fill-in-middle transformation by secondary sort.

A document is cut into units (a word with the white space before it) and two
cut points drawn from a hash of its id divide it into prefix, middle and
suffix. Every section leaves as pieces of bounded numbers of units, keyed by
document and output position. Spark partitions the pieces by document and
sorts each partition by position, so the output streams by in order and no
task holds more than a piece of it. Restoring sorts the same partitions once
more, by the sections' original order, without moving any text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import slices, small_batches, utf8_buffer
from tally.llm.hashing import SPACE
from tally.sources.tables import load_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
UNITS_PER_PIECE = 4096

#: The marked sections of each form in output order, with their places in the text.
FORMS = {"plain": ((b"", 0),),
         "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
         "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}

#: ``text_key`` tells texts under one id apart; equal rows give equal pieces, side by side.
PIECES = ("doc_id long, text_key long, position int, piece binary, n long, form string, "
          "prefix_chars long, middle_chars long")
RESTORED = "doc_id long, text_key long, section int, position int, piece binary, report binary"
DIGESTS = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
           "output_sha256 string, restored_sha256 string")
ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the id alone (no id: an empty one)."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(name.encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def characters(data: np.ndarray) -> int:
    """Code points of UTF-8 bytes: all but the continuation bytes."""
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Where the units of a text end: after each word, and after white space that ends the text."""
    solid = ~SPACE[data]
    ends = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def cut_pieces(doc_id: int | None, data: np.ndarray, seed: int, rate: int, spm_share: int) -> Iterator[tuple]:
    """The rows of one document; the first also carries what describes it."""
    text = data.tobytes()
    ends = np.concatenate([[0], unit_ends(data)])
    n = len(ends) - 1
    first, second, chosen, order = draws(seed, doc_id)
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= rate:
        form, cuts, sizes = "plain", [0, n], (None, None)
    else:
        form = "spm" if order % 100 < spm_share else "psm"
        a, b = sorted((first % (n + 1), second % (n + 1)))
        cuts = [0, a, b, n]
        sizes = (characters(data[:ends[a]]), characters(data[ends[a]:ends[b]]))
    key = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True)
    position = 0
    for marker, section in FORMS[form]:
        start, stop = cuts[section], cuts[section + 1]
        for at in range(start, max(stop, start + 1), UNITS_PER_PIECE):
            body = text[ends[at]:ends[min(at + UNITS_PER_PIECE, stop)]]
            about = (None,) * 4 if position else (n, form, *sizes)
            yield (doc_id, key, position, marker + body if at == start else body, *about)
            position += 1


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[k]) for c, k in zip(zip(*rows), kinds)], names)


def _in_batches(rows: Iterator[tuple], schema: str, at: int, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches whose binary column number ``at`` holds about ``max_bytes``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[at] or b"")
        if size > max_bytes:
            yield _rows(held, schema)
            held, size = [], 0
    if held:
        yield _rows(held, schema)


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_share: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The transformed texts as sorted pieces: a document's pieces lie in one partition, in order.

    ``rate`` percent of the documents are transformed, ``spm_share`` percent of those with the
    suffix first. Empty texts and texts that hold a marker stay plain. Null texts are empty;
    repeated rows give each piece as often; ids may be null; other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for part in slices(batches, "text"):
                data, offsets = utf8_buffer(part.column("text"))
                for doc, a, b in zip(part.column("id").to_pylist(), offsets[:-1], offsets[1:]):
                    yield from cut_pieces(doc, data[a:b], seed, rate, spm_share)
        yield from _in_batches(rows(), PIECES, 3)

    small_batches(docs.sparkSession)
    pieces = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                  .mapInArrow(cut, PIECES))
    return pieces.repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "position")


def _documents(batches: Iterator[pa.RecordBatch], order: str) -> Iterator[Iterator[list[dict]]]:
    """For each document an iterator over its places in the order; a place lists its equal rows."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, mine in groupby(rows, key=lambda r: (r["doc_id"], r["text_key"])):
        yield (list(same) for _, same in groupby(mine, key=lambda r: [r[c] for c in order.split()]))


def whole_texts(pieces: DataFrame) -> DataFrame:
    """(doc_id, form, output) from the sorted pieces of ``fill_in_middle``, one row for each document row."""
    schema = "doc_id long, form string, output binary"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for places in _documents(batches, "position"):
                first = next(places)
                text = b"".join([first[0]["piece"], *(same[0]["piece"] for same in places)])
                yield from [(first[0]["doc_id"], first[0]["form"], text)] * len(first)
        yield from _in_batches(rows(), schema, 2)

    return pieces.mapInArrow(join, schema).withColumn("output", F.col("output").cast("string"))


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces of the original texts in order, from sorted output pieces and their form.

    A marker opens the first piece of its section and is nowhere else, so the form tells where
    in the text the section belongs. The last row of each document row (section 3) reports on
    the output. Partitions stay as they are: the second sort moves no text between tasks.
    """
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for places in _documents(batches, "position"):
                digest = hashlib.sha256()
                for same in places:
                    row, piece = same[0], same[0]["piece"]
                    digest.update(piece)
                    if row["position"] == 0:
                        about = {c: row[c] for c in ("n", "form", "prefix_chars", "middle_chars")} | {"rows": len(same)}
                        sections = iter(FORMS[row["form"]])
                    if row["position"] == 0 or about["form"] != "plain" and piece[:3] in (PREFIX, SUFFIX, MIDDLE):
                        marker, section = next(sections)
                        piece = piece[len(marker):]
                    yield row["doc_id"], row["text_key"], section, row["position"], piece, None
                report = json.dumps(about | {"sha256": digest.hexdigest()}).encode()
                yield row["doc_id"], row["text_key"], 3, 0, None, report
        yield from _in_batches(rows(), RESTORED, 4)

    return (pieces.mapInArrow(restore, RESTORED)
                  .sortWithinPartitions("doc_id", "text_key", "section", "position"))


def digests(restored: DataFrame) -> DataFrame:
    """One row for each document row with the SHA-256 of its output and of its restored text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for places in _documents(batches, "section position"):
                digest = hashlib.sha256()
                for (row,) in places:
                    digest.update(row["piece"] or b"")
                about = json.loads(row["report"])
                yield from [(row["doc_id"], about["n"], about["form"], about["prefix_chars"], about["middle_chars"],
                             about["sha256"], digest.hexdigest())] * about["rows"]
        held: list[tuple] = []
        for row in rows():
            held.append(row)
            if len(held) == 1000:
                yield _rows(held, DIGESTS)
                held = []
        if held:
            yield _rows(held, DIGESTS)

    return restored.mapInArrow(work, DIGESTS)


def fill_in_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """Form, section lengths and digests of the documents table's transformed and restored texts."""
    return digests(restored_pieces(fill_in_middle(load_table(spark, root, "documents"))))
