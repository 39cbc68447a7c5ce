"""SentencePiece encoding and decoding by batched Viterbi search in numpy.

Distinct words of equal length advance together, one character at a time. At
every end position the hashes of all substrings probe the sorted hashes of
the pieces, candidates are scored, and a vectorised maximum stores the
backpointer. Texts then copy the ids of their words.

The models here merge pairs by rank (BPE), so the best path is not a sum of
piece scores. It is known piece by piece instead: a prefix has exactly one
last piece, and a piece may follow another only if merging the two texts would
leave the border between them. That test depends on the two pieces alone, so
its results are kept for the pairs met.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import ragged, slices, small_batches, utf8_buffer
from tally.llm.hashing import Words, mix, powers
from tally.llm.vocabulary import KnownIds
from tally.sources.tables import load_table

SPACE_ONLY = np.zeros(256, bool)
META = "▁"
UNKNOWN = -1  # a character outside the vocabulary, written as bytes


class Pieces:
    """The vocabulary of a SentencePiece BPE model and its merge order."""

    def __init__(self, model_file: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.byte_id = np.zeros(256, np.int32)
        normal = []
        for i, piece in enumerate(self.text):
            if model.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                normal.append(i)
        self.rank = {self.text[i]: (-model.get_score(i), i) for i in normal}
        self.longest = max(map(len, self.rank))
        codes = [np.array([ord(c) for c in self.text[i]], np.uint64) for i in normal]
        hashes = np.array([_poly(c) for c in codes], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(normal)[order]
        self.some = np.zeros(1 << 22, bool)  # whether any piece's hash starts with these bits
        self.some[self.hashes >> np.uint64(42)] = True
        self.pairs = np.zeros(0, np.int64)  # sorted codes of the pairs met, and their results
        self.allowed = np.zeros(0, bool)
        # Bytes that stand side by side in some piece; two others never merge, so words end between them.
        self.side_by_side = np.zeros((256, 256), bool)
        self.side_by_side[128:] = self.side_by_side[:, 128:] = True
        for piece in self.rank:
            body = piece.replace(META, " ").encode()
            self.side_by_side[list(body[:-1]), list(body[1:])] = True
        self.edges: dict[tuple[int, bool], list[tuple[str, float]]] = {}

    def edge(self, piece: int, right: bool) -> list[tuple[str, float]]:
        """The parts that stand at one end of a piece while it is being merged, each with
        the rank of the merge that swallows it."""
        if (piece, right) not in self.edges:
            parts = list(self.text[piece])
            seen = [[parts[-1 if right else 0], np.inf]]
            while len(parts) > 1:
                best, at = min((self.rank.get(a + b, (np.inf, 0))[0], i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if best == np.inf:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if parts[-1 if right else 0] != seen[-1][0]:
                    seen[-1][1] = best
                    seen.append([parts[-1 if right else 0], np.inf])
            self.edges[piece, right] = [(a, b) for a, b in seen] if len(parts) == 1 else []
        return self.edges[piece, right]

    def border_stays(self, left: int, right: int) -> bool:
        """Whether merging the two pieces' joined text leaves them apart.

        Merges happen in order of rank, leftmost first. A merge across the border
        wins if it ranks before those that would swallow either of its parts.
        """
        a, b = self.edge(left, True), self.edge(right, False)
        if not a or not b:
            return False
        i = j = 0
        while True:
            across = self.rank.get(a[i][0] + b[j][0], (np.inf, 0))[0]
            if across < a[i][1] and across <= b[j][1]:
                return False
            if a[i][1] == b[j][1] == np.inf:
                return True
            if a[i][1] <= b[j][1]:
                i += 1
            else:
                j += 1

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, code)
        known = at < len(self.pairs)
        known[known] = self.pairs[at[known]] == code[known]
        if not known.all():
            new = np.unique(code[~known])
            found = np.fromiter((self.border_stays(c >> 32, c & 0xFFFFFFFF) for c in new.tolist()), bool, len(new))
            at = np.searchsorted(self.pairs, new)
            self.pairs, self.allowed = np.insert(self.pairs, at, new), np.insert(self.allowed, at, found)
            at = np.searchsorted(self.pairs, code)
        return self.allowed[at]

    def viterbi(self, chars: np.ndarray) -> list[list[int]]:
        """Piece ids of words of equal length, one row of code points each."""
        count, length = chars.shape
        up, down = powers(length + 1)
        sums = np.zeros((count, length + 1), np.uint64)
        np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * up[:length], axis=1, out=sums[:, 1:])
        last = np.full((count, length + 1), UNKNOWN)   # the piece that ends here
        start = np.zeros((count, length + 1), np.int64)  # backpointer: where it starts
        rows = np.arange(count)
        for end in range(1, length + 1):
            widths = np.arange(1, min(self.longest, end) + 1)
            spans = (sums[:, end, None] - sums[:, end - widths]) * down[end - widths]
            row, wide = np.nonzero(self.some[spans >> np.uint64(42)])
            at = np.minimum(np.searchsorted(self.hashes, spans[row, wide]), len(self.hashes) - 1)
            hit = self.hashes[at] == spans[row, wide]
            row, wide, piece = row[hit], wide[hit], self.ids[at[hit]]
            before = last[row, end - widths[wide]]
            good = (before == UNKNOWN) | (widths[wide] == end)
            good[~good] = self.may_follow(before[~good], piece[~good])
            # Longer pieces win over an unknown character's free border.
            score = np.zeros((count, len(widths) + 1), np.int64)
            score[row[good], wide[good] + 1] = widths[wide[good]]
            best = score.argmax(1)
            hit = best > 0
            start[:, end] = np.where(hit, end - best, end - 1)
            piece_at = np.full((count, len(widths) + 1), UNKNOWN)
            piece_at[row, wide + 1] = piece
            last[:, end] = piece_at[rows, best]
        on_path = np.zeros((count, length + 1), bool)
        row, end = rows, np.full(count, length)
        while len(row):
            on_path[row, end] = True
            end = start[row, end]
            row, end = row[end > 0], end[end > 0]
        flat, stops = last[on_path].tolist(), np.cumsum(on_path.sum(1)).tolist()
        out = [flat[a:b] for a, b in zip([0, *stops], stops)]
        for i in np.flatnonzero((on_path & (last == UNKNOWN)).any(1)):
            ends = np.flatnonzero(on_path[i])
            out[i] = [x for e, piece in zip(ends, out[i]) for x in
                      ((piece,) if piece != UNKNOWN else self.byte_id[list(chr(chars[i, e - 1]).encode())].tolist())]
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        words = [w.replace(" ", META) for w in words]
        length = np.fromiter(map(len, words), np.int64, len(words))
        out: list = [None] * len(words)
        for n in np.unique(length).tolist():
            for at in np.array_split(same := np.flatnonzero(length == n), max(1, len(same) * n >> 18)):
                chars = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32).reshape(-1, n)
                for i, ids in zip(at, self.viterbi(chars)):
                    out[i] = ids
        return out


class PieceBytes:
    """What each piece id stands for: all that decoding needs."""

    def __init__(self, model_file: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        body = [bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.replace(META, " ").encode()
                for i, t in enumerate(texts)]
        self.body = np.frombuffer(b"".join(body), np.uint8)
        self.first = np.concatenate([[0], np.cumsum([len(b) for b in body])])

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of ragged piece ids, without the space that encoding puts first."""
        start, size = self.first[ids], np.diff(self.first)[ids]
        ends = np.cumsum(size)
        data = self.body[np.arange(int(size.sum())) + np.repeat(start - ends + size, size)]
        offsets = np.concatenate([[0], ends])[first]
        keep = np.ones(len(data), bool)
        keep[offsets[:-1][np.diff(offsets) > 0]] = False
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        texts = pa.Array.from_buffers(pa.large_binary(), len(first) - 1,
                                      [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that cut a character apart
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def _poly(codes: np.ndarray) -> np.uint64:
    """The hash of one piece, equal to that of the same characters within a word."""
    return (mix(codes + np.uint64(1)) * powers(len(codes))[0]).sum(dtype=np.uint64)


@lru_cache(maxsize=1)
def known_pieces(model_file: str) -> tuple[Pieces, KnownIds]:
    pieces = Pieces(model_file)
    return pieces, KnownIds(pieces.encode_words)


@lru_cache(maxsize=1)
def piece_bytes(model_file: str) -> PieceBytes:
    return PieceBytes(model_file)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of each document. Null and empty texts have no ids; repeated rows are
    encoded each; ids may be null; other columns are ignored."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = known_pieces(model_file)
        for part in slices(batches, "text"):
            texts = part.column("text").to_pylist()
            data, offsets = utf8_buffer(pa.array([" " + t if t else "" for t in texts], pa.string()))
            cuts = np.zeros(len(data), bool)
            cuts[1:] = ~pieces.side_by_side[data[:-1], data[1:]]
            words = Words(data, offsets, fold_case=False, space=SPACE_ONLY, cuts=cuts)
            ids, sizes = known.ids_of(words, data)
            total = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), ragged(ids, np.diff(total[words.first]), pa.int32())], ["doc_id", "ids"])

    small_batches(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                .mapInArrow(work, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, text): the texts that the ids stand for. Null ids give a null text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_bytes(model_file)
        for batch in batches:
            count = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False))
            cuts = np.unique([0, *np.searchsorted(count, np.arange(1 << 18, count[-1] if len(count) else 0, 1 << 18)),
                              batch.num_rows])
            for part in (batch.slice(a, b - a) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                ids = part.column("ids")
                size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                texts = pieces.decode(ids.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(size)]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, pc.if_else(ids.is_null(), None, texts)], ["doc_id", "ids", "text"])

    return encoded.mapInArrow(work, "doc_id long, ids array<int>, text string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def round_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_ids, ids_sha256, text_sha256) of every document, encoded and decoded again.

    ``ids_sha256`` is of the comma-joined ids; ``text_sha256`` of the decoded text, equal to
    that of the document's text.
    """
    model = default_model()
    both = decode(encode(load_table(spark, root, "documents"), model), model)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_ids"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("text_sha256"))
