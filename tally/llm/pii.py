"""Find personal data: strict formats, and candidates that boosted trees accept.

Email addresses, IPv4 addresses, payment cards and phone numbers in strict
format always count. Generous patterns then propose many overlapping spans
(digit groups without a valid check digit, numbers glued together, phones
without a country code, addresses written with "at"). Boosted trees judge each
by its format and surroundings.

The trees need no hand labels. In a bounded sample of documents, candidates
equal to a strict span are positive, and so are strict spans rewritten into the
looser formats; those that cut or overrun one, and those of other shapes, are
negative. Numbers of card length that only fail the check digit and well-formed
spans of the looser formats stay out, for nothing says what they are. Each kind gets the lowest
threshold at which the held-out half of the sample keeps ``precision``.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.batches import map_texts, ragged, texts_of
from tally.llm.boosting import BoostedTrees
from tally.llm.samples import hashed_sample
from tally.llm.spans import digest, joined, report_schema
from tally.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: High-recall candidates of each kind; they may overlap each other and strict spans.
LOOSE = (
    re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}"
               r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63}){1,8}"),
    re.compile(r"[0-9]{1,4}(?:\x20?\.\x20?[0-9]{1,4}){2,4}"),
    re.compile(r"[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{1,7}|[0-9]{11,19}"),
    re.compile(r"(?:\+|00)?(?:[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-]?[0-9]{2,4}"),
)

#: Well-formed spans of the looser formats; cards are told by their length.
WELL_FORMED = {
    0: re.compile(r"[A-Za-z0-9._%+-]+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]+"
                  r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]+)*\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z]{2,}"),
    1: re.compile(r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\x20?\.\x20?(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}"),
    3: re.compile(r"(?:(?:\+|00)?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-]?[0-9]{4}"),
}
#: How strict spans are rewritten: what stands for "@" and ".", for the dots of an IP address,
#: and around the last ten digits of a phone number.
EMAIL_FORMS = ((" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", "."), ("@", "[dot]"))
IP_FORMS = (" . ", ". ")
PHONE_FORMS = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "({}) {} {}")


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Sorted (start, kind, end) of the strict formats, leftmost first within a kind."""
    found = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if re.search("[0-9][\x20.-]?[0-9]", text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            number = digits_of(m[0]) if m.end() - m.start() <= 40 else ""
            if 12 <= len(number) <= 19 and luhn(number):
                found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, int]]:
    if not re.search("[0-9@]|[(\\[]at[)\\]]", text):
        return []
    kinds = (0, 1, 2, 3) if "@" in text or "at)" in text or "at]" in text else (1, 2, 3)
    return [(m.start(), k, m.end()) for k in kinds for m in LOOSE[k].finditer(text)]


def features(text: str, start: int, kind: int, end: int) -> list[int]:
    """Small integers: the span's make-up, its digit groups and what stands around it."""
    span = text[start:end]
    groups = [len(g) for g in re.findall("[0-9]+", span)[:5]]
    before, after = text[max(0, start - 12):start], text[end:end + 12]
    side = lambda c: 0 if not c or c.isspace() else 1 if c.isdigit() else 2 if c.isalpha() else 3
    return [kind, len(span), sum(c.isdigit() for c in span), sum(c.isalpha() for c in span),
            span.count("."), span.count("-"), span.count(" "), span.count("(") + 4 * span.count("@"),
            int(span[0] == "+"), *groups, *[0] * (5 - len(groups)),
            side(before[-1:]), side(after[:1]), sum(c.isdigit() for c in before),
            sum(c.isdigit() for c in after), int(before[-1:] in ("+", "@", ".")),
            int(after[:1] == "." and after[1:2].isalnum())]


def label(text: str, span: tuple[int, int, int], strict: list[tuple[int, int, int]]) -> int:
    """1: a strict span; 0: surely none; -1: unknown."""
    if span in strict:
        return 1
    start, kind, end = span
    if any(start < b and a < end for a, _, b in strict):
        return 0
    if kind == 2:
        return -1 if 12 <= len(digits_of(text[start:end])) <= 19 else 0
    return -1 if WELL_FORMED[kind].fullmatch(text, start, end) else 0


def rewritten(text: str, span: tuple[int, int, int]) -> tuple[str, tuple[int, int, int]] | None:
    """A strict span in one of the looser formats, with its surroundings, if it has one."""
    start, kind, end = span
    old = text[start:end]
    if kind == 0:
        at, dot = EMAIL_FORMS[start % len(EMAIL_FORMS)]
        name, host = old.split("@", 1)
        new = name + at + host.replace(".", dot)
    elif kind == 1:
        new = old.replace(".", IP_FORMS[start % len(IP_FORMS)])
    elif kind == 3 and len(number := digits_of(old)) > 10:
        new = PHONE_FORMS[start % len(PHONE_FORMS)].format(number[-10:-7], number[-7:-4], number[-4:])
    else:
        return None
    before = text[max(0, start - 12):start]
    around, moved = before + new + text[end:end + 12], (len(before), kind, len(before) + len(new))
    return (around, moved) if moved in candidates(around) else None


class SpanJudge:
    """The trees and the threshold of each kind (above 1: the kind adds nothing)."""

    def __init__(self, x: np.ndarray, y: np.ndarray, precision: float, least: int = 20):
        self.threshold = np.full(len(KINDS), 2.0)
        self.trees = None
        fold = np.arange(len(y)) % 2 == 0
        if len(y) and 0 < y[fold].sum() < fold.sum():
            self.trees = BoostedTrees(x[fold], y[fold])
            score, truth, kind = self.trees.probability(x[~fold]), y[~fold], x[~fold][:, 0]
            for k in range(len(KINDS)):
                order = np.argsort(-score[kind == k], kind="stable")
                hits = np.cumsum(truth[kind == k][order])
                good = np.flatnonzero((hits >= precision * np.arange(1, len(hits) + 1)) & (hits >= least))
                if len(good):
                    self.threshold[k] = max(0.5, score[kind == k][order][good[-1]])

    def accepted(self, text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Accepted spans that are not strict ones; the better one wins where two overlap."""
        found = [c for c in candidates(text) if c not in strict] if self.trees else []
        if not found:
            return []
        score = self.trees.probability(np.array([features(text, *c) for c in found]))
        good = sorted((-p, c) for p, c in zip(score, found) if p >= self.threshold[c[1]])
        kept: list[tuple[int, int, int]] = []
        taken = bytearray(len(text))
        for a, _, b in strict:
            taken[a:b] = b"\1" * (b - a)
        for _, (a, k, b) in good:
            if not any(taken[a:b]):
                taken[a:b] = b"\1" * (b - a)
                kept.append((a, k, b))
        return sorted(kept)


def train_judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 20_000,
                max_candidates: int = 50_000, precision: float = 0.98) -> SpanJudge:
    """Fit on the candidates of about ``sample_docs`` documents, ``max_candidates`` at most: as many
    of each kind, chosen by a hash of document and position, so that the order of files is no matter."""
    def work(ids: pa.Array, texts: pa.Array) -> list:
        rows, where = [], []
        for doc, text in zip(ids.to_pylist(), texts_of(texts)):
            strict = strict_spans(text)
            found = candidates(text)
            changed = [(c, new) for c in strict if (new := rewritten(text, c))]
            rows += [[label(text, c, strict), *features(text, *c)] for c in found]
            rows += [[1, *features(new[0], *new[1])] for _, new in changed]
            where += [(doc, *c[:2]) for c in [*found, *(c for c, _ in changed)]]
        flat = np.array([v for r in rows for v in r], np.int32)
        return [*(pa.array([w[i] for w in where], pa.int64()) for i in range(3)),
                ragged(flat, [len(r) for r in rows], pa.int32())]

    sample = hashed_sample(docs.select(id_col, text_col), id_col, sample_docs)
    by_hash = Window.partitionBy("kind").orderBy(F.xxhash64("id", "start"), "x")
    rows = sorted(r["x"] for r in map_texts(sample, id_col, text_col, "id long, start long, kind long, x array<int>", work)
                  .withColumn("place", F.row_number().over(by_hash))
                  .where(F.col("place") <= max_candidates // len(KINDS)).select("x").collect())
    table = np.array(rows, np.int64) if rows else np.zeros((0, 2), np.int64)
    known = table[table[:, 0] >= 0]
    known = known[np.random.default_rng(3).permutation(len(known))]
    return SpanJudge(known[:, 1:], known[:, 0].astype(float), precision)


def find_personal_data(docs: DataFrame, judge: SpanJudge, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added) for each document.

    Counts and ``base_sha256`` are of the strict spans; ``spans`` also holds the accepted
    ones, as ``kind:start:end`` in code points, end exclusive. Null and empty texts have
    none; repeated rows are reported each; ids may be null; other columns are ignored.
    """
    def work(ids: pa.Array, texts: pa.Array) -> list:
        found = [(s := strict_spans(t), judge.accepted(t, s)) for t in texts_of(texts)]
        return [ids, *([sum(k == i for _, k, _ in base) for base, _ in found] for i in range(4)),
                [digest(base, KINDS) for base, _ in found],
                [joined(sorted(base + added), KINDS) for base, added in found],
                [len(added) for _, added in found]]

    return map_texts(docs, id_col, text_col, report_schema(KINDS) + ", n_added long", work)


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every whole text of the documents table."""
    docs = load_table(spark, root, "documents")
    return find_personal_data(docs, train_judge(docs))
