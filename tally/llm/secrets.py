"""Find secrets in text: known formats, and strings that look random.

Three fixed formats always count: an assignment to a credential name, an
access key id, and a long run of hexadecimal digits. Every other long token
takes a battery of randomness tests under the encoding its letters suggest
(base 16, 32, 62 or 64): chi-squared uniformity over the alphabet, runs above
and below the middle of the alphabet, and the correlation of neighbours. The
three p-values are combined by Fisher's rule. A token that passes may still
be an ordinary string that is too short to tell, so the chance of that, which
halves with every few characters, goes through the Benjamini-Hochberg
procedure over the tokens of the document.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tally.llm.batches import map_texts, rewrite_texts, texts_of, with_column
from tally.llm.spans import digest, joined, report_schema
from tally.sources.tables import load_table

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

#: Alphabets by inferred encoding, smallest first; digits and letters in their value order.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
             UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_")
#: Entropy of ordinary identifiers and words, in bits a character.
ORDINARY_BITS = 3.3


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(counts: np.ndarray, share: np.ndarray) -> float:
    """P-value of cell counts under the given shares. With few characters a cell the
    statistic is far from its limit, so its exact mean and variance are matched first."""
    n, cells = int(counts.sum()), len(counts)
    if cells < 2:
        return 1.0
    chi = float((counts ** 2 / share).sum()) / n - n
    spread = 2 * (cells - 1) + (float((1 / share).sum()) - cells * cells - 2 * cells + 2) / n
    free = 2 * (cells - 1) ** 2 / spread
    root = ((max(chi, 0) / (cells - 1)) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    return 0.5 * math.erfc(root / math.sqrt(2))


def randomness(token: str) -> tuple[float, float]:
    """(p, chance): the combined p-value of the battery (small: not random), and the
    chance that an ordinary string of this length looks as random."""
    alphabet = next((a for a in ALPHABETS if set(token) <= set(a)), None)
    if alphabet is None or not re.search("[0-9]", token) or not re.search("[A-Za-z]", token):
        return 0.0, 1.0
    size, n = len(alphabet), len(token)
    code = np.array([alphabet.index(c) for c in token], float)
    counts = np.bincount(code.astype(int), minlength=size).astype(float)
    # Single characters, and whole classes of them (digits, lower case, upper case, signs).
    classes = np.array([c.isdigit() + 2 * c.islower() + 3 * c.isupper() for c in alphabet])
    present = np.unique(classes)
    uniform = min(1.0, 2 * min(
        _chi_squared_tail(counts, np.full(size, 1 / size)),
        _chi_squared_tail(np.array([counts[classes == k].sum() for k in present]),
                          np.array([(classes == k).mean() for k in present]))))
    high = code >= size / 2
    above = int(high.sum())
    below = n - above
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * above * below / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    alternation = _normal_tail((runs - mean) / math.sqrt(spread)) if spread > 0 else 2.0 ** (1 - n)
    x = code - code.mean()
    energy = float((x * x).sum())
    serial = _normal_tail(math.sqrt(n) * float((x[1:] * x[:-1]).sum()) / energy) if energy else 0.0
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, alternation, serial))
    combined = math.exp(-half) * (1 + half + half * half / 2)
    return combined, 2.0 ** (-(math.log2(size) - ORDINARY_BITS) * n)


def find_secrets(text: str, reject: float = 0.001, false_share: float = 0.001) -> tuple[list, list]:
    """(base, added) spans (start, kind, end) of one text; added ones never overlap base ones."""
    assigns = ASSIGN.finditer(text) if ":" in text or "=" in text else ()
    base = [(m.start(), 0, m.end()) for m in assigns if len(m[1]) >= 6]
    base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    tokens = list(TOKEN.finditer(text))
    base += [(m.start(), 2, m.end()) for m in (HEX.finditer(text) if tokens else ())]
    base.sort()
    found = []
    for m in tokens:
        if all(m.end() <= a or m.start() >= b for a, _, b in base):
            p, chance = randomness(m[0])
            found.append((chance if p >= reject else 1.0, m.start(), m.end()))
    found.sort()
    passed = max((i for i, (p, *_) in enumerate(found, 1) if p <= false_share * i / len(found)), default=0)
    return base, sorted((a, 3, b) for _, a, b in found[:passed])


def secret_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random) for each document.

    Spans are ``kind:start:end`` in code points, end exclusive. Null and empty texts have
    none; repeated rows are reported each; ids may be null; other columns are ignored.
    """
    def work(ids: pa.Array, texts: pa.Array) -> list:
        names = (*KINDS, "random")
        found = [find_secrets(t) for t in texts_of(texts)]
        return [ids, *([sum(k == i for _, k, _ in base) for base, _ in found] for i in range(3)),
                [digest(base, names) for base, _ in found],
                [joined(sorted(base + added), names) for base, added in found],
                [len(added) for _, added in found]]

    return map_texts(docs, id_col, text_col, report_schema(KINDS) + ", n_random long", work)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every found span replaced by ``mask``."""
    def work(rows: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        out = []
        for text in texts.to_pylist():
            if text:
                base, added = find_secrets(text)
                parts, at = [], 0
                for start, _, end in sorted(base + added):
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                text = "".join([*parts, text[at:]])
            out.append(text)
        return with_column(rows, text_col, pa.array(out, pa.string()))

    return rewrite_texts(docs, text_col, work)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every whole text of the documents table."""
    return secret_scan(load_table(spark, root, "documents"))
