"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tally.llm.collocations import DEPTH, collocations, merged, part_starts

SCHEMA = "doc_id long, text string, lang string, word string, path string"  # names that the operator uses itself


def expected(rows, top, least):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    out = []
    for lang, f in count.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i:i + m] for q, b in phrases.items() for m in range(2, len(q)) for i in range(len(q) - m + 1)
                 if 100 * b >= 80 * f[q[i:i + m]]}
        found = []
        for p, a in phrases.items():
            if p not in inner:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up(rng, n):
    vocabulary = ["the", "The", "of", "a", "Été", "日本", "x\x01", "new", "york", "city"] + [f"w{i}" for i in range(20)]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".\n", "!", "\x0b"]
    for i in range(n):
        words = rng.choices(vocabulary, [9, 2, 5, 4, 2, 2, 2, 2, 2, 2] + [1] * 20, k=rng.randrange(60))
        yield "".join(w + rng.choice(ends) for w in words) + "new york city hall" * (i % 3), rng.choice(["en", "de", None])


def test_equals_counting_every_phrase(spark):
    rows = [*made_up(random.Random(5), 300), (None, "en"), ("", "fr"), (" . ", None), ("of the " * 20_000, "en"),
            ("same text here " * 12, "es"), ("same text here " * 12, "es"), ("ab", "en")]
    docs = spark.createDataFrame([(i, t, l, "x", "y") for i, (t, l) in enumerate(rows)], SCHEMA)
    for top, group_words in ((50, 1 << 20), (2000, 1500)):  # one group, and many with split words
        found = collocations(docs, top=top, least=8, group_words=group_words).collect()
        assert sorted(map(tuple, found)) == expected(rows, top, 8)
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ranges_split_a_frequent_word():
    rng = np.random.default_rng(1)
    leaves, count, _ = merged(rng.integers(1, 5, (DEPTH, 500)).astype(np.uint64), np.ones(500, np.int64))
    assert count.sum() == 500
    columns = list(map(tuple, leaves.T.tolist()))
    bounds = rng.integers(0, 6, (DEPTH, 40)).astype(np.uint64)
    assert part_starts(leaves, bounds).tolist() == [sum(c < tuple(b) for c in columns) for b in bounds.T.tolist()]
