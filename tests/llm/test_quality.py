"""Quality rules against plain Python on small rows."""

import random
import re
from collections import Counter

from tally.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, words string"  # names that the operator uses itself


def expected(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(s) for s in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_measures(spark):
    texts = [None, "", " \n\t ", "one two", "a b c", "a b c a b c", "a a a a a", "a a a a", "x\nx\n x\n\n\n",
             "größe 日本 🎉 #1 50% <b>", "a b c d e f b c d g h a b", "no-break space\x0bvertical " * 3, "w " * 30_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "a b", "x", "y")] * 2, SCHEMA)
    rows = quality.judge_quality(docs).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r[c] for c in columns) for r in rows] == [expected(t) for t in [*texts, "a b", "a b"]]
    assert quality.judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rules_keep_prose_and_name_what_fails(spark):
    rng = random.Random(3)
    prose = "\n".join(" ".join(rng.choice(["the", "of", f"word{rng.randrange(999)}"]) for _ in range(12)) for _ in range(9))
    texts = {1: prose, 2: "the " * 80, 3: prose.replace(" ", "%%% "), 4: " ".join(f"zq{i}x" for i in range(90)), 5: "too short"}
    judged = quality.judge_quality(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    failed = {r["doc_id"]: r["failed"] for r in judged.collect()}
    assert failed == {1: [], 2: ["repeated_words"], 3: ["symbols", "stop_words"], 4: ["stop_words"],
                      5: ["stop_words", "length"]}
    assert [r["doc_id"] for r in judged.where("kept").collect()] == [1]
