"""Case-insensitive word count against Python's full Unicode lower-casing
(no locale, context-dependent final sigma included)."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tally.functions.text import tokens
from tally.plans import words
from tally.sources.tables import read_text
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_case_insensitive_counts_match_python(spark, scale):
    root = data_root(scale)
    counts = Counter()
    spellings = defaultdict(set)
    for r in read_text(spark, root, ()).select(tokens("line").alias("t")).collect():
        for w in r["t"] or []:
            counts[w.lower()] += 1
            spellings[w.lower()].add(w)
    got = {r["word"]: (r["n"], r["n_spellings"])
           for r in words.case_insensitive_word_count(spark, root).collect()}
    want = {w: (n, len(spellings[w])) for w, n in counts.items()}
    assert got == want


def test_lower_casing_of_special_letters(spark):
    # Made up for the test: words whose lower case is context- or
    # length-changing.
    samples = ["ΟΔΟΣ", "ΣΑΣ", "İstanbul", "ǅ", "ẞ", "ĲSSEL"]
    df = spark.createDataFrame([(s,) for s in samples], "w string")
    got = [r["l"] for r in df.select(F.lower("w").alias("l")).collect()]
    assert got == [s.lower() for s in samples]
