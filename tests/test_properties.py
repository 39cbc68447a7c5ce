"""Laws the queries obey, and the line rules against plain Python versions
of them on generated strings."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.functions.numbers import parse_long
from tally.functions.text import tokens

SEPARATORS = " \t\n\r\f"
ALPHABET = st.sampled_from(list(SEPARATORS) + list("a1+-0.eE9")
                           + ["\u000b", "\u00a0", "\u3000", "\u00e9", "\u0663"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def python_tokens(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def python_long(line):
    toks = python_tokens(line)
    if not toks or not re.fullmatch(r"[+-]?[0-9]+", toks[0]):
        return None
    v = int(toks[0])
    return v if -2 ** 63 <= v < 2 ** 63 else None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_tokens_and_first_value_match_python(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r["i"]: (r["t"], r["v"])
           for r in df.select("i", tokens("line").alias("t"), parse_long("line").alias("v")).collect()}
    for i, x in enumerate(lines):
        assert got[i] == (python_tokens(x), python_long(x))
