"""Estimates against exact brute-force answers computed from the same rows.

Distinct-count estimates must lie within 5% of the exact count and equal it
below 100; quantiles must be values of the folder within 1% of the exact
rank; heavy hitters must include every word above 0.1% of all tokens and
none below 0.05%, with counts no more than 0.05% of all tokens too high.
"""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tally.functions.numbers import parse_long
from tally.functions.text import tokens
from tally.operators.distinct import estimated_distinct
from tally.plans import numbers, words
from tally.sources.tables import read_numbers, read_text
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def exact_values(spark, root):
    rows = (read_numbers(spark, root).select("dir", parse_long("line").alias("v"))
            .where(F.col("v").isNotNull()).collect())
    per_dir = defaultdict(list)
    for r in rows:
        per_dir[r["dir"]].append(r["v"])
    return per_dir


def assert_estimate(est, exact):
    if exact < 100:
        assert est == exact
    else:
        assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_value_estimates(spark, scale):
    root = data_root(scale)
    exact = {d: len(set(v)) for d, v in exact_values(spark, root).items()}
    got = {r["dir"]: r["est_distinct"]
           for r in numbers.approx_distinct_values_per_folder(spark, root).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert_estimate(got[d], n)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_word_estimates(spark, scale):
    root = data_root(scale)
    per_dir = defaultdict(set)
    dirs = set()
    for r in read_text(spark, root).select("dir", tokens("line").alias("t")).collect():
        dirs.add(r["dir"])
        per_dir[r["dir"]].update(r["t"] or [])
    got = {r["dir"]: r["est_distinct"]
           for r in words.approx_distinct_words_per_folder(spark, root).collect()}
    assert set(got) == dirs
    for d in dirs:
        assert_estimate(got[d], len(per_dir[d]))


@pytest.mark.parametrize("scale", SCALES)
def test_value_quantiles_within_rank_error(spark, scale):
    root = data_root(scale)
    exact = exact_values(spark, root)
    got = {r["dir"]: r for r in numbers.approx_value_quantiles(spark, root).collect()}
    assert set(got) == set(exact)
    for d, values in exact.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = got[d][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (d, col, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, scale):
    root = data_root(scale)
    counts = Counter()
    for r in read_text(spark, root, ()).select(tokens("line").alias("t")).collect():
        counts.update(r["t"] or [])
    total = sum(counts.values())
    got = {r["word"]: r["est_n"] for r in words.heavy_hitter_words(spark, root).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0005 * total
        assert counts[w] <= est <= counts[w] + 0.0005 * total


def test_values_of_large_groups_are_not_moved_for_the_exact_recount(spark):
    values = spark.range(30_000).select(F.when(F.col("id") < 50, "small").otherwise("large").alias("g"),
                                        F.col("id").alias("v")).repartition(4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = estimated_distinct(values, ["g"], "v")
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = dict(tuple(r) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "LeftSemi" in line]
    assert got["small"] == 50 and abs(got["large"] - 29_950) <= 0.05 * 29_950
