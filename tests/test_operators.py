"""Custom operators against brute-force answers on rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tally.operators.graph import connected_components
from tally.operators.quantiles import lower_median
from tally.operators.ranking import top_k_per_group


def test_lower_median_matches_sorting(spark):
    rng = random.Random(3)
    rows = [("big", rng.randint(-50, 50)) for _ in range(5000)]
    rows += [(f"g{i}", rng.randint(0, 9)) for i in range(30) for _ in range(rng.randint(1, 7))]
    rows += [("nulls", None), ("nulls", 4)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(8)
    got = {r["g"]: (r["n"], r["median"]) for r in lower_median(df, ["g"], "v").collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        assert got[g] == (len(vals), vals[(len(vals) + 1) // 2 - 1])


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(1000, 1100)]          # a long path
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == want


def test_top_k_is_unique_ranked_and_complete(spark):
    rows = [("a", w, n) for w, n in [("x", 5), ("y", 5), ("z", 1), ("w", 9)]] + [("b", "q", 1)]
    df = spark.createDataFrame(rows, "g string, w string, n long")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.col("n").desc(), "w"], 3)
                 .select("g", "rank", "w").collect())
    assert got == [("a", 1, "w"), ("a", 2, "x"), ("a", 3, "y"), ("b", 1, "q")]
