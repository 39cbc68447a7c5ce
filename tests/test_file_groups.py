"""File clusters linked by shared long lines, against a union-find over the
same rows."""

import pytest
from pyspark.sql import functions as F

from tally.plans import words
from tally.sources.tables import read_text
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_line_clusters_match_union_find(spark, scale):
    root = data_root(scale)
    pairs = (read_text(spark, root, ()).where(F.length("line") >= 40)
             .select("line", "file_id").distinct().collect())
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_file = {}
    for r in pairs:
        f = r["file_id"]
        find(f)
        if r["line"] in first_file:
            a, b = find(first_file[r["line"]]), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_file[r["line"]] = f
    clusters = {}
    for f in parent:
        clusters.setdefault(find(f), []).append(f)
    want = {f: (min(c), len(c)) for c in clusters.values() if len(c) >= 2 for f in c}
    got = {r["file_id"]: (r["cluster_id"], r["cluster_size"])
           for r in words.shared_line_file_groups(spark, root).collect()}
    assert got == want
