"""Near-duplicate operators against comparisons of all pairs, on made-up rows."""

import random

import numpy as np
import pytest

from tally.llm import neighbours, shingle_join


def classes(ids, links):
    """(links of each id, smallest id reachable) by brute force."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: (sum(i in pair for pair in links), root(i)) for i in ids}


def test_similar_documents(spark):
    rng = random.Random(5)
    texts = {}
    for group in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(80)]
        for copy in range(group + 1):
            own = list(words)
            if copy % 3:
                own[rng.randrange(80)] = f"changed{copy}"
            texts[100 * group + copy] = " ".join(own)
    texts |= {5000: "Two words", 5001: "two  words", 5002: "", 5003: ""}
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "Two words", "x"), (6000, None, "x")],
                                 "doc_id long, text string, class_id string")
    # Small blocks, so that groups are compared in several parts.
    found = shingle_join.similar_documents(docs, block_weight=2_000).collect()
    assert len(found) == len(texts) + 2
    assert {r["doc_id"]: (r["n_links"], r["class_id"]) for r in found if r["doc_id"] in texts} == classes(texts, links)
    kept = shingle_join.one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r["kept"] for r in found)
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_prefixes_shorten_until_the_measured_recall_is_reached(spark):
    rng = random.Random(13)
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(60 + i % 90))) for i in range(400)]
    texts = spark.createDataFrame(rows + [(900, None), (901, "short")], "id long, text string")
    few, many = (shingle_join.recall_by_prefix(texts, 5, trees, 8, 0.8, 1000) for trees in (2, 12))
    assert few[0] == many[0] == 1 and few == sorted(few, reverse=True) and many == sorted(many, reverse=True)
    # A twin at similarity s meets in one of t trees with probability 1 - (1 - s ** length) ** t.
    assert all(abs(found[n] - (1 - (1 - 0.81 ** n) ** t)) < 0.1 for found, t in ((few, 2), (many, 12)) for n in range(1, 9))
    assert shingle_join.prefix_length(few, 0.9) < shingle_join.prefix_length(many, 0.9)
    assert shingle_join.recall_by_prefix(texts.where("id > 800"), 5, 2, 8, 0.8, 1000) == [1.0] * 9
    # Without a number of texts to choose, all are measured, copies once.
    assert shingle_join.recall_by_prefix(texts.unionByName(texts), 5, 2, 8, 0.8) == few


def test_similar_vectors(spark):
    rng = np.random.default_rng(6)
    rows = []
    for group in range(10):
        middle = rng.standard_normal(16)
        for copy in range(2 * group + 1):
            rows.append((len(rows), (middle + 0.06 * (copy % 7) * rng.standard_normal(16)).astype("f4").tolist(), group % 2))
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, rows[50][1], None),
           (904, [None] + [1.0] * 15, 0), (905, [], 0)]
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: g for i, _, g in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.similar_vectors(vectors).collect()}
    assert found == classes(unit, links) | {i: (0, i) for i, _, _ in odd}
    assert neighbours.similar_vectors(vectors.limit(0)).count() == 0


def test_links_between_tight_clusters(spark):
    # Made-up clusters on an arc: each vector has its 7 nearest in its own cluster, and each
    # cluster is linked with the next one only.
    rng = np.random.default_rng(8)
    rows = []
    for arc in range(6):
        a, b = np.linalg.qr(rng.standard_normal((16, 2)))[0].T
        for cluster in range(5):
            middle = np.cos(0.15 * cluster) * a + np.sin(0.15 * cluster) * b
            rows += [(len(rows) + i, (middle + 0.001 * rng.standard_normal(16)).astype("f4").tolist(), 0) for i in range(8)]
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in rows}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.98]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.similar_vectors(vectors).collect()}
    assert found == classes(unit, links)


def test_lost_links_are_noticed(spark):
    rng = np.random.default_rng(9)
    # One large made-up group whose links were all found, and 20 pairs that were all lost.
    middle = rng.standard_normal(16)
    rows = [(i, 0, 1, (middle + 0.01 * rng.standard_normal(16)).tolist()) for i in range(200)]
    for pair in range(20):
        middle = rng.standard_normal(16)
        rows += [(200 + 2 * pair + i, 0, 1, (middle + 0.01 * rng.standard_normal(16)).tolist()) for i in range(2)]
    items = spark.createDataFrame(rows, "id long, label long, copies long, vec array<float>")
    linked = spark.createDataFrame([(i, 199, 0) for i in range(200)], "id long, n_links long, class_id long")
    assert neighbours.found_share(items, linked, 0.98, 500) < 0.1
    # Without tables nothing can be found, and no two of these vectors are linked.
    apart = spark.createDataFrame([(i, rng.standard_normal(16).tolist(), 0) for i in range(300)],
                                  "vec_id long, embedding array<float>, label int")
    with pytest.raises(RuntimeError, match="links of sampled vectors"):
        neighbours.similar_vectors(apart, tables=0, rounds=0, attempts=1)
