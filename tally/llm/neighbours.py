"""Find near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours with the same label.
The first lists come from small blocks of vectors on the same side of random
planes. Each round then joins neighbours of neighbours: all vectors that share
a neighbour are compared, and lists keep the best. Links at the threshold
make up groups. A list full of links may hide further ones. Vectors with such
lists look for neighbours outside their group until no groups merge, and each
group is at last compared as a whole.

The result is audited in two ways. A bounded sample of vectors is compared with
all others, each group counting alike. And the search is given twins of sampled
vectors, just similar enough to be linked, so that losses show even where the
sample holds no link. While too few links were found, the search goes on with
more planes and rounds; if they never suffice, it fails.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import ragged
from tally.llm.classes import linked_classes, stored
from tally.llm.samples import hashed_sample
from tally.operators.graph import connected_components
from tally.sources.tables import load_table

CHUNK = 64
NEAR = "array<struct<cosine:float,other:long>>"
#: How far single precision may put a cosine below the threshold.
SLACK = 1e-4


def matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Rows of unit length from a list column without nulls."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(kind)
    rows = flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def local_join(rows: DataFrame, keep: int) -> DataFrame:
    """(id, near): the ``keep`` nearest of another group among up to ``CHUNK`` rows of the same key.

    ``rows`` is (key, id, grp, vec). Crowded keys are spread over tasks by a hash and compared in
    chunks; different keys chunk the same vectors differently.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, ids, group = (batch.column(c).to_numpy() for c in ("key", "id", "grp"))
            unit = matrix(batch.column("vec"), np.float32)
            cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
            owner, other, cosine, count = [], [], [], []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                for start in range(a, b, CHUNK):
                    stop = min(b, start + CHUNK)
                    if stop - start < 2:
                        continue
                    near = unit[start:stop] @ unit[start:stop].T
                    near[group[start:stop, None] == group[None, start:stop]] = -2
                    size = min(keep, stop - start - 1)
                    best = np.argpartition(-near, size - 1, axis=1)[:, :size]
                    near = np.take_along_axis(near, best, 1)
                    outside = near > -2
                    owner.append(ids[start:stop])
                    other.append(ids[start:stop][best][outside])
                    cosine.append(near[outside])
                    count.append(outside.sum(1))
            if owner:
                entries = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(cosine), pa.float32()), pa.array(np.concatenate(other))],
                    ["cosine", "other"])
                offsets = np.concatenate([[0], np.cumsum(np.concatenate(count))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(owner)), pa.ListArray.from_arrays(pa.array(offsets), entries)], ["id", "near"])

    spread = stored(rows.withColumn("mix", F.xxhash64("key", "id")), "local-join")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (spread.repartitionByRange(parts, "key", "mix").sortWithinPartitions("key", "mix")
                  .mapInArrow(work, f"id long, near {NEAR}"))


def best_of(lists: DataFrame, keep: int) -> DataFrame:
    """One list for each id: the nearest of all its lists. Each is short, and so is their number."""
    every = F.array_distinct(F.flatten(F.collect_list("near")))
    return (lists.groupBy("id").agg(F.slice(F.sort_array(every, asc=False), 1, keep).alias("near")))


def plane_blocks(items: DataFrame, planes: int, tables: int, seed: tuple[int, ...]) -> DataFrame:
    """(key, id, grp, vec) once for each table: the key tells the label and the side of each plane."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = matrix(batch.column("vec"), np.float32)
            for table in range(tables):
                normal = np.random.default_rng([*seed, table]).standard_normal((unit.shape[1], planes))
                side = (unit @ normal.astype(np.float32) > 0) @ (1 << np.arange(planes, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(unit), table)), batch.column("label"), pa.array(side),
                     batch.column("id"), batch.column("grp"), batch.column("vec")],
                    ["table", "label", "side", "id", "grp", "vec"])

    return (items.select("id", "label", "grp", "vec")
                 .mapInArrow(work, "table long, label long, side long, id long, grp long, vec array<float>")
                 .select(F.xxhash64("table", "label", "side").alias("key"), "id", "grp", "vec"))


def neighbour_lists(items: DataFrame, keep: int, tables: int, rounds: int, seed: tuple[int, ...],
                    known: DataFrame | None = None) -> DataFrame:
    """(id, near) after ``rounds`` joins of neighbours of neighbours.

    ``items`` is (id, label, grp, vec); lists hold vectors of other groups only. ``known`` is
    (id, near) of neighbours in the own group: they lead to others but are not listed.
    """
    planes = max(0, round(math.log2(max(items.count(), 1) / CHUNK)))
    lists = stored(best_of(local_join(plane_blocks(items, planes, tables, seed), keep), keep), "neighbours")
    for _ in range(rounds):
        ties = (lists if known is None else lists.union(known)).select("id", F.explode("near.other").alias("other"))
        meet = (ties.select(F.col("id").alias("key"), F.col("other").alias("id"))
                    .union(ties.select(F.col("other").alias("key"), "id"))
                    .union(lists.select(F.col("id").alias("key"), "id")).distinct())
        found = local_join(meet.join(items.select("id", "grp", "vec"), "id").select("key", "id", "grp", "vec"), keep)
        lists = stored(best_of(lists.union(found), keep), "neighbours")
    return lists


def likely_links(near: DataFrame, threshold: float) -> DataFrame:
    """(src, dst) of listed neighbours at the threshold, with a little slack for single precision;
    the groups are compared in double precision."""
    return (near.select(F.col("id").alias("src"), F.explode("near").alias("near"))
                .where(F.col("near.cosine") >= threshold - SLACK).select("src", F.col("near.other").alias("dst")))


def links_past_full_lists(items: DataFrame, near: DataFrame, edges: DataFrame, threshold: float, keep: int,
                          tables: int, rounds: int, seed: int) -> DataFrame:
    """``edges`` and those between its components that lists full of links had no room for.

    A list with room holds all links of its vector, so only vectors with full lists are searched.
    """
    full = stored(near.where((F.size("near") >= keep) & F.forall("near", lambda n: n["cosine"] >= threshold - SLACK)),
                  "full-lists")
    search = 0
    while not full.isEmpty():
        search += 1
        groups = connected_components(edges, "src", "dst").select(F.col("node").alias("id"), F.col("component").alias("grp"))
        crowded = stored(full.select("id").join(items.select("id", "label", "vec"), "id").join(groups, "id")
                             .select("id", "label", "grp", "vec"), "crowded-vectors")
        lists = neighbour_lists(crowded, keep, tables, rounds, (seed, search), full)
        new = stored(likely_links(lists, threshold), "further-links")
        if new.isEmpty():
            break
        edges = edges.union(new)
    return edges


def cosine_at_least(threshold: float):
    def compare(a: pa.Table, b: pa.Table) -> np.ndarray:
        x, y = (matrix(t.column("vec").combine_chunks()) for t in (a, b))
        return x @ y.T >= threshold

    return compare


def found_share(items: DataFrame, linked: DataFrame, threshold: float, sample: int) -> float:
    """Mean share of its links that the search found for each of about ``sample`` vectors, by comparing
    them with all. A vector weighs the less the more others it is linked with, so that each group
    counts alike, however large. 1 if the sample holds no link."""
    chosen = hashed_sample(items, "id", sample).select("id", "label", "vec").toArrow()
    if not chosen.num_rows:
        return 1.0
    query, label = matrix(chosen.column("vec").combine_chunks()), chosen.column("label").to_numpy()
    ids = chosen.column("id").to_numpy()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, others = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            near = query @ matrix(batch.column("vec")).T >= threshold
            near &= label[:, None] == batch.column("label").to_numpy()
            near &= ids[:, None] != batch.column("id").to_numpy()
            links += near @ batch.column("copies").to_numpy()
            others += near.sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(others)], ["id", "links", "others"])

    true = (items.select("id", "label", "copies", "vec").mapInArrow(work, "id long, links long, others long")
                 .groupBy("id").agg(F.sum("links").alias("links"), F.sum("others").alias("others")).where("links > 0"))
    weight = 1 / (F.col("others") + 1)
    share = F.coalesce("n_links", F.lit(0)) / F.col("links")
    found = true.join(linked, "id", "left").agg((F.sum(share * weight) / F.sum(weight)).alias("found")).first()["found"]
    return 1.0 if found is None else found


def twins_of(items: DataFrame, threshold: float, sample: int) -> DataFrame:
    """(id, label, vec) of made-up vectors, each with a cosine of ``threshold`` to one of about
    ``sample`` items, in a random direction from it. Their ids are in no item."""
    rng = np.random.default_rng(7)
    rows = []
    for row in hashed_sample(items, "id", sample).select("id", "label", "vec").orderBy("id").toLocalIterator():
        unit = np.array(row["vec"], float)
        unit /= np.linalg.norm(unit)
        aside = rng.standard_normal(len(unit))
        aside -= (aside @ unit) * unit
        if len(unit) > 1:
            unit = threshold * unit + math.sqrt(max(0, 1 - threshold ** 2)) * aside / np.linalg.norm(aside)
        rows.append((int(rng.integers(-1 << 63, (1 << 63) - 1)), row["label"], unit.tolist()))
    taken = {r["id"] for r in items.where(F.col("id").isin([r[0] for r in rows])).select("id").collect()} if rows else ()
    return items.sparkSession.createDataFrame([r for r in rows if r[0] not in taken], "id long, label long, vec array<float>")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = 0.98, keep: int = 5, tables: int = 8, rounds: int = 1, recall: float = 0.98,
                    audit: int = 500, attempts: int = 4) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each vector.

    Two vectors are linked if their labels are equal and not null and their cosine, in double
    precision, is ``threshold`` or more. Null, empty and zero vectors and those with null or
    non-finite components are linked with nothing. Vectors must be of one length for each
    label. Equal vectors are one item; rows without id have no component and are kept.
    Raises RuntimeError if ``attempts`` searches do not find the share ``recall`` of the links.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                 F.col(vector_col).cast("array<float>").alias("vec"))
                         .withColumn("good", F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vec"))),
                  "vectors")
    keyed = rows.where("good").withColumn("high", F.xxhash64("vec")).withColumn("low", F.xxhash64(F.lit(1), "vec"))
    items = stored(keyed.groupBy("label", "high", "low").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vec").alias("vec")), "distinct-vectors")

    def attach(groups: DataFrame) -> DataFrame:
        return groups.join(items, "id").select("id", "grp", "copies", F.lit(1).alias("weight"), "vec")

    twins = stored(twins_of(items, threshold, audit), "twin-vectors")
    n_twins = twins.count()
    searched = items.select("id", "label", "vec").union(twins).select("id", "label", F.col("id").alias("grp"), "vec")
    edges = twin_links = None
    for attempt in range(attempts):
        more = tables << attempt, rounds + attempt
        near = neighbour_lists(searched, keep, *more, (attempt, 0))
        new = likely_links(near, threshold)
        of_twins = new.join(F.broadcast(twins.select(F.col("id").alias("src"))), "src", "left_semi")
        twin_links = of_twins if twin_links is None else twin_links.union(of_twins)
        # Twins may tie groups together here; they are no items, so the comparison of groups leaves them out.
        edges = links_past_full_lists(items, near, new if edges is None else edges.union(new), threshold, keep, *more, attempt)
        linked = stored(linked_classes(edges, attach, cosine_at_least(threshold), 2000), "linked-vectors")
        found = min(found_share(items, linked, threshold, audit),
                    twin_links.select("src").distinct().count() / n_twins if n_twins else 1.0)
        if found >= recall:
            break
    else:
        raise RuntimeError(f"the search found {found:.1%} of the links of sampled vectors, less than {recall:.1%}; "
                           "more tables, rounds or attempts are needed")
    classes = items.join(linked, "id", "left").select(
        "label", "high", "low", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_id", "id").alias("component_id"))
    every = keyed.select("id", "label", "high", "low").join(classes, ["label", "high", "low"]).select(
        "id", "n_links", "component_id").union(
            rows.where("not good").select("id", F.lit(0).cast("long"), "id"))
    return every.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def similar_vectors_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the embeddings table."""
    return similar_vectors(load_table(spark, root, "embeddings"))
