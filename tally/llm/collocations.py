"""Phrase collocations from a suffix tree that is built in parts.

Every word of a text opens a suffix, cut to the longest phrase asked for. The
suffixes are divided among groups by ranges of their first words, so that each
group fits a memory budget and a very frequent word is split by the words that
follow it. A group's sorted suffixes are the leaves of its own small tree: a
phrase is an inner node, and the leaves below it add up to its count. Nodes
that lie on the border of two groups get their counts from both.

Words are compared by 64-bit hashes that include the language. Spark does the
rest on the tree's frequent nodes: scores, containment and ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.batches import runs, slices, small_batches, utf8_buffer
from tally.llm.hashing import Words, mix
from tally.llm.samples import hashed_sample
from tally.session import materialized, scratch_path
from tally.sources.tables import load_table

DEPTH = 4
#: White space and the signs that end a piece; a phrase never crosses the latter.
BREAKS = np.zeros(256, bool)
BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[ord(" "), ord("\t")]] = True
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"

LEAVES = "part int, leaves binary, words array<string>, langs array<string>"
NODES = "lang string, path array<long>, word string, n long"


def suffixes(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, Words, np.ndarray]:
    """(suffixes, words, text of each word). A suffix is a column of ``DEPTH`` word hashes;
    0 stands for words past the end of its piece."""
    data, offsets = utf8_buffer(texts)
    words = Words(data, offsets, space=SEPARATORS)
    count = np.diff(words.first)
    row = np.repeat(np.arange(len(count)), count)
    # A hash of the language's name sets its words apart from those of others.
    names = langs.dictionary_encode()
    digests = [hashlib.blake2b(n.encode(), digest_size=8).digest() for n in names.dictionary.to_pylist()]
    own = np.frombuffer(b"".join(digests), np.uint64)[names.indices.to_numpy()]
    hashes = np.maximum(mix(words.hash ^ own[row]), np.uint64(1))
    breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
    out = np.zeros((DEPTH, len(row)), np.uint64)
    out[0] = hashes
    for k in range(1, min(DEPTH, len(row))):
        joined = (row[k:] == row[:-k]) & (breaks[words.start[k:]] == breaks[words.end[:-k]])
        out[k, :-k] = np.where(joined, hashes[k:], 0)
    return out, words, row


def merged(leaves: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted distinct suffixes, their counts, where each was first in the input)."""
    order = np.lexsort(leaves[::-1])
    ordered = leaves[:, order]
    new = np.concatenate([[True], (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)])
    at = np.flatnonzero(new)
    return ordered[:, at], np.add.reduceat(count[order], at), order[at]


def part_starts(leaves: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The place among sorted suffixes of the first that isn't below each bound."""
    low = np.searchsorted(leaves[0], bounds[0])
    high = np.searchsorted(leaves[0], bounds[0], "right")
    for i in np.flatnonzero(low < high):  # bounds amid the suffixes of one word
        a, b = low[i], high[i]
        for level in range(1, DEPTH):
            here = leaves[level, a:b]
            a, b = a + np.searchsorted(here, bounds[level, i]), a + np.searchsorted(here, bounds[level, i], "right")
        low[i] = a
    return low


def leaf_rows(docs: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Counted suffixes, one row for each range that a slice of texts has leaves in."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 2 << 20):
            every, words, row = suffixes(part.column("text"), part.column("lang"))
            if not len(row):
                continue
            leaves, count, first = merged(every, np.ones(len(row), np.int64))
            starts = [0, *part_starts(leaves, bounds).tolist(), len(count)]
            text = utf8_buffer(part.column("text"))[0].tobytes().lower()
            out: list[tuple] = []
            for number, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                if a == b:
                    continue
                # The text of each first word goes with its first leaf.
                heads = a + np.flatnonzero(np.diff(leaves[0, a:b], prepend=np.uint64(0)))
                at = first[heads]
                out.append((number, np.vstack([leaves[:, a:b].view(np.int64), count[a:b]]).tobytes(),
                            [text[i:j].decode() for i, j in zip(words.start[at].tolist(), words.end[at].tolist())],
                            part.column("lang").take(pa.array(row[at])).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.list_(pa.string()),
                                                            pa.list_(pa.string())))],
                ["part", "leaves", "words", "langs"])

    return docs.mapInArrow(work, LEAVES)


def tree_nodes(leaves: DataFrame, least: int) -> DataFrame:
    """(lang, path, word, n): the phrases of each group's tree with ``least`` occurrences or more.
    The outermost nodes are always given, as the groups beside may hold more of their leaves."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["part"]):
            slices_ = [np.frombuffer(b.as_py(), np.int64).reshape(DEPTH + 1, -1) for b in group.column("leaves")]
            names: dict[int, tuple] = {}
            for mine, words, langs in zip(slices_, group.column("words"), group.column("langs")):
                heads = mine[0][np.flatnonzero(np.diff(mine[0], prepend=0))].tolist()
                names.update(zip(heads, zip(words.as_py(), langs.as_py())))
            together = np.concatenate(slices_, axis=1)
            tree, count, _ = merged(together[:DEPTH].view(np.uint64), together[DEPTH])
            new = np.zeros(len(count), bool)
            new[0] = True
            rows: list[tuple] = []
            for depth in range(1, DEPTH + 1):
                new[1:] |= tree[depth - 1, 1:] != tree[depth - 1, :-1]
                start = np.flatnonzero(new)
                total = np.add.reduceat(count, start)
                wanted = total >= least
                wanted[[0, -1]] = True
                chosen = np.flatnonzero(wanted & (tree[depth - 1, start] != 0))
                for path, n in zip(tree[:depth, start[chosen]].view(np.int64).T.tolist(), total[chosen].tolist()):
                    word, lang = names[path[0]]
                    rows.append((lang, path, word if depth == 1 else None, n))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.list_(pa.int64()), pa.string(), pa.int64()))],
                ["lang", "path", "word", "n"])

    nodes = leaves.mapInArrow(work, NODES)
    return (nodes.groupBy("lang", "path").agg(F.sum("n").alias("n"), F.max("word").alias("word"))
                 .where(F.col("n") >= least))


def group_bounds(docs: DataFrame, groups: int, words: int, rows: int) -> np.ndarray:
    """The suffixes at which all but the first of ``groups`` ranges begin, from a sample of about
    64 suffixes a group. They only balance the groups; every suffix is counted whatever they are."""
    sampled = min(rows, 10 * groups + 100)
    step = max(1, sampled * words // max(rows, 1) // (64 * groups))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = suffixes(part.column("text"), part.column("lang"))[0][:, ::step]
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["found"])

    found = hashed_sample(docs, "text", sampled).mapInArrow(work, "found binary").collect()
    sample = np.concatenate([np.zeros((DEPTH, 0), np.uint64),
                             *(np.frombuffer(r["found"], np.uint64).reshape(DEPTH, -1) for r in found)], axis=1)
    sample = sample[:, np.lexsort(sample[::-1])]
    return np.unique(sample[:, [sample.shape[1] * g // groups for g in range(1, groups)]], axis=1) if sample.size \
        else sample


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def scored(nodes: DataFrame) -> DataFrame:
    """(lang, path, a, l, r, score) of each phrase: of its cuts in two, the one that scores lowest."""
    size = F.size("path")
    phrases = nodes.where(size > 1).select("lang", "path", F.col("n").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    left = nodes.select(F.col("path").alias("left"), F.col("n").alias("l"))
    right = nodes.select(F.col("path").alias("right"), F.col("n").alias("r"))
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r) AS BIGINT)")
    both = (cuts.withColumns({"left": F.slice("path", 1, F.col("k")), "right": F.slice("path", F.col("k") + 1, size)})
                .join(left, "left").join(right, "right"))
    return (both.groupBy("lang", "path", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
                .select("lang", "path", "a", "cut.l", "cut.r", "cut.score"))


def mostly_in_longer(nodes: DataFrame, percent: int) -> DataFrame:
    """The paths of phrases that occur within one longer phrase ``percent`` of the time or more."""
    size = F.size("path")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: F.slice("path", i, m))))
    longest = (nodes.where(size > 2).select(F.explode(inner).alias("path"), F.col("n").alias("longer"))
                    .groupBy("path").agg(F.max("longer").alias("longer")))
    return (nodes.join(longest, "path").where(100 * _exact("longer") >= percent * _exact("n")).select("path"))


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, percent: int = 80, group_words: int = 1 << 19,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase and ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of
    the language; the score is a over the mean of l and r, in millionths. Phrases have ``least``
    occurrences or more and are left out if ``percent`` of these lie in one longer phrase. Ties go
    to the more frequent phrase, then to the first in byte order. A group of suffixes holds about
    ``group_words``, which bounds a task's memory. Null texts are empty, rows without a language
    count as ``und``, repeated rows count each, and other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    counted = materialized(docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).cast("long").alias("n"),
                                                    F.count(F.lit(1)).alias("rows")))
    words, rows = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    groups = words // group_words + 1
    bounds = group_bounds(docs, groups, words, rows)
    leaves = leaf_rows(docs, bounds).repartitionById(groups, "part").sortWithinPartitions("part")
    path = scratch_path(spark, "phrase-tree")
    tree_nodes(leaves, least).write.parquet(path)
    nodes = spark.read.parquet(path)

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    phrases = scored(nodes).join(mostly_in_longer(nodes, percent), "path", "left_anti")
    # Equal ranks are kept until the phrases' texts, which order them, are known.
    first = phrases.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank")
    words_of = nodes.where(F.size("path") == 1).select(F.col("path")[0].alias("hash"), "word")
    texts = (first.select("*", F.posexplode("path").alias("at", "hash")).join(words_of, "hash")
                  .groupBy("lang", "path", "a", "l", "r", "score")
                  .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))),
                                                lambda w: w["word"]), " ").alias("phrase")))
    ranked = texts.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return (ranked.where(F.col("rank") <= top).join(counted.select("lang", "n"), "lang")
                  .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def collocations_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """``collocations`` of the documents table."""
    return collocations(load_table(spark, root, "documents"))
