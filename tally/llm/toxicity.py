"""Grade how toxic documents are by ordinal regression on their words.

Grades run from 0 (clean) over 1 (toxic) to 2 (toxic and of no use otherwise).
A cumulative-link model gives every word one weight, shared by all grades, and
every grade above 0 a threshold: the chance of reaching a grade is the
logistic function of the text's summed weights less that threshold. The
expected grade is the severity.

The model is fitted on a bounded sample of labelled documents. Only words that
lean to one side more than chance allows get a weight, so rare words that fell
into toxic documents by accident don't count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import map_texts, ragged, rewrite_texts, utf8_buffer
from tally.llm.hashing import Words
from tally.llm.samples import hashed_sample
from tally.sources.tables import load_table

GRADES = 3
#: ASCII white space and signs separate words here: "fool," and "fool" are one word.
BREAKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """(word, row, rows): the distinct words of each text as 63-bit hashes."""
    data, offsets = utf8_buffer(texts)
    words = Words(data, offsets, space=BREAKS)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    word = (words.hash >> np.uint64(1)).astype(np.int64)
    order = np.lexsort((word, row))
    word, row = word[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
    return word[new], row[new], len(texts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    word: np.ndarray       # sorted hashes of the words with a weight
    weight: np.ndarray
    threshold: np.ndarray  # rising, one for each grade above 0

    def reach(self, texts: pa.Array) -> np.ndarray:
        """The chance of each text to reach each grade above 0."""
        data, offsets = utf8_buffer(texts)
        words = Words(data, offsets, space=BREAKS)
        word = (words.hash >> np.uint64(1)).astype(np.int64)
        score = np.zeros(len(texts))
        if len(self.word):
            place = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
            hit = np.flatnonzero(self.word[place] == word)
            row = np.searchsorted(words.first, hit, "right") - 1
            row, place = np.unique(np.stack([row, place[hit]]), axis=1)
            score = np.bincount(row, self.weight[place], len(texts))
        return _sigmoid(score[:, None] - self.threshold)


def leaning_words(word: np.ndarray, row: np.ndarray, grade: np.ndarray, least: int = 3,
                  deviations: float = 6.0) -> np.ndarray:
    """Words whose share of toxic documents is that many deviations from the overall share."""
    share = float((grade > 0).mean()) if len(grade) else 0.0
    if not 0 < share < 1:
        return np.zeros(0, np.int64)
    found, which = np.unique(word, return_inverse=True)
    count = np.bincount(which)
    toxic = np.bincount(which, grade[row] > 0)
    far = np.abs(toxic - count * share) >= deviations * np.sqrt(count * share * (1 - share))
    return found[far & (count >= least)]


def fit(word: np.ndarray, row: np.ndarray, grade: np.ndarray, steps: int = 400, decay: float = 1e-4) -> SeverityModel:
    """Fit by Adam on the whole sample; ``row`` says which document each word is in."""
    known = leaning_words(word, row, grade)
    place = np.searchsorted(known, word)
    place[place == len(known)] = 0
    hit = known[place] == word if len(known) else np.zeros(len(word), bool)
    place, row, n = place[hit], row[hit], max(len(grade), 1)
    # Parameters: weights, the first threshold, logarithms of the steps to the next ones.
    value = np.concatenate([np.zeros(len(known)), [2.0], np.zeros(GRADES - 2)])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    every = np.arange(n)
    for step in range(1, steps + 1 if len(known) else 1):
        threshold = value[len(known)] + np.concatenate([[0], np.cumsum(np.exp(value[len(known) + 1:]))])
        score = np.bincount(row, value[place], n)
        above = np.ones((n, GRADES + 1))
        above[:, -1] = 0
        above[:, 1:-1] = _sigmoid(score[:, None] - threshold)
        slope = above * (1 - above)
        own = np.maximum(above[every, grade] - above[every, grade + 1], 1e-9)
        # Of the negative log-likelihood by each threshold that bounds the document's grade.
        by_level = np.zeros((n, GRADES + 1))
        by_level[every, grade] += slope[every, grade] / own
        by_level[every, grade + 1] -= slope[every, grade + 1] / own
        by_threshold = by_level[:, 1:-1].sum(0) / n
        gradient = np.concatenate([
            np.bincount(place, -by_level.sum(1)[row], len(known)) / n + decay * value[:len(known)],
            [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(value[len(known) + 1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        value -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    threshold = value[len(known)] + np.concatenate([[0], np.cumsum(np.exp(value[len(known) + 1:]))])
    return SeverityModel(known, value[:len(known)], threshold)


def train_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_docs: int = 10_000) -> SeverityModel:
    """Fit on about ``sample_docs`` labelled documents.

    ``labels`` holds (doc_id, toxic, quality); rows with a null id or toxic are left out, and a
    null quality counts as good.
    """
    def work(ids: pa.Array, texts: pa.Array) -> list:
        word, row, rows = words_of(texts)
        return [ids, ragged(word, np.bincount(row, minlength=rows), pa.int64())]

    known = hashed_sample(labels.where("doc_id is not null and toxic is not null")
                                .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality")),
                          "doc_id", sample_docs)
    grade = F.when(F.col("toxic") <= 0, 0).when(F.col("quality") <= 0, 2).otherwise(1)
    # The sample's size is bounded, so its labels can go to every task.
    chosen = F.broadcast(known.select(F.col("doc_id").cast("long").alias("labelled"), grade.alias("grade")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = (map_texts(texts.join(chosen, F.col("id") == F.col("labelled"), "left_semi"), "id", "text",
                      "id long, words array<long>", work)
            .join(chosen, F.col("id") == F.col("labelled")).select("id", "grade", "words").toArrow().sort_by("id"))
    words = rows.column("words").combine_chunks()
    count = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    return fit(words.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(count)), count),
               rows.column("grade").to_numpy().astype(np.int64))


def grade_toxicity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text",
                   reject_from: float = 0.5) -> DataFrame:
    """(doc_id, severity, p_toxic, p_severe, toxic) of each document; ``toxic`` is 1 if the chance
    of grade 1 or more is ``reject_from`` or more, else 0.

    Null and empty texts hold no word and are graded as such; repeated rows are graded each; ids
    may be null; other columns are ignored.
    """
    def work(ids: pa.Array, texts: pa.Array) -> list:
        reach = model.reach(texts)
        return [ids, reach.sum(1), reach[:, 0], reach[:, 1], (reach[:, 0] >= reject_from).astype(np.int32)]

    return map_texts(docs, id_col, text_col,
                     "doc_id long, severity double, p_toxic double, p_severe double, toxic int", work)


def without_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text", reject_from: float = 0.5) -> DataFrame:
    """The rows, all columns kept, whose text ``grade_toxicity`` doesn't call toxic."""
    return rewrite_texts(docs, text_col,
                         lambda rows, texts: rows.filter(pa.array(model.reach(texts)[:, 0] < reject_from)))


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every whole text of the documents table, learnt from the labels table."""
    docs = load_table(spark, root, "documents")
    return grade_toxicity(docs, train_severity(docs, load_table(spark, root, "labels")))
