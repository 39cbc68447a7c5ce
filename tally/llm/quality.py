"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds a ratio of two measures of a text. All measures are built-in
functions on columns, so a text never leaves the JVM and no row is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from "
    "der die und den von zu das mit sich des auf für ist im nicht dem ein eine als "
    "de la le et les en un du une que pour est par dans qui avec sur pas au "
    "el y los se del las por con no su para es al lo").split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure / per <= high``."""
    name: str
    measure: str
    per: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.2),
    Rule("stop_words", "n_stop_words", "n_words", low=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.5),
    Rule("length", "n_words", "one", low=50),
)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules that a row of measures breaks, in the table's order.
    A ratio over nothing counts as 0."""
    def verdict(rule: Rule) -> Column:
        ratio = F.when(F.col(rule.per) > 0, F.col(rule.measure) / F.col(rule.per)).otherwise(F.lit(0.0))
        return F.when(~ratio.between(rule.low, rule.high), F.lit(rule.name))

    return F.array_compact(F.array(*map(verdict, rules))).cast("array<string>")


def covered_words(starts: Column, width: int) -> Column:
    """How many words the windows beginning at the sorted ``starts`` cover together."""
    steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(width)), F.lit(width)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_stop_words, n_lines, n_dup_lines,
    n_repeat_words, one) of each text.

    ``n_lines`` counts lines with a word and ``n_dup_lines`` those equal to an earlier one.
    ``n_repeat_words`` counts the words in windows of ``width`` words that occur twice or more;
    windows are compared by 64-bit hashes, sorted with their positions, so the work grows
    with n log n however repetitive a text is. Null texts have no words.

    The measures leave as one generated row, past which Spark pushes no filter: a filter on
    them would otherwise compute every array once more for each place that reads it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"))
    word, n = F.col("words"), F.size("words")
    next_words = F.arrays_zip(*[F.slice(word, k + 1, n).alias(str(k)) for k in range(width)])
    windows = F.transform(F.slice(next_words, 1, F.greatest(n - width + 1, F.lit(0))),
                          lambda w, i: F.struct(F.xxhash64(*[w[str(k)] for k in range(width)]).alias("hash"),
                                                i.alias("at")))
    counted = split.select(
        "doc_id", n.cast("long").alias("n_words"),
        F.length(F.array_join(word, "")).cast("long").alias("word_chars"), "n_symbols",
        F.size(F.filter(word, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"))
    window = F.col("windows")
    twins = F.zip_with(window, F.slice(window, 2, F.size(window)),
                       lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    starts = counted.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins)))))
    row = F.struct("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines",
                   covered_words(F.col("starts"), width).cast("long").alias("n_repeat_words"),
                   F.lit(1).alias("one"))
    return starts.select("doc_id", F.inline(F.array(row)))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The measures of each text, ``failed`` (names of broken rules) and ``kept`` (none broken).

    Null and empty texts have only zeros and fail the rules with a lower bound. Ids may be null
    or repeated: every row is judged by itself. Other columns are ignored.
    """
    judged = measures(docs, id_col, text_col).withColumn("failed", failed_rules(rules))
    return judged.drop("one").withColumn("kept", F.size("failed") == 0)


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the default rules on the documents table. ``base_failed`` is true for texts
    of under 50 words and for those with more than half of their words in repeated windows."""
    failed = F.arrays_overlap("failed", F.array(F.lit("length"), F.lit("repeated_words")))
    return (judge_quality(load_table(spark, root, "documents")).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_stop_words", "n_lines", "failed"))
