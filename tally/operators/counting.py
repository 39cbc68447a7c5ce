"""Token and value frequency operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import first_token, tokens


def token_rows(lines: DataFrame, keep: Sequence[str] = (), line_col: str = "line",
               with_pos: bool = False, word_col: str = "word") -> DataFrame:
    """One row per token occurrence, carrying ``keep`` columns of its line.

    Null and blank lines give no rows. With ``with_pos`` a 1-based ``pos``
    column gives the token's place in its line.
    """
    arr = tokens(line_col)
    if with_pos:
        return lines.select(*keep, F.posexplode(arr).alias("pos", word_col)) \
                    .withColumn("pos", (F.col("pos") + 1).cast("int"))
    return lines.select(*keep, F.explode(arr).alias(word_col))


def word_count(lines: DataFrame, by: Sequence[str] = (), line_col: str = "line",
               word_col: str = "word") -> DataFrame:
    """Occurrences of every token, per ``by`` group.

    The aggregation is partial per task before the shuffle, so even the
    commonest words cross the network once per task, not once per use.
    """
    return (token_rows(lines, by, line_col, word_col=word_col)
            .groupBy(*by, word_col).agg(F.count(F.lit(1)).alias("n")))


def first_token_count(lines: DataFrame, by: Sequence[str] = (),
                      line_col: str = "line") -> DataFrame:
    """Occurrences of each first token (compared as text), per group.

    Lines without a token are kept as a null ``token`` group so that callers
    can decide whether they are fatal, quarantined or ignored.
    """
    return (lines.select(*by, first_token(line_col).alias("token"))
            .groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n")))


def bigrams(lines: DataFrame, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """One row per pair of adjacent tokens within a line (never across lines).

    The line is tokenized once; the pairs come from zipping the token array
    with itself shifted by one, all inside the JVM.
    """
    t = F.col("_tokens")
    n = F.size(t)
    pairs = F.arrays_zip(F.slice(t, 1, n - 1).alias("word1"),
                         F.slice(t, 2, n - 1).alias("word2"))
    return (lines.select(*keep, tokens(line_col).alias("_tokens"))
            .where(F.size("_tokens") >= 2)
            .select(*keep, F.explode(pairs).alias("p"))
            .select(*keep, "p.word1", "p.word2"))
