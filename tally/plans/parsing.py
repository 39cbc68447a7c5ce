"""Validated, typed views of read lines: tokens of text lines, and first
tokens and numbers of number lines. Every read line gives a row (or, for
tokens, one row per token), so nothing is silently dropped; ``ok`` says
whether the line satisfies the rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numbers import parse_double, parse_int, parse_int_whole, parse_long
from tally.functions.text import first_token, has_token
from tally.operators.counting import token_rows
from tally.session import scratch_path
from tally.sources.tables import read_numbers, read_text


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence of every read text line, with its 1-based position."""
    return token_rows(read_text(spark, root, ()), ["file_id", "line_no"],
                      with_pos=True, word_col="token") \
        .select("file_id", "line_no", "pos", "token")


def first_tokens(spark: SparkSession, root: str) -> DataFrame:
    """First token of every read number line; ok is false when there is none."""
    tok = first_token("line")
    return read_numbers(spark, root, ()).select(
        "file_id", "line_no", tok.alias("token"), tok.isNotNull().alias("ok"))


def _typed(spark: SparkSession, root: str, parsed) -> DataFrame:
    return read_numbers(spark, root, ()).select(
        "file_id", "line_no", parsed.alias("v"), parsed.isNotNull().alias("ok"))


def parse_long_lines(spark: SparkSession, root: str) -> DataFrame:
    """First token of each read number line as a 64-bit integer (null when invalid)."""
    return _typed(spark, root, parse_long("line"))


def parse_int_lines(spark: SparkSession, root: str) -> DataFrame:
    """First token of each read number line as a 32-bit integer (null when invalid)."""
    return _typed(spark, root, parse_int("line"))


def parse_int_whole_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each whole read number line as a 32-bit integer (null when invalid)."""
    return _typed(spark, root, parse_int_whole("line"))


def parse_double_lines(spark: SparkSession, root: str) -> DataFrame:
    """First token of each read number line as a double (null when invalid)."""
    return _typed(spark, root, parse_double("line"))


def quarantine_flags(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The five parsing rules as flags; null lines fail every rule."""
    def ok(c):
        return F.coalesce(c, F.lit(False))
    return lines.select(
        *keep, "file_id", "line_no", "line",
        ok(has_token("line")).alias("has_token"),
        ok(parse_long("line").isNotNull()).alias("long_ok"),
        ok(parse_int("line").isNotNull()).alias("int_ok"),
        ok(parse_int_whole("line").isNotNull()).alias("whole_int_ok"),
        ok(parse_double("line").isNotNull()).alias("double_ok"))


def write_quarantine(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the read number lines that fail at least one parsing rule, with all five flags,
    as the new table at ``path``, and return it."""
    flags = quarantine_flags(read_numbers(spark, root, ()))
    bad = flags.where(~(F.col("has_token") & F.col("long_ok") & F.col("int_ok")
                        & F.col("whole_int_ok") & F.col("double_ok")))
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def number_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the tables' number lines, written to a fresh table under the
    session's checkpoint root."""
    return write_quarantine(spark, root, scratch_path(spark, "quarantine"))


# The rule each submittable number job applies to every line it reads.
RULE_OF_JOB = {
    "CountInstances": "has_token",
    "RemoveDuplicates": "long_ok",
    "Average": "double_ok",
    "MaxInt": "long_ok",
    "MaxIntv2": "int_ok",
    "MaxIntDefinitiveGuide": "whole_int_ok",
}


def job_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per number folder and job class that would fail on it: how many read
    lines the job rejects, and the first of them (lowest file_id, line_no).

    One aggregation per folder computes every rule's count and first bad
    line together; only that small per-folder row is then unpivoted into
    one row per job class.
    """
    flags = quarantine_flags(read_numbers(spark, root), ("dir",))
    rules = sorted(set(RULE_OF_JOB.values()))
    first_bad = {r: F.min(F.when(~F.col(r), F.struct("file_id", "line_no"))) for r in rules}
    per_dir = flags.groupBy("dir").agg(
        *[F.count_if(~F.col(r)).alias(f"{r}_bad") for r in rules],
        *[first_bad[r].alias(f"{r}_first") for r in rules])
    per_job = F.explode(F.array(*[
        F.struct(F.lit(job).alias("main_class"), F.col(f"{rule}_bad").alias("n_bad"),
                 F.col(f"{rule}_first").alias("first"))
        for job, rule in RULE_OF_JOB.items()])).alias("j")
    return (per_dir.select("dir", per_job).where(F.col("j.n_bad") > 0)
            .select("dir", "j.main_class", "j.n_bad",
                    F.col("j.first.file_id").alias("first_bad_file_id"),
                    F.col("j.first.line_no").alias("first_bad_line_no")))
