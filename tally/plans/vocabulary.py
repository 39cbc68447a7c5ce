"""Distinct words of any date range, from stored daily summaries.

Each folder and landing day keeps its token count and a HyperLogLog sketch of
its words. Sketches merge without counting a word twice, so a range of days is
answered from a few small rows instead of the text. With 2**14 cells the
standard error is 0.8 %; small vocabularies are counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.counting import token_rows
from tally.session import scratch_path
from tally.sources.tables import read_text, utc_day

SKETCH_BITS = 14
SUMMARIES = "dir string, n_tokens long, words binary, day date"


def store_daily_summaries(lines: DataFrame, path: str) -> None:
    """Write a summary for each folder and day of ``lines`` (dir, day, line) to the table at
    ``path``. Days that it holds already are replaced if they are among ``lines``, and
    otherwise stay as they are."""
    (token_rows(lines, ["dir", "day"]).groupBy("dir", "day")
     .agg(F.count(F.lit(1)).alias("n_tokens"), F.hll_sketch_agg("word", SKETCH_BITS).alias("words"))
     .repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def distinct_words_of_ranges(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """(last_day, n_days, n_tokens, est_distinct) of the ``lengths`` days up to each day with
    tokens. Folders are merged first, then each day joins the ranges that it lies in."""
    days = summaries.groupBy("day").agg(F.sum("n_tokens").alias("n_tokens"), F.hll_union_agg("words").alias("words"))
    ranges = (summaries.select(F.col("day").alias("last_day")).distinct()
              .withColumn("n_days", F.explode(F.array(*map(F.lit, lengths))))
              .withColumn("day", F.explode(F.sequence(F.date_sub("last_day", F.col("n_days") - 1), "last_day"))))
    return (ranges.join(days, "day").groupBy("last_day", "n_days")
            .agg(F.sum("n_tokens").alias("n_tokens"),
                 F.hll_sketch_estimate(F.hll_union_agg("words")).alias("est_distinct")))


def distinct_words_in_date_ranges(spark: SparkSession, root: str, lengths: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Summarize the tables' text lines by folder and UTC landing day, then estimate the distinct
    words of the 7, 30 and 90 days up to each day."""
    path = scratch_path(spark, "daily-vocabulary")
    store_daily_summaries(read_text(spark, root, ("dir", "landed_at"))
                          .select("dir", utc_day("landed_at").alias("day"), "line"), path)
    return distinct_words_of_ranges(spark.read.schema(SUMMARIES).parquet(path), lengths)
