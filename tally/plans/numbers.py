"""Summaries of number folders.

Read lines are the lines of visible files (names not starting with '_' or
'.'), each (file_id, line_no) once. A value is the first token of a line
when it is an optional sign and ASCII digits within the signed 64-bit range
(02, +2 and 2 are one value). These queries skip invalid lines instead of
failing their folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numbers import parse_double, parse_long
from tally.functions.text import first_token
from tally.operators.distinct import estimated_distinct
from tally.operators.ordering import running_max_in_group
from tally.operators.quantiles import lower_median
from tally.operators.ranking import top_k_per_group
from tally.sources.tables import read_numbers

_INT32_MIN = -(2 ** 31)
_INT32_MAX = 2 ** 31 - 1


def _values(spark: SparkSession, root: str, file_cols=("dir",)) -> DataFrame:
    return read_numbers(spark, root, file_cols).withColumn("v", parse_long("line"))


def value_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (folder, 64-bit value); spellings of one value count together."""
    return (_values(spark, root).where(F.col("v").isNotNull())
            .groupBy("dir", "v").agg(F.count(F.lit(1)).alias("n")))


def numeric_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Values written in two or more ways within a folder, with the spellings."""
    spelled = (_values(spark, root).where(F.col("v").isNotNull())
               .withColumn("spelling", first_token("line"))
               .groupBy("dir", "v", "spelling").agg(F.count(F.lit(1)).alias("n")))
    return (spelled.groupBy("dir", "v")
            .agg(F.array_sort(F.collect_list("spelling")).alias("spellings"),
                 F.sum("n").alias("n"), F.count(F.lit(1)).alias("_k"))
            .where(F.col("_k") >= 2)
            .select("dir", "v", "spellings", "n"))


def distinct_value_count_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values, valid and invalid lines per number folder."""
    return (_values(spark, root).groupBy("dir")
            .agg(F.count_distinct("v").alias("n_distinct"),
                 F.count("v").alias("n_valid"),
                 F.count_if(F.col("v").isNull()).alias("n_invalid")))


def approx_distinct_values_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per folder (exact for small folders)."""
    return estimated_distinct(_values(spark, root).where(F.col("v").isNotNull()), ["dir"], "v")


def median_value_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median (position ceil(n/2)) of each folder's values."""
    return lower_median(_values(spark, root), ["dir"], "v").select("dir", "n", "median")


def approx_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """50th, 90th and 99th percentiles per folder with rank error 1/accuracy.

    Each task keeps one bounded quantile summary per folder and the
    summaries merge after the shuffle, so cost does not grow with folder size.
    """
    q = (_values(spark, root).where(F.col("v").isNotNull()).groupBy("dir")
         .agg(F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select("dir", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def top_values_per_folder(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per folder; ties go to the smaller value."""
    ranked = top_k_per_group(value_frequency(spark, root), ["dir"],
                             [F.col("n").desc(), F.col("v").asc()], k)
    return ranked.select("dir", F.col("rank").cast("int"), "v", "n")


def max_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Greatest and least valid value and line validity counts per visible file."""
    return (_values(spark, root, ()).groupBy("file_id")
            .agg(F.max("v").alias("max_v"), F.min("v").alias("min_v"),
                 F.count("v").alias("n_valid"),
                 F.count_if(F.col("v").isNull()).alias("n_invalid")))


def mean_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean of the floating-point values of each visible file."""
    return (read_numbers(spark, root, ()).withColumn("x", parse_double("line"))
            .groupBy("file_id").agg(F.count("x").alias("n"), F.avg("x").alias("mean"))
            .where(F.col("n") > 0))


def value_summary_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """Count, exact sum, mean, minimum, maximum and invalid lines per folder."""
    s = (_values(spark, root).groupBy("dir")
         .agg(F.count("v").alias("n"),
              F.sum(F.col("v").cast("decimal(38,0)")).alias("total"),
              F.min("v").alias("min_v"), F.max("v").alias("max_v"),
              F.count_if(F.col("v").isNull()).alias("n_invalid"))
         .where(F.col("n") > 0))
    return s.select("dir", "n", F.col("total").cast("decimal(38,0)").alias("total"),
                    (F.col("total").cast("double") / F.col("n")).alias("mean"),
                    "min_v", "max_v", "n_invalid")


def magnitude_bucket(v) -> F.Column:
    """0 for zero, else the digit count of |v|, negated for negative values.

    Counted on the decimal text, which avoids abs() overflowing on the
    smallest 64-bit value."""
    col = F.col(v) if isinstance(v, str) else v
    digits = F.length(col.cast("string"))
    return (F.when(col == 0, F.lit(0))
             .when(col < 0, -(digits - 1))
             .otherwise(digits)).cast("int")


def value_magnitude_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Values per (folder, sign and digit count), and how many exceed 32 bits."""
    vals = _values(spark, root).where(F.col("v").isNotNull())
    return (vals.groupBy("dir", magnitude_bucket("v").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if((F.col("v") < _INT32_MIN) | (F.col("v") > _INT32_MAX))
                  .alias("beyond_int32")))


def running_max_by_landing(spark: SparkSession, root: str) -> DataFrame:
    """Per folder, the maximum value seen after each visible file lands.

    The running maximum runs over one row per file (not per line), and a
    folder holding many files is split over several tasks.
    """
    per_file = (_values(spark, root, ("dir", "landed_at"))
                .groupBy("file_id", "dir", "landed_at").agg(F.max("v").alias("file_max")))
    return running_max_in_group(per_file, "dir", ["landed_at", "file_id"], "file_max") \
        .select("dir", "file_id", "landed_at", "file_max", "running_max")
