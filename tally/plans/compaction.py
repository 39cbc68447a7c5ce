"""Rewriting folders of many small files as few larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.names import is_visible
from tally.operators.ordering import running_sum_before
from tally.operators.texts import compare_texts
from tally.session import materialized, scratch_path
from tally.sources.tables import distinct_lines, load_table

TARGET_BYTES = 256 * 1024
SUMS = ("_sum1", "_sum2")


def held_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every file's lines, as often as they were loaded: its text lines or, if
    it has none, its number lines. A null line is empty."""
    text = load_table(spark, root, "text_lines")
    numbers = load_table(spark, root, "number_lines")
    return (text.unionByName(numbers.join(text.select("file_id").distinct(), "file_id", "left_anti"))
                .withColumn("line", F.coalesce("line", F.lit(""))))


def line_sums(line) -> list[F.Column]:
    """Two hashes of a line, whose sums over a file tell which lines it holds, in any order."""
    return [F.xxhash64(F.lit(name), line).cast("decimal(38,0)").alias(name) for name in SUMS]


def merge_plan(files: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Adds ``part_no``, the merged file that each of ``files`` (file_id, dir, name,
    n_bytes) goes into, whole.

    Files follow each other in name order, and a merged file takes those that start
    within its ``target_bytes`` of the folder. Files of that size or more are left out,
    so no merged file reaches twice the target.
    """
    small = files.where(F.col("n_bytes") < target_bytes)
    placed = running_sum_before(small, "dir", ["name", "file_id"], "n_bytes", "_before")
    return placed.withColumn("part_no", F.floor(F.col("_before") / target_bytes)).drop("_before")


def merge_small_files(spark: SparkSession, root: str, out_path: str,
                      target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Write the small visible files of every folder as merged text files below the new
    folder ``out_path`` and return what each holds.

    ``out_path`` gets a folder for each input folder, with one text file for each
    ``part_no``. Fails if it exists, or if a merged file read back does not hold exactly
    the lines of its sources. A null line is written empty.
    """
    lines = held_lines(spark, root)
    files = (load_table(spark, root, "input_files").where(is_visible("name"))
             .select("file_id", "dir", "name"))
    # The figures are taken at the scan: the text is shuffled only to be merged.
    sizes = (distinct_lines(lines, (F.octet_length("line") + 1).alias("_bytes"), *line_sums("line"))
             .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("_bytes").alias("n_bytes"),
                                     *[F.sum(c).alias(c) for c in SUMS]))
    plan = materialized(merge_plan(files.join(sizes, "file_id"), target_bytes))
    # A merged file is small: one task drops repeated lines, sorts and writes it.
    merged = (lines.join(plan.select("file_id", "dir", "name", "part_no"), "file_id")
                   .select("dir", "part_no", "name", "file_id", "line_no", "line")
                   .repartition("dir", "part_no").distinct())
    (merged.sortWithinPartitions("dir", "part_no", "name", "file_id", "line_no")
           .select("dir", "part_no", F.col("line").alias("value"))
           .write.mode("errorifexists").option("lineSep", "\n").partitionBy("dir", "part_no").text(out_path))
    if _sums_differ(spark, plan, out_path):
        _check_lines(spark, merged, out_path)
        raise RuntimeError(f"{out_path} does not hold the lines of its sources")
    order = F.struct("name", "file_id")
    return (plan.groupBy("dir", "part_no")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines"),
                 F.sum("n_bytes").alias("n_bytes"), F.min_by("file_id", order).alias("first_file_id"),
                 F.max_by("file_id", order).alias("last_file_id")))


def _written_lines(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema("line string, dir string, part_no long").option("lineSep", "\n").text(out_path)


def _sums_differ(spark: SparkSession, plan: DataFrame, out_path: str) -> bool:
    """Whether some written file seems to hold other lines than its sources, by the number of
    lines and the sums of their hashes, which are added up where the lines are read."""
    def per_file(rows: DataFrame, n_lines: F.Column) -> DataFrame:
        return (rows.groupBy("dir", F.col("part_no").cast("long").alias("part_no"))
                    .agg(n_lines.cast("long").alias("_n"), *[F.sum(c).alias(c) for c in SUMS]))

    sources = per_file(plan, F.sum("n_lines"))
    written = per_file(_written_lines(spark, out_path).select("dir", "part_no", *line_sums("line")), F.count(F.lit(1)))
    same = ["dir", "part_no", "_n", *SUMS]
    return (sources.select(*same, F.lit(1).alias("_side")).unionByName(written.select(*same, F.lit(2).alias("_side")))
            .groupBy(*same).agg(F.sum("_side").alias("_sides")).where(F.col("_sides") != 3).first()) is not None


def _check_lines(spark: SparkSession, merged: DataFrame, out_path: str) -> None:
    """Compare the written files with their sources, each as a bag of lines."""
    def by_file(lines: DataFrame) -> DataFrame:
        return lines.select(F.struct("dir", "part_no").alias("file"), F.lit(0).alias("pos"), "line")

    wrong = (compare_texts(by_file(merged), by_file(_written_lines(spark, out_path)), "file")
             .where(F.col("first_difference").isNotNull()).first())
    if wrong is not None:
        raise RuntimeError(f"{out_path}: {wrong['file']} lacks {wrong['missing_lines']} lines of its "
                           f"sources and holds {wrong['extra_lines']} others")


def compact_small_files(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files of every folder of the tables into a fresh folder under the
    session's checkpoint root; returns one row per merged file."""
    return merge_small_files(spark, root, scratch_path(spark, "merged-files"))
