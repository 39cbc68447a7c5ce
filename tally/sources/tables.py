"""The tables of the line-oriented input layout, read with declared schemas.

``input_files`` lists every file of every input folder; ``text_lines`` and
``number_lines`` hold the lines of those files as a line reader delivers
them; ``job_requests`` and ``run_events`` record job submissions and their
lifecycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.names import is_visible

_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "input_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("dir", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "text_lines": _LINES,
    "number_lines": _LINES,
    "job_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("jar", T.StringType()),
        T.StructField("main_class", T.StringType()),
        T.StructField("args", T.ArrayType(T.StringType())),
    ]),
    "run_events": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("detail", T.StringType()),
    ]),
}


# Lines of a file that are kept together when lines are shuffled.
LINES_PER_BLOCK = 4096


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (nothing inferred)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def visible_files(input_files: DataFrame) -> DataFrame:
    """Files a job reads: every listed file whose name is not hidden."""
    return input_files.where(is_visible("name"))


def distinct_lines(lines: DataFrame, *columns) -> DataFrame:
    """One (file_id, line_no, line) row per line, or with ``columns``, computed
    from the line before the shuffle, in place of the text.

    Rows loaded more than once are exact copies, so a plain ``distinct``
    over the three columns removes them. It runs as a hash aggregation
    that combines partially before its shuffle; deduplicating on the key
    alone would carry ``line`` in a ``first()`` buffer, which Spark can
    only evaluate by sorting every line twice.
    """
    return lines.select("file_id", "line_no", *(columns or ("line",))).distinct()


def read_lines(input_files: DataFrame, lines: DataFrame,
               file_cols: tuple[str, ...] = ("dir",)) -> DataFrame:
    """Read lines of visible files, each once, with ``file_cols`` of its file.

    The text is shuffled once, by blocks of a file's lines. Copies of a line meet
    there, and so does the file's listing, which is first given a row for each
    block. A small file stays together, so that counts of its words combine before
    they are shuffled; a file holding a large share of all lines is spread evenly.
    """
    files = visible_files(input_files).select("file_id", *file_cols)
    block = F.coalesce(F.floor(F.col("line_no") / LINES_PER_BLOCK), F.lit(0)).alias("_block")
    placed = lines.select("file_id", block, "line_no", "line")
    listing = placed.select("file_id", "_block").distinct().join(files, "file_id")
    return (placed.repartition("file_id", "_block").distinct()
                  .join(listing, ["file_id", "_block"]).drop("_block"))


def read_text(spark: SparkSession, root: str,
              file_cols: tuple[str, ...] = ("dir",)) -> DataFrame:
    return read_lines(load_table(spark, root, "input_files"),
                      load_table(spark, root, "text_lines"), file_cols)


def read_numbers(spark: SparkSession, root: str,
                 file_cols: tuple[str, ...] = ("dir",)) -> DataFrame:
    return read_lines(load_table(spark, root, "input_files"),
                      load_table(spark, root, "number_lines"), file_cols)


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                        col.cast("timestamp_ntz")))


def utc_month(ts) -> F.Column:
    """First day of a timestamp's UTC calendar month."""
    return F.trunc(utc_day(ts), "month")
