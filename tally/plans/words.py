"""Word statistics over the text folders.

Read lines are the lines of visible text files, each (file_id, line_no)
once. A token is a maximal run of characters other than space, tab, LF, CR
and form feed, compared by exact code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import char_length, has_token, token_count, tokens
from tally.operators.counting import bigrams, token_rows, word_count
from tally.operators.distinct import estimated_distinct
from tally.operators.graph import connected_components
from tally.operators.ordering import positions_in_group
from tally.operators.ranking import top_k_per_group
from tally.session import materialized, scratch_path, stored
from tally.sources.tables import (
    distinct_lines, load_table, read_lines, read_text, utc_day, utc_month, visible_files)


def word_count_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token over all visible text files together."""
    return word_count(read_text(spark, root, ()))


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token per visible text file."""
    return word_count(read_text(spark, root, ()), ["file_id"])


def _folder_counts(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_text(spark, root), ["dir"])


def top_words_per_folder(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` commonest tokens of each folder; ties in byte order of the word."""
    ranked = top_k_per_group(_folder_counts(spark, root), ["dir"],
                             [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("dir", F.col("rank").cast("int"), "word", "n")


def distinct_words_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """Token total, exact vocabulary, lines and blank lines per folder.

    One pass over the read lines: each line becomes its tokens plus one
    marker row saying whether the line is blank, and a single aggregation
    by (dir, kind, word) counts them. Markers collapse to one row per folder
    and task before the shuffle, so the folder totals cost nothing extra;
    the per-folder fold that follows reads one row per distinct word.
    """
    t = tokens("line")
    marker = F.struct(F.when(F.coalesce(F.size(t), F.lit(0)) == 0, "blank")
                      .otherwise("line").alias("kind"), F.lit(None).cast("string").alias("word"))
    rows = F.concat(F.transform(F.coalesce(t, F.array()),
                                lambda w: F.struct(F.lit("token").alias("kind"), w.alias("word"))),
                    F.array(marker))
    counted = (read_text(spark, root).select("dir", F.explode(rows).alias("r"))
               .groupBy("dir", "r.kind", "r.word").agg(F.count(F.lit(1)).alias("c")))
    is_token = F.col("kind") == "token"
    return (counted.groupBy("dir")
            .agg(F.sum(F.when(is_token, F.col("c")).otherwise(0)).cast("long").alias("n_tokens"),
                 F.count_if(is_token).cast("long").alias("n_distinct"),
                 F.sum(F.when(~is_token, F.col("c")).otherwise(0)).cast("long").alias("n_lines"),
                 F.sum(F.when(F.col("kind") == "blank", F.col("c")).otherwise(0))
                  .cast("long").alias("n_blank")))


def approx_distinct_words_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """Estimated vocabulary per folder with read lines (exact for small folders).

    A blank line contributes a null word, so folders holding only blank
    lines are kept, with 0; the estimate and the folder list come from the
    same aggregation.
    """
    words_of_lines = read_text(spark, root).select(
        "dir", F.explode_outer(tokens("line")).alias("word"))
    return estimated_distinct(words_of_lines, ["dir"], "word")


def heavy_hitter_words(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Tokens holding at least ``support`` of all token occurrences.

    Counts are exact (a partially aggregated shuffle of the vocabulary), so
    the reported count has no error; they are materialized once, and the
    total is a scalar subquery over them.
    """
    counts = materialized(word_count(read_text(spark, root, ())))
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(support) * total)
            .select("word", F.col("n").alias("est_n")))


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per token: files and folders containing it, and total occurrences."""
    per_file = word_count(read_text(spark, root, ("dir",)), ["file_id", "dir"])
    return (per_file.groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_files"), F.count_distinct("dir").alias("n_dirs"),
                 F.sum("n").alias("n")))


def file_lists(lines: DataFrame) -> DataFrame:
    """(word, file_ids): per token of ``lines``, the ascending list of files containing it.

    (word, file_id) pairs are made distinct before grouping, so each list
    holds one entry per file, however frequent the word.
    """
    pairs = token_rows(lines, ["file_id"]).distinct()
    return (pairs.groupBy("word")
            .agg(F.array_sort(F.collect_list("file_id")).alias("file_ids")))


INDEX_BUCKETS = 64


def index_bucket(word) -> F.Column:
    """The part of a written index that holds ``word``."""
    col = F.col(word) if isinstance(word, str) else word
    return F.pmod(F.xxhash64(col), F.lit(INDEX_BUCKETS)).cast("int")


def write_inverted_index(index: DataFrame, path: str) -> None:
    """Write the index partitioned by a hash of the word, so one word's
    lookup reads one folder of the table."""
    (index.withColumn("bucket", index_bucket("word"))
          .repartition(INDEX_BUCKETS, "bucket")
          .sortWithinPartitions("bucket", "word")
          .write.mode("errorifexists").partitionBy("bucket").parquet(path))


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """The inverted index of the tables' text lines, written to a fresh table under the
    session's checkpoint root."""
    path = scratch_path(spark, "inverted-index")
    write_inverted_index(file_lists(read_text(spark, root, ())), path)
    return spark.read.parquet(path).select("word", "file_ids")


def lookup_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Files containing ``word``, reading only that word's bucket."""
    bucket_df = spark.range(1).select(index_bucket(F.lit(word)).alias("b"))
    b = bucket_df.first()["b"]
    return spark.read.parquet(path).where((F.col("bucket") == b) & (F.col("word") == word)) \
                .select("word", "file_ids")


# The token totals of up to so many files are sent to every task that weighs words.
SENT_FILES = 1_000_000


def word_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """tf = n_wf / t_f, idf = ln(F / df_w), tf_idf = tf * idf per (file, word)."""
    # Read in three branches (file totals, word frequencies, the result).
    counts = stored(word_count(read_text(spark, root, ()), ["file_id"]), "file-word-counts")
    totals = counts.groupBy("file_id").agg(F.sum("n").alias("t_f"))
    n_files = totals.count()
    if n_files <= SENT_FILES:
        totals = F.broadcast(totals)
    # idf is computed once per word, so the file total is read once.
    idf = (counts.groupBy("word").agg(F.count(F.lit(1)).alias("df_w"))
                 .select("word", F.log(F.lit(n_files) / F.col("df_w")).alias("idf")))
    tf = F.col("n") / F.col("t_f")
    return (counts.join(totals, "file_id").join(idf, "word")
            .select("file_id", "word", tf.alias("tf"), "idf", (tf * F.col("idf")).alias("tf_idf")))


def bigram_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of adjacent token pairs within lines."""
    return (bigrams(read_text(spark, root, ()))
            .groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("n")))


def case_insensitive_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts of lower-cased tokens (full Unicode case mapping) and how many
    original spellings fold into each."""
    counts = word_count(read_text(spark, root, ()))
    return (counts.groupBy(F.lower("word").alias("word"))
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_spellings")))


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences and distinct words per length in code points."""
    counts = word_count(read_text(spark, root, ()))
    return (counts.groupBy(char_length("word").cast("int").alias("chars"))
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct")))


def _day_counts(spark: SparkSession, root: str) -> DataFrame:
    lines = read_text(spark, root, ("landed_at",)).withColumn("day", utc_day("landed_at"))
    return word_count(lines, ["day"])


def word_count_by_landing_day(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per (UTC landing day of the file, token)."""
    return _day_counts(spark, root).select("day", "word", "n")


def vocabulary_growth_by_day(spark: SparkSession, root: str) -> DataFrame:
    """New and cumulative distinct tokens, and tokens landed, per UTC day.

    The cumulative sum runs over the per-day table (one row per day), not
    over words or lines.
    """
    daily = materialized(_day_counts(spark, root))
    new = (daily.groupBy("word").agg(F.min("day").alias("day"))
                .groupBy("day").agg(F.count(F.lit(1)).alias("new_words")))
    landed = daily.groupBy("day").agg(F.sum("n").alias("n_tokens"))
    per_day = landed.join(new, "day", "left").fillna(0, ["new_words"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", F.col("new_words").cast("long"),
                          F.sum("new_words").over(w).cast("long").alias("cumulative_words"),
                          F.col("n_tokens").cast("long"))


def file_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lines, blank lines, tokens, code points, longest line and CR endings per file."""
    files = visible_files(load_table(spark, root, "input_files")).select("file_id")
    # The figures are taken at the scan: the text itself is not shuffled.
    lines = distinct_lines(load_table(spark, root, "text_lines"), token_count("line").alias("t"),
                           F.coalesce(char_length("line"), F.lit(0)).alias("chars"),
                           F.coalesce(F.col("line").endswith("\r"), F.lit(False)).alias("cr"))
    return (lines.join(files, "file_id").groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("t") == 0).alias("n_blank"),
                 F.sum("t").cast("long").alias("n_tokens"),
                 F.sum("chars").cast("long").alias("n_chars"),
                 F.max("chars").cast("int").alias("max_line_chars"),
                 F.count_if("cr").alias("n_cr")))


def longest_lines_per_folder(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` longest non-null lines of each folder by code points."""
    files = visible_files(load_table(spark, root, "input_files")).select("file_id", "dir")
    lines = (distinct_lines(load_table(spark, root, "text_lines").where(F.col("line").isNotNull()),
                            char_length("line").cast("int").alias("chars")).join(files, "file_id"))
    ranked = top_k_per_group(lines, ["dir"],
                             [F.col("chars").desc(), F.col("file_id"), F.col("line_no")], k)
    return ranked.select("dir", F.col("rank").cast("int"), "file_id", "line_no", "chars")


def repeated_line_texts(spark: SparkSession, root: str) -> DataFrame:
    """Line texts (with a token) found in two or more visible files."""
    lines = read_text(spark, root, ()).where(has_token("line"))
    per_file = lines.groupBy("line", "file_id").agg(F.count(F.lit(1)).alias("c"))
    return (per_file.groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("c").alias("n_lines"))
            .where(F.col("n_files") >= 2))


def _line_hash(seed_tag: str, *cols) -> F.Column:
    # A null line hashes differently from an empty one via the null flag.
    return F.xxhash64(F.lit(seed_tag), *cols).cast("decimal(38,0)")


def identical_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose read lines, in line_no order, are identical.

    First an order-free signature (line count and two sums of 64-bit line
    hashes) is computed with a plain aggregation; only files sharing it with
    another file can be identical. Only the candidates' lines are read again;
    they get line positions and an order-aware 128-bit signature, and files
    sharing it form a group.
    """
    listing = load_table(spark, root, "input_files")
    text = load_table(spark, root, "text_lines")

    def with_null_flag(lines: DataFrame) -> DataFrame:
        return lines.select("file_id", "line_no", "line", F.col("line").isNull().alias("_null"))

    lines = with_null_flag(read_lines(listing, text, ()))
    loose = (lines.groupBy("file_id")
             .agg(F.count(F.lit(1)).alias("_c"),
                  F.sum(_line_hash("a", "_null", "line")).alias("_h1"),
                  F.sum(_line_hash("b", "_null", "line")).alias("_h2")))
    shared = (loose.groupBy("_c", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_k"))
                   .where(F.col("_k") >= 2).drop("_k"))
    candidates = loose.join(shared, ["_c", "_h1", "_h2"]).select("file_id")
    # Only the candidates' raw rows are read again and deduplicated.
    cand_lines = with_null_flag(read_lines(
        listing, text.join(candidates, "file_id", "left_semi"), ()))
    placed = positions_in_group(cand_lines, "file_id", "line_no", "_pos")
    strict = (placed.groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("_c"),
                   F.sum(_line_hash("c", "_pos", "_null", "line")).alias("_h1"),
                   F.sum(_line_hash("d", "_pos", "_null", "line")).alias("_h2")))
    sig = ["_c", "_h1", "_h2"]
    groups = (strict.groupBy(*sig)
              .agg(F.min("file_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return strict.join(groups, sig).select("file_id", "group_id", "group_size")


def shared_line_file_groups(spark: SparkSession, root: str, min_chars: int = 40) -> DataFrame:
    """Clusters of files linked through shared lines of ``min_chars`` or more.

    Each long line links its files as a star around the smallest file id
    (one edge per file, never all pairs); the hub of a line is a grouped
    minimum, so a line found in a third of all files is combined partially
    before its shuffle. Connected components then merge stars transitively.
    """
    long_lines = (read_text(spark, root, ())
                  .where(char_length("line") >= min_chars)
                  .select("line", "file_id").distinct())
    hubs = long_lines.groupBy("line").agg(F.min("file_id").alias("hub"))
    edges = (long_lines.join(hubs, "line").select("file_id", "hub")
             .where(F.col("file_id") != F.col("hub")).distinct())
    comps = connected_components(edges, "file_id", "hub")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("file_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def rising_words_by_month(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` words of each month whose share of all its tokens grew most since the
    calendar month before. Words new to a month grew from 0; a month after one
    without tokens has no rows.

    Each month's counts are also sent to the month after as its previous counts, so
    both meet in one aggregation instead of a join of the vocabulary with itself.
    """
    month = utc_month("landed_at").alias("month")
    lines = read_text(spark, root, ("landed_at",)).select(month, "line")
    counts = materialized(word_count(lines, ["month"]))
    totals = counts.groupBy("month").agg(F.sum("n").alias("_total"))
    before = totals.select(F.add_months("month", 1).alias("month"), F.col("_total").alias("_previous_total"))
    zero = F.lit(0).cast("long")
    both = (counts.select("month", "word", "n", zero.alias("previous_n"))
            .unionByName(counts.select(F.add_months("month", 1).alias("month"), "word", zero.alias("n"),
                                       F.col("n").alias("previous_n")))
            .groupBy("month", "word").agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n")))
    growth = F.col("n") / F.col("_total") - F.col("previous_n") / F.col("_previous_total")
    grown = (both.join(totals.join(before, "month"), "month")
             .select("month", "word", "n", "previous_n", growth.alias("growth")).where(F.col("growth") > 0))
    ranked = top_k_per_group(grown, ["month"], [F.col("growth").desc(), F.col("word").asc()], k)
    return ranked.select("month", F.col("rank").cast("int"), "word", "n", "previous_n", "growth")


def team_of(folder) -> F.Column:
    """The second part of a folder's path: ``/data/<team>/...``; null if there is none."""
    parts = F.split(folder, "/")
    return F.get(parts, F.lit(2))


def text_volume_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines, tokens and distinct words per month, team and folder (level 3), with
    subtotals per month and team (2), per month (1) and in all (0).

    The lines are read once, into counts per file and word, where a null word stands for
    the lines. A rollup then adds these up for every level at once; distinct files and
    words are counted by grouping on them before the totals.
    """
    lines = read_text(spark, root, ("dir", "landed_at"))
    words = F.concat(F.transform(tokens(F.coalesce("line", F.lit(""))), lambda t: F.struct(t.alias("word"))),
                     F.array(F.struct(F.lit(None).cast("string").alias("word"))))
    counts = materialized(
        lines.select("file_id", "dir", utc_month("landed_at").alias("month"), F.inline(words))
             .groupBy("month", "dir", "file_id", "word").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("team", team_of("dir")))
    is_word = F.col("word").isNotNull()
    # A null team is a team of its own, told from a subtotal by the level.
    level = (3 - F.bit_count(F.grouping_id())).alias("level")
    rows = counts.withColumn("_team", F.struct("team"))
    keys = ["level", "month", "_team", "dir"]
    volume = (rows.rollup("month", "_team", "dir")
              .agg(level, F.count_if(~is_word).alias("n_files"),
                   F.sum(F.when(~is_word, F.col("n")).otherwise(0)).alias("n_lines"),
                   F.sum(F.when(is_word, F.col("n")).otherwise(0)).alias("n_tokens")))
    # All rows of a word meet in one shuffle, where each level drops its repeats.
    null = {c: F.lit(None).cast(rows.schema[c].dataType) for c in keys[1:]}
    levels = F.array(*[F.struct(F.lit(k).alias("level"), *[(F.col(c) if i < k else null[c]).alias(c)
                                                           for i, c in enumerate(keys[1:])]) for k in range(4)])
    distinct = (rows.where(is_word).select("month", "_team", "dir", "word").repartition("word")
                .select("word", F.explode(levels).alias("_key")).distinct()
                .groupBy("_key").agg(F.count(F.lit(1)).alias("n_words"))
                .select("_key.*", "n_words"))
    same = [volume[c].eqNullSafe(distinct[c]) for c in keys]
    return (volume.join(distinct, same, "left").where(volume["n_lines"] > 0)
            .select(volume["level"].cast("int").alias("level"), volume["month"], volume["_team.team"].alias("team"),
                    volume["dir"], "n_files", "n_lines", "n_tokens",
                    F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words")))
