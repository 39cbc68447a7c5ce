"""Exact order statistics per group without collecting a group in one task.

``select_rank`` finds, for each group, the value at a given 1-based position
of the group's ascending order. Values are first reduced to (value, weight)
counts, then range partitioned on (group, value): every partition holds a
contiguous slice of the global order, and a large group is spread over many
partitions. Per-partition totals (small) give each slice's starting
position; only the one slice holding the target position is then scanned
with a running sum. Work per task is bounded by the slice size. The slices
are materialized once (see ``range_slices``), so the totals and the scan
agree on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.ordering import range_slices
from tally.session import materialized


def select_rank(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                weight_col: str, targets: DataFrame, rank_col: str = "k",
                out_col: str | None = None) -> DataFrame:
    """Value at 1-based position ``targets.k`` of each group's ascending order.

    ``counts`` has one row per (group, value) with a positive weight (its
    multiplicity); ``targets`` has one row per group with the wanted rank.
    Groups whose rank is out of range give no row.
    """
    g = list(group_cols)
    out = out_col or value_col
    sliced = range_slices(counts, *g, value_col)
    totals = sliced.groupBy(*g, "_slice").agg(F.sum(weight_col).alias("_tot"))
    before = Window.partitionBy(*g).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.withColumn("_start", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    chosen = (totals.join(targets, g)
                    .where((F.col(rank_col) > F.col("_start"))
                           & (F.col(rank_col) <= F.col("_start") + F.col("_tot")))
                    .select(*g, "_slice", (F.col(rank_col) - F.col("_start")).alias("_local")))
    slice_rows = sliced.join(chosen, [*g, "_slice"])
    running = Window.partitionBy(*g).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (slice_rows.withColumn("_cum", F.sum(weight_col).over(running))
                      .where((F.col("_cum") - F.col(weight_col) < F.col("_local"))
                             & (F.col("_local") <= F.col("_cum")))
                      .select(*g, F.col(value_col).alias(out)))


def lower_median(values: DataFrame, group_cols: Sequence[str], value_col: str,
                 out_col: str = "median", n_col: str = "n") -> DataFrame:
    """Per group: ``n`` non-null values and the value at position ceil(n/2)."""
    g = list(group_cols)
    vals = values.where(F.col(value_col).isNotNull())
    # Read twice (group sizes, rank search): computed once from the source.
    counts = materialized(vals.groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_w")))
    sizes = counts.groupBy(*g).agg(F.sum("_w").alias(n_col))
    targets = sizes.select(*g, F.expr(f"CAST(({n_col} + 1) DIV 2 AS BIGINT)").alias("k"))
    med = select_rank(counts, g, value_col, "_w", targets, out_col=out_col)
    return sizes.join(med, g)
