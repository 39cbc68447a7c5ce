"""Distinct counts that stay cheap at any size but are exact when small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import materialized

# The keys of up to so many small groups are sent to every task that reads the values.
SENT_GROUPS = 200_000


def estimated_distinct(df: DataFrame, group_cols: Sequence[str], value_col: str,
                       out_col: str = "est_distinct", rsd: float = 0.01,
                       exact_below: int = 1000) -> DataFrame:
    """Per group of ``df``, a HyperLogLog++ estimate of its distinct non-null
    values (0 for a group holding only nulls).

    With ``rsd`` = 1% a 5% error is five standard errors. Groups whose
    estimate is under ``exact_below`` are recounted exactly (a small
    distinct-on-(group, value) over those groups only), so small groups are
    never off by a hash collision.
    """
    g = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull())
    est = materialized(df.groupBy(*g).agg(F.approx_count_distinct(value_col, rsd).alias("_est")))
    small = est.where(F.col("_est") < exact_below).select(*g)
    # Without this, the values of all groups are shuffled by group, the largest into one task.
    if small.count() <= SENT_GROUPS:
        small = F.broadcast(small)
    exact = (vals.join(small, g, "left_semi").select(*g, value_col).distinct()
                 .groupBy(*g).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, g, "left")
               .select(*g, F.coalesce("_exact", "_est").cast("long").alias(out_col)))
