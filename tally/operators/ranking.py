"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str],
                    order_cols: Sequence[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total order, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group and a group
    holding a third of all rows never lands whole on one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))
