"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, expected: int) -> DataFrame:
    """About ``expected`` rows, or all if there are fewer, chosen by a hash of ``key``:
    the same rows whatever the partitioning."""
    total = max(rows.count(), 1)
    limit = min(1 << 30, int((1 << 30) * expected / total) + 1)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < limit)
