"""File and folder naming rules of the line-oriented input layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_visible(name) -> Column:
    """Jobs read a file unless its name starts with '_' or '.' (markers,
    checksums and temporary files are bookkeeping, not data)."""
    n = _col(name)
    return ~(n.startswith("_") | n.startswith("."))


def strip_one_slash(path) -> Column:
    """Remove one trailing '/' so '/a/b/' and '/a/b' name the same folder."""
    p = _col(path)
    return F.when(p.endswith("/"), p.substr(F.lit(1), F.length(p) - 1)).otherwise(p)
