"""Exact order statistics of a column, without a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 4096


def kth_smallest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th smallest value, counted from 1, of a column of finite doubles without nulls.

    The range is cut into parts whose rows are counted; the part that holds the value is cut again,
    until it holds nothing else. ``df`` is read once for each cut.
    """
    value = F.col(column)
    low, high, rows = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 1 <= k <= rows:
        raise ValueError(f"there is no value number {k} among {rows}")
    while low < high:
        part = F.least(F.floor((value - low) / (high - low) * PARTS), F.lit(PARTS - 1))
        counted = df.where(value.between(low, high)).groupBy(part.alias("part")).agg(F.count(value), F.min(value), F.max(value))
        for _, n, low, high in sorted(counted.collect()):
            if k <= n:
                break
            k -= n
    return low
