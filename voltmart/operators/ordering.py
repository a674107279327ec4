"""Ordering of report rows: ranks, top-k and category order.

Reports are aggregates whose row count is bounded by a dimension's size (one
row per make, county, year...), so ranking them in one window is cheap; the
fact rows themselves are never globally sorted. Top-k uses ``orderBy().limit``,
which Spark plans as a per-partition top-k followed by a merge of k rows each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows sorted on one or more keys in mixed directions (a range-partitioned sort)."""
    return df.orderBy(*order)


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "Rank") -> DataFrame:
    """Add a 1..n rank in the given total order (ties must be broken by the caller)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "Rank") -> DataFrame:
    """Exactly the first k rows in the given order, ranked 1..k; no extension to ties."""
    return rank_rows(df.orderBy(*order).limit(k), order, name)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str
) -> DataFrame:
    """The first k rows of each group, ranked 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def category_order(df: DataFrame, col: str, levels: Sequence[str], name: str) -> DataFrame:
    """Position (1-based) of each value in an explicit list of levels; null if absent."""
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, F.col(col)).cast("int")
    return df.withColumn(name, F.when(pos > 0, pos))


def sort_by_aggregate(df: DataFrame, helper: str, order: Sequence[Column], name: str = "Rank") -> DataFrame:
    """Rank groups by an aggregate that is not part of the output, then drop it."""
    return rank_rows(df, order, name).drop(helper)
