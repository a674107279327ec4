"""Counting, for each row, the rows that come before it in one order but after it in another.

Both orders are given as positions, so the task is to count inversions per row.
Positions are cut into blocks of equal length: a pair lies in one block of the
first order, or in one block of the second, or its rows' blocks are themselves
inverted. The first two are counted block by block; the last is the same task
again over one weighted point for each pair of blocks that occurs. Blocks have
the same size whatever the rows belong to, so no key can make one of them large,
and no pair is ever written out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions in one block.
BLOCK = 1 << 16


def weight_passed(first: np.ndarray, second: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each point the weight of those with a smaller ``first`` and a larger ``second``; equals don't count.

    Halves of ever smaller runs of ``first`` are compared: a point in the upper
    half counts the points of the lower half that lie beyond it.
    """
    _, rank = np.unique(first, return_inverse=True)
    passed = np.zeros(len(rank), np.int64)
    for bit in range(int(rank.max(initial=0)).bit_length()):
        run, upper = rank >> (bit + 1), (rank >> bit) & 1
        order = np.lexsort((1 - upper, -second, run))
        lower = np.cumsum(np.where(upper[order] == 0, weight[order], 0))
        starts = np.flatnonzero(np.diff(run[order], prepend=-1))
        earlier = np.where(starts > 0, lower[starts - 1], 0)
        seen = lower - np.repeat(earlier, np.diff(np.append(starts, len(order))))
        passed[order] += np.where(upper[order] == 1, seen, 0)
    return passed


def _in_blocks(first: str, second: str, keep: tuple[str, str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(points: pd.DataFrame) -> pd.DataFrame:
        passed = weight_passed(*(points[c].to_numpy() for c in (first, second, "weight")))
        return pd.DataFrame({"a": points[keep[0]], "b": points[keep[1]], "passed": passed})

    return run


def count_overtakers(points: DataFrame, last: int, block: int = BLOCK) -> DataFrame:
    """Columns a, b and passed: the weight of points with a smaller ``a`` and a larger ``b``.

    ``points`` has the whole numbers a, b (0 to ``last``) and weight, each (a, b) once.
    """
    schema = "a long, b long, passed long"
    blocks = points.withColumns({"block_a": F.floor(F.col("a") / block), "block_b": F.floor(F.col("b") / block)})
    counts = blocks.groupBy("block_a").applyInPandas(_in_blocks("a", "b", ("a", "b")), schema)
    if last < block:
        return counts
    across = blocks.groupBy("block_b").applyInPandas(_in_blocks("block_a", "b", ("a", "b")), schema)
    cells = blocks.groupBy("block_a", "block_b").agg(F.sum("weight").alias("weight"))
    beyond = count_overtakers(cells.toDF("a", "b", "weight"), last // block, block).toDF("block_a", "block_b", "passed")
    beyond = blocks.join(beyond.where("passed > 0"), ["block_a", "block_b"]).select("a", "b", "passed")
    return counts.union(across).union(beyond).groupBy("a", "b").agg(F.sum("passed").alias("passed"))
