"""Picking rows by the range of their hash, where they are read.

Whole rows are costly to shuffle, so a step that concerns few of them first finds
out which. The hashes of these rows fall into some of 2**28 ranges, which are
marked as single bits: at most 32 MB, sent to every task. Other rows may share a
marked range, so what is picked still needs the exact step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.session import ensure_checkpoint_dir

RANGE_BITS = 28
# 64 ranges share a word, 64 words a stored row.
LOW_BITS = 6


def row_parts(columns: Sequence[str]) -> list[Column]:
    """What to hash of a row: hashing skips nulls, so their places are hashed along."""
    return [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]


def range_of(hashed: Column | str, bits: int = RANGE_BITS) -> Column:
    """The range of a 64-bit hash: its first bits."""
    return F.shiftrightunsigned(hashed, 64 - bits)


def _low(c: Column) -> Column:
    return c.bitwiseAND((1 << LOW_BITS) - 1).cast("int")


def mark_ranges(found: DataFrame) -> DataFrame:
    """The ranges in column ``_range`` as bits."""
    ensure_checkpoint_dir(found.sparkSession)
    at = F.col("_range")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _low(at))
    words = found.groupBy(F.shiftright(at, LOW_BITS).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    held = F.map_from_entries(F.collect_list(F.struct(_low(F.col("_word")), "_bits"))).alias("_held")
    rows = words.groupBy(F.shiftright("_word", LOW_BITS).alias("_marks")).agg(held)
    every = F.sequence(F.lit(0), F.lit((1 << LOW_BITS) - 1))
    filled = F.transform(every, lambda i: F.coalesce(F.try_element_at("_held", i), F.lit(0).cast("long")))
    return rows.select("_marks", filled.alias("_words")).checkpoint()


def pick(rows: DataFrame, marks: DataFrame, marked: bool = True) -> DataFrame:
    """Rows whose ``_range`` is marked, or those whose range is not."""
    at = F.col("_range")
    word = F.get("_words", _low(F.shiftright(at, LOW_BITS)))
    is_marked = F.call_function("shiftrightunsigned", word, _low(at)).bitwiseAND(1) == 1
    here = F.shiftright(at, 2 * LOW_BITS) == F.col("_marks")
    return rows.join(F.broadcast(marks), here & is_marked, "left_semi" if marked else "left_anti")
