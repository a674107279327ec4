"""Rows that two tables hold in different numbers.

Both tables are cut into the same hash ranges, and each range is summed up in one
number. Ranges with equal sums hold equal rows, which are passed over where they
are read. Whole rows are shuffled only for what is left, so their volume follows
the number of differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.operators.hash_ranges import RANGE_BITS, mark_ranges, pick, range_of, row_parts

#: Hash bits that name a range; with several numbers, ranges are cut finer level by level.
LEVELS = (RANGE_BITS,)


def differing_rows(before: DataFrame, after: DataFrame, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Distinct rows with RowsBefore and RowsAfter where these differ.

    Both tables have the same columns. Null equals null, and text compares
    exactly. Ranges are compared by 64-bit sums of row hashes.
    """
    columns = before.columns
    parts = row_parts(columns)
    marks = {"_place": F.xxhash64(*parts), "_mark": F.xxhash64(F.lit("mark"), *parts)}
    rows = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1))).withColumns(marks)
    for bits in levels:
        rows = rows.withColumn("_range", range_of("_place", bits))
        # Wide enough that no sum overflows; each range is one row.
        total = F.sum((F.col("_mark") * F.col("_side")).cast("decimal(38,0)"))
        rows = pick(rows, mark_ranges(rows.groupBy("_range").agg(total.alias("marks")).where("marks != 0")))
    counts = {"RowsBefore": F.count_if(F.col("_side") == -1), "RowsAfter": F.count_if(F.col("_side") == 1)}
    found = rows.groupBy(*columns).agg(*[n.alias(name) for name, n in counts.items()])
    return found.where("RowsBefore != RowsAfter")
