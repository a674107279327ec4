"""Previous and next rows in a global order, without windows over hot keys.

``lag``/``lead`` over ``Window.partitionBy(key)`` send every row of a key to
one task, so a key holding a third of the data becomes one task holding a
third of the data. Here the rows are range-partitioned on the full order
(key first, then the ordering columns), so a hot key is split by its
ordering columns across many partitions; each row gets its position in the
global order; a row's neighbour is then found by an equi-join on position
plus or minus one, which spreads evenly because every position is unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.session import ensure_checkpoint_dir


def global_sequence(df: DataFrame, order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's position 1..n in ``order`` (which must be a total order).

    One range shuffle; positions within a partition come from its sorted
    order, partition offsets from prefix sums over one small row per
    partition (broadcast; there are as many as shuffle partitions). The
    numbered rows are checkpointed so every later use sees the same numbers.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    local = ranged.withColumns(
        {"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    ).withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    local = local.checkpoint()
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_part", "_mono", "_pos", "_offset")
    )


def with_neighbour(
    df: DataFrame, seq: str, key: str, cols: Sequence[str], step: int, prefix: str
) -> DataFrame:
    """Add ``prefix + col`` from the row ``step`` positions away when it has the same ``key``, else null."""
    other = df.select(
        (F.col(seq) - F.lit(step)).alias(seq),
        F.col(key).alias(f"{prefix}{key}"),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    joined = df.join(other, seq, "left")
    same: Column = F.col(f"{prefix}{key}") == F.col(key)
    return joined.select(
        *df.columns, *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in cols]
    )
