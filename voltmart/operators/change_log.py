"""What each change of the feed did to the register at the moment it arrived.

Changes are numbered twice over the whole feed: in order of arrival and in order
of effect, by vehicle first in both. A vehicle's numbers then fill the same range
in either order, and the change that was valid when another arrived is simply the
one with the largest number of effect so far. Running maxima are taken over
blocks of numbers, so a vehicle with very many changes is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.operators.overtaking import count_overtakers
from voltmart.operators.sequences import global_sequence
from voltmart.schemas import CHANGE_RECORD_COLUMNS

#: Numbers in one block of the running maxima.
BLOCK = 1 << 14


def largest_so_far(rows: DataFrame, order: str, value: str, name: str, block: int = BLOCK) -> DataFrame:
    """Add ``name``: the largest ``value`` of all rows with a smaller ``order`` (whole numbers, each once)."""
    rows = rows.withColumn("_block", F.floor(F.col(order) / block))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block.
    tops = rows.groupBy("_block").agg(F.max(value).alias("_top"))
    tops = tops.select("_block", F.max("_top").over(before(Window.orderBy("_block"))).alias("_before"))
    inside = F.max(value).over(before(Window.partitionBy("_block").orderBy(order)))
    return rows.withColumn("_inside", inside).join(tops, "_block").withColumn(name, F.greatest("_inside", "_before")).drop("_block", "_inside", "_before")


def _altered(held: str, new: str) -> list[Column]:
    """For each record column whether it differs."""
    return [~F.col(f"{held}.{c}").eqNullSafe(F.col(f"{new}.{c}")) for c in CHANGE_RECORD_COLUMNS]


def change_log(base: DataFrame, changes: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each of the distinct ``changes``, with what it did to the register that began as ``base``."""
    record = F.struct("change_kind", *CHANGE_RECORD_COLUMNS).alias("record")
    rows = changes.select("change_id", "dol_vehicle_id", "effective_at", "received_at", record)
    rows = global_sequence(rows, ["dol_vehicle_id", "effective_at", "change_id"], "_effect")
    rows = global_sequence(rows, ["dol_vehicle_id", "received_at", "change_id"], "_arrival").drop("effective_at", "received_at")
    numbers = largest_so_far(rows.select("change_id", "dol_vehicle_id", "_arrival", "_effect"), "_arrival", "_effect", "_previous", block)

    valid = rows.select(
        F.col("_effect").alias("_previous"), F.col("dol_vehicle_id").alias("_vehicle"),
        F.col("change_id").alias("PreviousChangeId"), F.col("record").alias("held"),
    )
    rows = rows.join(numbers.select("change_id", "_previous"), "change_id").join(valid, "_previous", "left")
    # The largest number so far may still belong to the vehicle before.
    own = F.col("_vehicle") == F.col("dol_vehicle_id")
    rows = rows.withColumns({c: F.when(own, F.col(c)) for c in ("PreviousChangeId", "held")})

    points = numbers.select(F.col("_arrival").alias("a"), F.col("_effect").alias("b"), F.lit(1).cast("long").alias("weight"))
    last = numbers.agg(F.coalesce(F.max("_arrival"), F.lit(0))).first()[0]
    passed = count_overtakers(points, last).where("passed > 0").select(F.col("a").alias("_arrival"), F.col("passed").alias("OvertakenBy"))
    rows = rows.join(passed, "_arrival", "left").withColumn("OvertakenBy", F.coalesce("OvertakenBy", F.lit(0)).cast("long"))

    # A vehicle's first change meets its original records, which may be several.
    first = rows.where("PreviousChangeId IS NULL").select("change_id", "dol_vehicle_id", F.col("record").alias("new"))
    original = base.select("dol_vehicle_id", F.struct(*CHANGE_RECORD_COLUMNS).alias("old")).join(first, "dol_vehicle_id")
    original = original.groupBy("change_id").agg(F.array(*[F.bool_or(d) for d in _altered("old", "new")]).alias("_original"))
    rows = rows.join(original, "change_id", "left")

    holds = F.coalesce(F.col("held.change_kind") != "retire", F.lit(False))
    altered = F.when(holds, F.array(*_altered("held", "record"))).otherwise(F.col("_original"))
    names = F.array(*[F.lit(c) for c in CHANGE_RECORD_COLUMNS])
    named = F.array_join(F.filter(names, lambda c, i: F.get(F.col("_altered"), i)), ",")
    retires = F.col("record.change_kind") == "retire"
    outcome = (
        F.when(F.col("OvertakenBy") > 0, "late")
        .when(retires, F.when(F.col("_altered").isNotNull(), "removed").otherwise("nothing"))
        .when(F.col("_altered").isNull(), "added")
        .when(F.exists("_altered", lambda a: a), "changed")
        .otherwise("nothing")
    )
    return rows.withColumn("_altered", altered).withColumn("Outcome", outcome).select(
        "change_id", "dol_vehicle_id", "Outcome", "PreviousChangeId", "OvertakenBy",
        F.when(F.col("Outcome") == "changed", named).otherwise("").alias("ChangedColumns"),
    )
