"""What follows a change of a vehicle: its return after a retirement, or the next sign of it.

Both number the changes in one global order (see :mod:`voltmart.operators.sequences`)
instead of opening a window per vehicle, so a busy vehicle is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.operators.change_log import largest_so_far
from voltmart.operators.sequences import global_sequence, with_neighbour

RETURN_COLUMNS = ["return_change_id", "returned_at", "return_county", "return_state"]


def with_return(changes: DataFrame, days: int) -> DataFrame:
    """Add to each change the vehicle's first 'new' or 'update' after it by effect, if within ``days`` of 24 hours."""
    rows = global_sequence(changes, ["dol_vehicle_id", "effective_at", "change_id"], "_seq")
    record = F.col("change_kind") != "retire"
    # Counted backwards, the next record is the largest number so far.
    back = rows.select((-F.col("_seq")).alias("_back"), F.when(record, -F.col("_seq")).alias("_record"))
    following = largest_so_far(back, "_back", "_record", "_next").select((-F.col("_back")).alias("_seq"), (-F.col("_next")).alias("_next"))
    records = rows.where(record).select(
        F.col("_seq").alias("_next"), F.col("dol_vehicle_id").alias("_vehicle"), F.col("change_id").alias("return_change_id"),
        F.col("effective_at").alias("returned_at"), F.col("county").alias("return_county"), F.col("state").alias("return_state"),
    )
    joined = rows.join(following, "_seq").join(records, "_next", "left")
    waited = F.unix_micros("returned_at") - F.unix_micros("effective_at")
    returns = (F.col("_vehicle") == F.col("dol_vehicle_id")) & (waited <= days * 86_400_000_000)
    return joined.select(*changes.columns, *[F.when(returns, F.col(c)).alias(c) for c in RETURN_COLUMNS])


def with_next_arrival(changes: DataFrame) -> DataFrame:
    """Add ``next_received_at``: when the vehicle's next change arrived."""
    rows = global_sequence(changes, ["dol_vehicle_id", "received_at", "change_id"], "_seq")
    rows = with_neighbour(rows, "_seq", "dol_vehicle_id", ["received_at"], 1, "next_")
    return rows.select(*changes.columns, "next_received_at")
