"""Watching the change feed for what does, or does not, follow a change.

Each micro-batch joins the changes that are still open. The arrival clock, the
latest ``received_at`` seen, tells when nothing more can follow a change: then
its finding is emitted and it leaves the open ones. Batches may come in any
order. A change that arrives more than a day behind the clock may concern
changes that have left, so its vehicle is worked out again from all its stored
changes, and what that gives replaces earlier findings.

``root`` holds, for each micro-batch, its new changes, the changes open after it
and what it emitted. A batch that is repeated after a failure replaces them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmart.operators.changes import MICROS_PER_DAY, distinct_changes
from voltmart.operators.following import with_next_arrival, with_return
from voltmart.session import output_dir
from voltmart.sources.store import current_version, finished_tables, open_table, replace_table
from voltmart.streaming.change_feed import feed_stream

CHANGE = ["change_id", "dol_vehicle_id", "change_kind", "effective_at", "received_at", "county", "state"]
#: Disorder of arrival, in days, that the open changes allow for.
DISORDER = 1
RETURN_DAYS = 30
LATEST_ARRIVAL_DAYS = 30
SILENT_DAYS = 180


def _micros(name: str, days: int = 0) -> Column:
    return F.unix_micros(name) + days * MICROS_PER_DAY


class Returns:
    """Retirements, each with the vehicle's return within RETURN_DAYS if there is one."""

    name = "returning_vehicles"

    def takes(self) -> Column:
        """Which changes are watched at all."""
        return _micros("received_at") <= _micros("effective_at", LATEST_ARRIVAL_DAYS)

    def follow(self, rows: DataFrame) -> DataFrame:
        """The open changes with what follows each."""
        return with_return(rows, RETURN_DAYS)

    def _settled(self, clock: Column) -> Column:
        """Neither a return nor an earlier return can still arrive."""
        last = F.least(_micros("effective_at", RETURN_DAYS), F.coalesce(_micros("returned_at"), F.lit((1 << 63) - 1)))
        return clock > last + (LATEST_ARRIVAL_DAYS + DISORDER) * MICROS_PER_DAY

    def found(self, before: Column, clock: Column) -> Column:
        """Whether there is something to emit, with the clock before and after the batch."""
        return self.pending() & self._settled(clock)

    def holds(self, clock: Column) -> Column:
        """False for what only takes back an earlier finding."""
        return F.lit(True)

    def open(self, clock: Column) -> Column:
        """Whether the change must stay open."""
        record = clock <= _micros("effective_at", LATEST_ARRIVAL_DAYS + DISORDER)
        return F.when(self.pending(), ~self._settled(clock)).otherwise(record)

    def pending(self) -> Column:
        """Open changes that are findings if the feed ends here."""
        return F.col("change_kind") == "retire"

    def result(self) -> list[Column]:
        return [
            F.col("change_id").alias("retire_change_id"), F.col("dol_vehicle_id"), F.col("effective_at").alias("retired_at"),
            F.col("return_change_id"), F.col("returned_at"), F.col("return_county").alias("county"), F.col("return_state").alias("state"),
        ]


class Silences:
    """Changes after which nothing arrived about the vehicle for SILENT_DAYS; retirements don't count."""

    name = "silent_vehicle_alerts"

    def takes(self) -> Column:
        return F.lit(True)

    def follow(self, rows: DataFrame) -> DataFrame:
        return with_next_arrival(rows)

    def holds(self, clock: Column) -> Column:
        until = F.coalesce(_micros("next_received_at"), clock)
        return (F.col("change_kind") != "retire") & F.coalesce(until > _micros("received_at", SILENT_DAYS), F.lit(False))

    def found(self, before: Column, clock: Column) -> Column:
        # Once when the time has passed, and once more when the vehicle is heard of again.
        return self.holds(clock) & (F.col("next_received_at").isNotNull() | ~self.holds(before))

    def open(self, clock: Column) -> Column:
        waiting = (F.col("change_kind") != "retire") & F.col("next_received_at").isNull()
        return waiting | (clock <= _micros("received_at", DISORDER))

    def pending(self) -> Column:
        return F.lit(False)

    def result(self) -> list[Column]:
        return [
            F.col("change_id").alias("last_change_id"), F.col("dol_vehicle_id"),
            F.col("received_at").alias("silent_since"), F.col("next_received_at").alias("resumed_at"),
        ]


Watch = Returns | Silences


def start_watch(feed: DataFrame, root: str, watch: Watch, available_now: bool = True) -> StreamingQuery:
    """Start watching a streaming feed; findings are read with :func:`findings`."""

    # A batch's own session cannot fit partitions to their data; what is stored is read by the feed's.
    spark = feed.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        part = lambda name, n=batch_id: posixpath.join(root, name, str(n))
        replace_table(batch.where(watch.takes()).select(*CHANGE), part("changes"))
        new = open_table(spark, part("changes"))
        rows, before = new.withColumn("again", F.lit(False)), None
        if batch_id > 0 and current_version(spark, part("open", batch_id - 1)):
            held = open_table(spark, part("open", batch_id - 1))
            before = held.agg(F.max(F.unix_micros("received_at"))).first()[0]
            held = held.where("change_id IS NOT NULL").withColumn("again", F.lit(False))
            late = new.where(F.lit(before) > _micros("received_at", DISORDER)).select("dol_vehicle_id").distinct()
            if not late.isEmpty():
                stored = [path for n, path in finished_tables(spark, posixpath.join(root, "changes")).items() if int(n) <= batch_id]
                again = spark.read.parquet(*stored).join(late, "dol_vehicle_id", "left_semi").withColumn("again", F.lit(True))
                rows, held = (df.join(late, "dol_vehicle_id", "left_anti") for df in (rows, held))
                rows = rows.unionByName(again)
            rows = rows.unionByName(held)
        arrived = new.agg(F.max(F.unix_micros("received_at"))).first()[0]
        latest = max((t for t in (before, arrived) if t is not None), default=None)
        clock = F.lit(latest).cast("long")
        followed = replace_table(watch.follow(rows), part("followed"))
        unknown = F.lit(None).cast("long")
        found = F.when(F.col("again"), watch.found(unknown, clock) | ~watch.holds(clock)).otherwise(watch.found(F.lit(before).cast("long"), clock))
        emitted = followed.where(found)
        replace_table(emitted.select(F.lit(batch_id).alias("batch"), watch.holds(clock).alias("holds"), "change_id", F.struct(*watch.result()).alias("finding")), part("emitted"))
        # One more row, without a change, keeps the clock.
        mark = spark.range(1).select(*[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in CHANGE if c != "received_at"], F.timestamp_micros(clock).alias("received_at"))
        replace_table(followed.where(watch.open(clock)).select(*CHANGE).unionByName(mark), part("open"))

    writer = distinct_changes(feed.select(*CHANGE)).writeStream.foreachBatch(step).option("checkpointLocation", posixpath.join(root, "_checkpoints"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def findings(spark: SparkSession, root: str, watch: Watch) -> DataFrame | None:
    """What has been found so far, each change once; None before the first batch."""
    emitted = finished_tables(spark, posixpath.join(root, "emitted"))
    still_open = finished_tables(spark, posixpath.join(root, "open"))
    if not still_open:
        return None
    last = str(max(map(int, still_open)))
    rows = spark.read.parquet(*[path for n, path in emitted.items() if int(n) <= int(last)])
    # A change has at most one finding for each batch.
    newest = Window.partitionBy("change_id").orderBy(F.desc("batch"))
    rows = rows.withColumn("_turn", F.row_number().over(newest)).where("_turn = 1 AND holds").select("finding.*")
    unsettled = open_table(spark, posixpath.join(root, "followed", last)).join(
        open_table(spark, posixpath.join(root, "open", last)).select("change_id"), "change_id", "left_semi"
    )
    return rows.unionByName(unsettled.where(watch.pending()).select(*watch.result()))


def watch_feed(spark: SparkSession, data_dir: str, watch: Watch) -> DataFrame:
    """Watch everything available in an input folder's feed and return the findings."""
    root = output_dir(spark, f"streams/{watch.name}", data_dir)
    start_watch(feed_stream(spark, data_dir), root, watch).awaitTermination()
    return findings(spark, root, watch)
