"""Streaming jobs over the registration change feed.

Both read the feed table as a stream of files and checkpoint their progress
and state in the shared folder: a restart resumes from the last committed
batch, emitting nothing twice and losing nothing. A replay is an exact copy of
a change that can arrive any time later, so the seen ids are kept as state
keyed by ``change_id`` (spread over the state-store partitions, RocksDB-backed
when configured) and never expire.

* :func:`run_dedup` keeps one row per ``change_id``.
* :func:`run_hourly_counts` counts changes per UTC hour of effect and kind.
  Every micro-batch is counted by a plain aggregation and added to the windows
  still open. A window is emitted, and leaves the open ones, once the arrival
  clock (the latest ``received_at`` seen) passes its end plus the 24-hour
  allowance. A change for a window that has been emitted is emitted at once as
  a further count, so no change is lost however late or disordered it arrives.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmart.operators.changes import MICROS_PER_HOUR, distinct_changes, hour_index
from voltmart.schemas import REGISTRATION_CHANGE
from voltmart.session import output_dir
from voltmart.sources.store import current_version, delete_folder, finished_tables, replace_table, write_version
from voltmart.sources.tables import stream_table

# Lateness allowance after a window's end.
ALLOWANCE_HOURS = 24

COUNTS_SCHEMA = "hour long, change_kind string, on_time_changes long, late_changes long"


def _sink(root: str, name: str) -> tuple[str, str]:
    return posixpath.join(root, name), posixpath.join(root, "_checkpoints", name)


def run_dedup(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Deduplicate a streaming feed into ``root``; returns the deduplicated table."""
    path, ckpt = _sink(root, "changes")
    q = (
        distinct_changes(feed)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", ckpt)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(path)


def _close_us() -> Column:
    """When a window's allowance has passed, in microseconds since the epoch."""
    return (F.col("hour") + 1 + ALLOWANCE_HOURS) * F.lit(MICROS_PER_HOUR)


def _added_up(counts: DataFrame, *more: Column) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("on_time_changes", "late_changes")]
    return counts.groupBy("hour", "change_kind").agg(*sums, *more)


def batch_counts(changes: DataFrame) -> DataFrame:
    """Counts per (hour, kind) of some changes, and the latest arrival among them."""
    arrived = F.unix_micros("received_at")
    rows = changes.select(hour_index(F.col("effective_at")).alias("hour"), "change_kind", arrived.alias("arrived_us"))
    on_time = F.col("arrived_us") <= _close_us()
    return rows.groupBy("hour", "change_kind").agg(
        F.count_if(on_time).alias("on_time_changes"),
        F.count_if(~on_time).alias("late_changes"),
        F.max("arrived_us").alias("latest_us"),
    )


def _clock(windows: DataFrame) -> Column:
    """The arrival clock: the latest arrival that the windows know of."""
    return F.lit(windows.agg(F.max("latest_us")).first()[0]).cast("long")


def _has_closed(clock: Column) -> Column:
    return F.coalesce(_close_us() <= clock, F.lit(True))


def start_hourly_counts(feed: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the hourly counts of a streaming feed.

    ``root/windows/<batch>`` holds the windows that were open during a
    micro-batch, ``root/emitted/<batch>`` the counts that it emitted. A batch
    that is repeated after a failure starts from the same open windows and
    replaces what it wrote, so each change counts once.
    """
    written: dict[int, str] = {}

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        windows, clock = batch_counts(batch), F.lit(None).cast("long")
        if batch_id > 0:
            before = spark.read.parquet(current_version(spark, posixpath.join(root, "windows", str(batch_id - 1))))
            clock = _clock(before)
            windows = windows.unionByName(before.where(~_has_closed(clock)))
        # Every window carries the clock on, so it never runs back when batches arrive out of order.
        windows = _added_up(windows, F.greatest(F.max("latest_us"), clock).alias("latest_us"))
        written[batch_id] = write_version(spark, posixpath.join(root, "windows", str(batch_id)), windows.repartition(1).write.parquet)
        windows = spark.read.parquet(written[batch_id])
        closed = windows.where(_has_closed(_clock(windows))).drop("latest_us")
        if not closed.isEmpty():
            replace_table(closed, posixpath.join(root, "emitted", str(batch_id)))
        # The batch before may be needed if this one is repeated; the one before that is not.
        if batch_id - 2 in written:
            delete_folder(spark, written.pop(batch_id - 2))

    writer = (
        distinct_changes(feed.select("change_id", "change_kind", "effective_at", "received_at"))
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", posixpath.join(root, "_checkpoints", "hourly_windows"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def emitted_counts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Counts emitted so far (by batches before ``before``); a window with late changes has several rows."""
    tables = finished_tables(spark, posixpath.join(root, "emitted"))
    paths = [path for batch, path in tables.items() if before is None or int(batch) < before]
    return spark.read.schema(COUNTS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], COUNTS_SCHEMA)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per window over all changes streamed so far: emitted ones and those of open windows."""
    batches = finished_tables(spark, posixpath.join(root, "windows"))
    last = max(map(int, batches), default=0)
    counts = emitted_counts(spark, root, before=last)
    if batches:
        counts = counts.unionByName(spark.read.parquet(batches[str(last)]).drop("latest_us"))
    start, end = (F.timestamp_micros((F.col("hour") + n) * F.lit(MICROS_PER_HOUR)) for n in (0, 1))
    return _added_up(counts).select(
        start.alias("window_start"), end.alias("window_end"), "change_kind", "on_time_changes", "late_changes"
    )


def run_hourly_counts(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Count everything available in the feed and return the result per window."""
    start_hourly_counts(feed, root).awaitTermination()
    return hourly_counts(spark, root)


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of an input folder."""
    return stream_table(spark, data_dir, "registration_changes", REGISTRATION_CHANGE)


def dedup_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_dedup(spark, feed_stream(spark, data_dir), output_dir(spark, "streams/change_feed", data_dir))


def hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hourly_counts(spark, feed_stream(spark, data_dir), output_dir(spark, "streams/hourly_counts", data_dir))
