"""The six reports kept current day by day from the change feed.

Every run takes the days that have arrived since the last one. It reads their
changes, the earlier deciding changes of the same vehicles and the current
counts, but of the original records only those of vehicles changed for the first
time. What a run writes becomes valid at once, when the small progress table
that names it is written; a run that fails before leaves everything as it was.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.operators.changes import distinct_changes, utc_date
from voltmart.operators.report_updates import COUNTED, applied_changes, changed_figures, signed_counts, signed_records
from voltmart.schemas import CHANGE_RECORD_COLUMNS
from voltmart.sources.store import current_version, open_table, replace_table

UPDATES = "Day date, Report string, Group1 string, Group2 string, Group3 string, Registrations bigint, AvgElectricRange bigint, MaxElectricRange int, BEVCount bigint, PHEVCount bigint"


def _progress(spark: SparkSession, root: str) -> dict:
    path = posixpath.join(root, "progress")
    return json.loads(open_table(spark, path).first()["state"]) if current_version(spark, path) else {}


def update_reports(spark: SparkSession, registrations: DataFrame, feed: DataFrame, root: str, inputs: list) -> DataFrame:
    """Process the feed's days that are new since the last run under ``root``; returns all updates so far.

    A day should be complete when it is processed. If a processed day has more
    changes since, or ``inputs`` (what identifies the registrations) differs, the
    reports start over from the first day.
    """
    day = utc_date(F.col("received_at"))
    state = _progress(spark, root)
    if state:
        known = feed.where(day <= F.lit(state["last_day"]).cast("date")).select("change_id").distinct().count()
        if known != state["changes"] or state["inputs"] != inputs:
            state = {}
    new = feed.where(day > F.lit(state["last_day"]).cast("date")) if state else feed
    new = distinct_changes(new)
    first_day, last_day, count = new.agg(F.min(day).cast("string"), F.max(day).cast("string"), F.count(F.lit(1))).first()
    runs = state.get("runs", [])
    if count:
        folder = posixpath.join(root, "runs", uuid.uuid4().hex)
        part = lambda name: posixpath.join(folder, name)
        earlier = spark.read.parquet(*[posixpath.join(r, "applied") for r in runs]) if runs else None
        applied_changes(new, earlier).write.parquet(part("daily"))
        daily = spark.read.parquet(part("daily"))
        base = registrations.select("dol_vehicle_id", *CHANGE_RECORD_COLUMNS)
        if not runs:
            base = base.distinct()
            original = base.select(F.lit(first_day).cast("date").alias("Day"), F.lit(1).alias("Sign"), "*")
            records = signed_records(base, daily).unionByName(original)
        else:
            fresh = daily.where("before IS NULL").select("dol_vehicle_id")
            records = signed_records(base.join(fresh, "dol_vehicle_id", "left_semi").distinct(), daily)
        signed_counts(records).write.parquet(part("signed"))
        counts = spark.read.parquet(part("signed"))
        if runs:
            held = spark.read.parquet(posixpath.join(runs[-1], "counts"))
            counts = counts.unionByName(held.withColumn("Day", F.lit(None).cast("date")))
        changed_figures(counts).write.parquet(part("updates"))
        counts.groupBy(*COUNTED).agg(F.sum("Rows").alias("Rows")).where("Rows != 0").write.parquet(part("counts"))
        # The deciding change at the end of the run; earlier ones of the vehicle no longer count.
        daily.groupBy("dol_vehicle_id").agg(F.max("now").alias("now")).write.parquet(part("applied"))
        runs = [*runs, folder]
        state = {"last_day": last_day, "changes": state.get("changes", 0) + count, "inputs": inputs, "runs": runs}
        replace_table(spark.createDataFrame([(json.dumps(state),)], "state string"), posixpath.join(root, "progress"))
    paths = [posixpath.join(r, "updates") for r in runs]
    return spark.read.schema(UPDATES).parquet(*paths) if paths else spark.createDataFrame([], UPDATES)
