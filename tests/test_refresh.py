"""An incremental refresh gives the same star rows as a full build from the merged records."""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from voltmart.operators.changes import apply_changes, distinct_changes
from voltmart.plans.refresh import refresh_warehouse, refreshed_warehouse
from voltmart.plans.warehouse import build_warehouse
from voltmart.schemas import RAW_COLUMNS
from voltmart.sources.tables import SOURCE_FILE, SOURCE_ROW, read_changes, read_registrations


def star_rows(wh):
    rows = [tuple(r) for r in wh.star().drop("EVFactKey").collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_refresh_equals_rebuild_from_current_records(spark):
    d = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_registrations(spark, d, with_position=True)
    built = build_warehouse(spark, raw, posixpath.join(root, "built"))
    refreshed, summary = refresh_warehouse(spark, built, read_changes(spark, d), posixpath.join(root, "refreshed"))

    current = apply_changes(read_registrations(spark, d), distinct_changes(read_changes(spark, d)))
    padded = current.select(
        *[F.col(c) if c in current.columns else F.lit(None).cast(raw.schema[c].dataType).alias(c) for c in RAW_COLUMNS],
        F.lit("current").alias(SOURCE_FILE),
        F.monotonically_increasing_id().alias(SOURCE_ROW),
    )
    # The merge keeps distinct rows of untouched vehicles; the warehouse keeps repeats, so rebuild
    # from the raw rows of untouched vehicles plus the merged rows of touched ones.
    touched = current.filter(F.col("last_change_id").isNotNull()).select("dol_vehicle_id")
    untouched_raw = raw.join(
        distinct_changes(read_changes(spark, d)).select("dol_vehicle_id").distinct(), "dol_vehicle_id", "left_anti"
    ).select(*RAW_COLUMNS, SOURCE_FILE, SOURCE_ROW)
    touched_rows = padded.join(touched, "dol_vehicle_id", "left_semi").select(*RAW_COLUMNS, SOURCE_FILE, SOURCE_ROW)
    rebuilt = build_warehouse(spark, untouched_raw.unionByName(touched_rows), posixpath.join(root, "rebuilt"))

    assert star_rows(refreshed) == star_rows(rebuilt)
    assert refreshed.rows["factEVRegistration"] == rebuilt.rows["factEVRegistration"]
    facts = refreshed.fact.select("EVFactKey").collect()
    assert len({r[0] for r in facts}) == len(facts)
    got = {r.TableName: r for r in summary.collect()}
    assert got["factEVRegistration"].RowsAfter == refreshed.rows["factEVRegistration"]


def test_later_refreshes_build_on_earlier_ones(spark, tmp_path):
    d = data_dir("sf0.001")
    built = build_warehouse(spark, read_registrations(spark, d, with_position=True), str(tmp_path / "built"))
    feed = read_changes(spark, d)
    days = [r[0] for r in feed.groupBy(F.to_date("received_at")).count().orderBy("to_date(received_at)").collect()]
    once, _ = refresh_warehouse(spark, built, feed, str(tmp_path / "once"))
    root = str(tmp_path / "in_turn")
    for last in (days[len(days) // 3], days[len(days) // 2], days[-1]):
        _, summary = refresh_warehouse(spark, built, feed.where(F.to_date("received_at") <= F.lit(last)), root)
    in_turn = refreshed_warehouse(spark, built, root)
    assert star_rows(in_turn) == star_rows(once)
    for table, key in (("EVClean", "CleanID"), ("factEVRegistration", "EVFactKey"), ("dimVehicle", "VehicleKey")):
        assert in_turn.tables[table].select(key).distinct().count() == in_turn.rows[table] == once.rows[table]

    # Nothing new: nothing is written, and the outcome is the same.
    parts = sorted(p.name for p in (tmp_path / "in_turn").glob("part-*"))
    _, again = refresh_warehouse(spark, built, feed, root)
    assert again.collect() == summary.collect() and parts == sorted(p.name for p in (tmp_path / "in_turn").glob("part-*"))
    assert len(parts) == 3
