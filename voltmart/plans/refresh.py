"""Incremental refresh of the star schema from the change feed.

The built warehouse stays as it is. Beside it lies one small set of tables, the
changed part: the vehicles that changes have touched, with the change that counts
for each, their current clean and fact rows, and the dimension members that these
brought. A refresh

1. takes the changes that arrived since the last one and keeps those that take
   effect after what is already applied to their vehicle;
2. prepares and cleans only the records of these vehicles;
3. writes the changed part anew with them and then makes it current, so that a
   refresh that fails changes nothing.

The refreshed tables are the built rows of untouched vehicles together with the
changed part. New rows and members get keys after the largest ones so far.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.operators.changes import distinct_changes, last_change_per_vehicle
from voltmart.operators.cleaning import clean_rows, staged_registrations
from voltmart.operators.dimensions import dim_date, dim_location, dim_utility, dim_vehicle
from voltmart.operators.keys import key_by_sequence, key_distinct_rows
from voltmart.operators.star import fact_registration, join_dimension
from voltmart.plans.warehouse import DIMENSIONS, Warehouse
from voltmart.schemas import CHANGE_RECORD_COLUMNS, CLEAN_COLUMNS, FACT_COLUMNS
from voltmart.sources.store import current_version, open_table, replace_table

DERIVED = {
    "dimVehicle": (dim_vehicle, "VehicleKey", ["Make", "Model"]),
    "dimLocation": (dim_location, "LocationKey", ["City", "County", "State", "PostalCode"]),
    "dimUtility": (dim_utility, "UtilityKey", ["UtilityName"]),
    "dimDate": (dim_date, "DateKey", ["DateKey"]),
}
#: Tables of the changed part.
PART = ["touched", "EVClean", *DERIVED, "factEVRegistration"]


def _max_key(df: DataFrame, key: str) -> int:
    return int(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


def _state(spark: SparkSession, root: str, wh: Warehouse) -> dict:
    """What is applied so far under ``root``; nothing if it belongs to another build."""
    path = posixpath.join(root, "applied")
    state = json.loads(open_table(spark, path).first()["state"]) if current_version(spark, path) else {}
    return state if state.get("built") == wh.root else {"built": wh.root, "folder": None, "received": None}


def _with_part(wh: Warehouse, part: dict[str, DataFrame]) -> Warehouse:
    """The built warehouse with the changed part in place of what it touched."""
    touched, tables, rows = part["touched"], dict(wh.tables), dict(wh.rows)
    ids, n_ids = touched.select("DOLVehicleID"), touched.count()
    for name in ("EVClean", "factEVRegistration"):
        table = wh.tables[name]
        kept = join_dimension(table, ids, ["DOLVehicleID"], n_ids, how="left_anti").select(*table.columns)
        tables[name], rows[name] = kept.unionByName(part[name]), kept.count() + part[name].count()
    for name in DERIVED:
        tables[name], rows[name] = wh.tables[name].unionByName(part[name]), wh.rows[name] + part[name].count()
    return Warehouse(wh.root, tables, rows)


def refreshed_warehouse(spark: SparkSession, wh: Warehouse, root: str) -> Warehouse:
    """The warehouse as the refreshes under ``root`` left it, for reports to read."""
    folder = _state(spark, root, wh)["folder"]
    return _with_part(wh, {n: spark.read.parquet(posixpath.join(folder, n)) for n in PART}) if folder else wh


def _new_changes(feed: DataFrame, received: int | None, touched: DataFrame | None) -> DataFrame:
    """The change that counts for each vehicle, where it is later than the one applied."""
    if received is not None:
        feed = feed.where(F.col("received_at") >= F.timestamp_micros(F.lit(received)))
    last = last_change_per_vehicle(distinct_changes(feed)).select("dol_vehicle_id", "last.*")
    if touched is None:
        return last
    applied = touched.select(F.col("DOLVehicleID").alias("dol_vehicle_id"), F.struct("effective_at", "change_id").alias("_applied"))
    later = F.col("_applied").isNull() | (F.struct("effective_at", "change_id") > F.col("_applied"))
    return last.join(applied, "dol_vehicle_id", "left").where(later).drop("_applied")


def refresh_warehouse(spark: SparkSession, wh: Warehouse, feed: DataFrame, root: str) -> tuple[Warehouse, DataFrame]:
    """Apply what is new in the change feed; returns the refreshed warehouse and how it differs from the built one.

    Changes must reach the feed in the order of ``received_at``; those that share
    the last time seen may still follow. Without new changes nothing is written.
    """
    state = _state(spark, root, wh)
    held = {n: spark.read.parquet(posixpath.join(state["folder"], n)) for n in PART} if state["folder"] else {}
    folder = posixpath.join(root, f"part-{uuid.uuid4().hex}")

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(posixpath.join(folder, name))
        return spark.read.parquet(posixpath.join(folder, name))

    new = replace_table(_new_changes(feed, state["received"], held.get("touched")), posixpath.join(root, "new_changes"))
    n_new = new.count()
    if n_new or not held:
        ids = new.select(F.col("dol_vehicle_id").alias("DOLVehicleID"))

        def renewed(name: str, rows: DataFrame) -> DataFrame:
            """Rows of the vehicles changed now beside those held of the others."""
            if held:
                rows = join_dimension(held[name], ids, ["DOLVehicleID"], n_new, how="left_anti").select(*rows.columns).unionByName(rows)
            return store(name, rows)

        def largest(name: str, key: str) -> int:
            return max(_max_key(t, key) for t in (wh.tables[name], held.get(name)) if t is not None)

        part = {"touched": renewed("touched", new.select(F.col("dol_vehicle_id").alias("DOLVehicleID"), "effective_at", "change_id"))}
        images = new.where("change_kind != 'retire'").select("dol_vehicle_id", *CHANGE_RECORD_COLUMNS)
        fresh = key_by_sequence(clean_rows(staged_registrations(images)), "_seq", "DOLVehicleID")
        fresh = fresh.withColumn("CleanID", (F.col("_seq") + F.lit(largest("EVClean", "CleanID"))).cast("long"))
        fresh = replace_table(fresh.select(*CLEAN_COLUMNS), posixpath.join(root, "new_clean"))
        part["EVClean"] = renewed("EVClean", fresh)

        dims, rows = dict(wh.dims), dict(wh.rows)
        for name, (build, key, natural) in DERIVED.items():
            known = wh.tables[name].unionByName(held[name]) if held else wh.tables[name]
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in natural])
            members = build(fresh).join(known.select(*[F.col(c).alias(f"_{c}") for c in natural]), same, "left_anti")
            if key not in natural:
                members = key_distinct_rows(members.drop(key), key, natural)
                members = members.withColumn(key, (F.col(key) + F.lit(largest(name, key))).cast("int"))
            members = members.select(*known.columns)
            part[name] = store(name, held[name].unionByName(members) if held else members)
            dims[name], rows[name] = wh.tables[name].unionByName(part[name]), wh.rows[name] + part[name].count()

        facts = fact_registration(fresh, dims, rows)
        facts = facts.withColumn("EVFactKey", (F.col("EVFactKey") + F.lit(largest("factEVRegistration", "EVFactKey"))).cast("long"))
        part["factEVRegistration"] = renewed("factEVRegistration", facts.select(*FACT_COLUMNS))
        received = feed.agg(F.max(F.unix_micros("received_at"))).first()[0]
        state |= {"folder": folder, "received": received}
        replace_table(spark.createDataFrame([(json.dumps(state),)], "state string"), posixpath.join(root, "applied"))
        held = part

    refreshed, summary = _with_part(wh, held), []
    for name in ["EVClean", *DIMENSIONS, "factEVRegistration"]:
        before, after = wh.rows[name], refreshed.rows[name]
        added = held[name].count() if name in held else 0
        summary.append((name, before, added, before + added - after, after))
    return refreshed, spark.createDataFrame(
        summary, "TableName string, RowsBefore bigint, RowsInserted bigint, RowsDeleted bigint, RowsAfter bigint"
    )
