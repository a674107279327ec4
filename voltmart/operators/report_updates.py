"""Report figures kept current from changes, without reading the rows that did not change.

A change of the register is a signed row: minus the record that goes, plus the
one that comes. Signed rows add up to counts per report group, vehicle type and
range. Keeping one count per range lets the largest range fall again when the
last vehicle that had it leaves.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.keys import cafv_key, decade_label, era_label, ev_type_key
from voltmart.operators.changes import utc_date
from voltmart.operators.cleaning import clean_rows, staged_registrations
from voltmart.operators.dimensions import utility_name
from voltmart.schemas import CAFV_STATUSES, CHANGE_RECORD_COLUMNS, EV_TYPES

GROUP = ["Report", "Group1", "Group2", "Group3"]
FIGURES = ["Registrations", "AvgElectricRange", "MaxElectricRange", "BEVCount", "PHEVCount"]
#: Rows of one report group that share vehicle type and range.
COUNTED = [*GROUP, "EVTypeKey", "ElectricRange"]


def applied_changes(changes: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Each vehicle's deciding change at the end of every day on which changes arrived for it.

    The deciding change is the latest by effective time, then change_id, of all
    that have arrived. Columns: dol_vehicle_id, Day, now and before (structs;
    before is null while the register still has the vehicle's original rows).
    ``applied`` holds deciding changes of earlier days (dol_vehicle_id, now); its
    vehicles without new changes give no rows.
    """
    image = F.struct("effective_at", "change_id", "change_kind", *CHANGE_RECORD_COLUMNS)
    daily = changes.groupBy("dol_vehicle_id", utc_date(F.col("received_at")).alias("Day")).agg(F.max(image).alias("now"))
    if applied is not None:
        earlier = applied.join(daily.select("dol_vehicle_id"), "dol_vehicle_id", "left_semi").groupBy("dol_vehicle_id").agg(F.max("now").alias("now"))
        daily = daily.unionByName(earlier.withColumn("Day", F.lit(None).cast("date")))
    # A vehicle has one row a day here, however many changes it had.
    days = Window.partitionBy("dol_vehicle_id").orderBy(F.asc_nulls_first("Day"))
    so_far = daily.select(
        "dol_vehicle_id", "Day", F.max("now").over(days).alias("now"),
        F.max("now").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    return so_far.where("Day IS NOT NULL")


def signed_records(base: DataFrame, applied: DataFrame) -> DataFrame:
    """Records that enter (Sign 1) and leave (Sign -1) the register, by Day.

    A vehicle's first change takes away all its distinct ``base`` records.
    """
    records = lambda side: [F.col(f"{side}.{c}").alias(c) for c in CHANGE_RECORD_COLUMNS]
    moved = applied.where(F.col("before").isNull() | (F.col("now.change_id") != F.col("before.change_id")))
    come = moved.where("now.change_kind != 'retire'").select("Day", F.lit(1).alias("Sign"), "dol_vehicle_id", *records("now"))
    go = moved.where("before.change_kind != 'retire'").select("Day", F.lit(-1).alias("Sign"), "dol_vehicle_id", *records("before"))
    first = applied.where("before IS NULL").select("dol_vehicle_id", "Day")
    replaced = base.join(first, "dol_vehicle_id").select("Day", F.lit(-1).alias("Sign"), "dol_vehicle_id", *CHANGE_RECORD_COLUMNS)
    return come.unionByName(go).unionByName(replaced)


def _report_groups() -> Column:
    """The report groups that a registration counts in, as an array of structs."""
    type_code, status = F.col("EVTypeCode"), F.col("status")
    groups = {
        "registrations_by_make": [F.col("Make")],
        "bev_phev_by_year": [F.col("ModelYear"), era_label("ModelYear"), type_code],
        "top_counties": [F.col("County"), F.col("State")],
        "cafv_eligibility_summary": [type_code, status["label"], status["eligible"]],
        "top_utilities": [utility_name()],
        "adoption_by_era": [era_label("ModelYear"), decade_label("ModelYear")],
    }
    none = F.lit(None).cast("string")
    rows = [
        F.struct(F.lit(name).alias("Report"), *[c.cast("string").alias(g) for g, c in zip(GROUP[1:], [*columns, none, none])])
        for name, columns in groups.items()
    ]
    return F.filter(F.array(*rows), lambda g: (g["Report"] != "cafv_eligibility_summary") | status.isNotNull())


def signed_counts(records: DataFrame) -> DataFrame:
    """Signed records cleaned as for the warehouse and added up: Day, COUNTED columns and Rows (never 0)."""
    clean = clean_rows(staged_registrations(records, keep=("Day", "Sign")), keep=("Day", "Sign")).where("PostalCode IS NOT NULL")
    codes = F.create_map(*[F.lit(v) for key, code, _, _ in EV_TYPES for v in (key, code)])
    labels = [(F.lit(key), F.struct(F.lit(label).alias("label"), F.lit(flag).alias("eligible"))) for key, _, label, flag in CAFV_STATUSES]
    statuses = F.create_map(*[c for pair in labels for c in pair])
    typed = clean.withColumn("EVTypeKey", ev_type_key("ElectricVehicleType"))
    typed = typed.withColumn("EVTypeCode", F.try_element_at(codes, F.col("EVTypeKey")))
    typed = typed.withColumn("status", F.try_element_at(statuses, cafv_key("CAFVEligibility")))
    groups = typed.select("Day", "Sign", "EVTypeKey", "ElectricRange", F.explode(_report_groups()).alias("g"))
    counted = groups.select("Day", "g.*", "EVTypeKey", "ElectricRange", "Sign").groupBy("Day", *COUNTED)
    return counted.agg(F.sum("Sign").alias("Rows")).where("Rows != 0")


def changed_figures(counts: DataFrame) -> DataFrame:
    """Figures of every group on each Day on which they changed.

    ``counts`` are signed counts; those of a null Day are what the groups held
    before, and give no rows themselves.
    """
    same_group = lambda a, b: reduce(and_, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in GROUP])
    by_day = F.asc_nulls_first("Day")
    added = counts.groupBy(*GROUP, "Day").agg(
        F.sum("Rows").alias("Registrations"),
        F.sum(F.when(F.col("EVTypeKey") == 1, F.col("Rows")).otherwise(0)).alias("BEVCount"),
        F.sum(F.when(F.col("EVTypeKey") == 2, F.col("Rows")).otherwise(0)).alias("PHEVCount"),
        F.sum(F.when(F.col("ElectricRange").isNotNull(), F.col("Rows")).otherwise(0)).alias("ranges"),
        F.sum(F.coalesce(F.col("Rows") * F.col("ElectricRange"), F.lit(0))).alias("miles"),
    )
    # At most one row for each group and day.
    sums = ["Registrations", "BEVCount", "PHEVCount", "ranges", "miles"]
    days = Window.partitionBy(*GROUP).orderBy(by_day)
    held = added.select(*GROUP, "Day", *[F.sum(c).over(days).alias(c) for c in sums])

    # From which day until which a group has vehicles of a range.
    steps = counts.where("ElectricRange IS NOT NULL").groupBy(*GROUP, "ElectricRange", "Day").agg(F.sum("Rows").alias("Rows"))
    days_of_range = Window.partitionBy(*GROUP, "ElectricRange").orderBy(by_day)
    present = steps.select(
        *GROUP, "ElectricRange", F.col("Day").alias("since"), F.lead("Day").over(days_of_range).alias("until"),
        F.sum("Rows").over(days_of_range).alias("left"),
    ).where("left > 0")
    started = F.col("p.since").isNull() | (F.col("p.since") <= F.col("h.Day"))
    lasting = F.col("p.until").isNull() | F.coalesce(F.col("h.Day") < F.col("p.until"), F.lit(True))
    largest = held.select(*GROUP, "Day").alias("h").join(present.alias("p"), same_group("h", "p") & F.coalesce(started, F.lit(False)) & lasting)
    largest = largest.groupBy(*[F.col(f"h.{c}").alias(c) for c in (*GROUP, "Day")]).agg(F.max("p.ElectricRange").alias("MaxElectricRange"))

    both = held.alias("h").join(largest.alias("l"), same_group("h", "l") & F.col("h.Day").eqNullSafe(F.col("l.Day")), "left")
    figures = both.select("h.*", "l.MaxElectricRange").withColumn(
        "AvgElectricRange", F.call_function("div", F.col("miles"), F.nullif(F.col("ranges"), F.lit(0)))
    )
    now = F.struct(*FIGURES)
    nothing = F.struct(F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("int"), F.lit(0).cast("long"), F.lit(0).cast("long"))
    before = F.coalesce(F.lag(now).over(days), nothing.cast(
        "struct<Registrations:bigint,AvgElectricRange:bigint,MaxElectricRange:int,BEVCount:bigint,PHEVCount:bigint>"
    ))
    figures = figures.withColumn("same", now.eqNullSafe(before))
    return figures.where("Day IS NOT NULL AND NOT same").select("Day", *GROUP, *FIGURES)
