"""The registration change feed: replays removed, changes merged, history kept.

Changes carry a full record image (``new``/``update``) or none (``retire``).
A vehicle's changes take effect in (effective_at, change_id) order, whatever
order they arrived in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.text import contains_ignore_case, trim_spaces
from voltmart.operators.hash_ranges import mark_ranges, pick, range_of, row_parts
from voltmart.operators.sequences import global_sequence, with_neighbour
from voltmart.operators.star import join_dimension
from voltmart.schemas import CHANGE_RECORD_COLUMNS
from voltmart.session import ensure_checkpoint_dir

LOCATION_COLUMNS = ["city", "county", "state", "postal_code"]
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per change_id. Copies are identical, so whichever copy is kept is the change."""
    return feed.dropDuplicates(["change_id"])


def last_change_per_vehicle(changes: DataFrame) -> DataFrame:
    """The change that counts per vehicle: the largest (effective_at, change_id).

    One aggregation with ``max_by`` (pre-aggregated per task), so a vehicle
    with very many changes never has them gathered as rows in one place.
    """
    image = F.struct(
        "change_kind", "change_id", "effective_at", *[F.col(c) for c in CHANGE_RECORD_COLUMNS]
    )
    return changes.groupBy("dol_vehicle_id").agg(
        F.max_by(image, F.struct("effective_at", "change_id")).alias("last")
    )


def _distinct_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows of a table in which few repeat: only rows that may repeat are shuffled whole."""
    hashed = rows.withColumn("_hash", F.xxhash64(*row_parts(rows.columns)))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    marks = mark_ranges(repeated.select(range_of("_hash").alias("_range")))
    hashed = hashed.withColumn("_range", range_of("_hash"))
    single, others = (pick(hashed, marks, marked).select(*rows.columns) for marked in (False, True))
    # Brought together first: a task that read a whole file split would hold all its rows to find copies.
    return single.unionByName(others.repartition(*rows.columns).distinct())


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Current registrations: base rows of untouched vehicles plus the last image of changed ones.

    ``base`` holds ``dol_vehicle_id`` and the record columns; it is made
    distinct. A vehicle whose last change is a retirement has no row.
    """
    columns = ["dol_vehicle_id", *CHANGE_RECORD_COLUMNS]
    base_rows = _distinct_rows(base.select(*columns))
    ensure_checkpoint_dir(base.sparkSession)
    last = last_change_per_vehicle(changes).checkpoint()
    changed = last.select("dol_vehicle_id")
    # The changed ids are broadcast when there are few enough, so the base
    # rows are not shuffled again just to drop the changed vehicles.
    untouched = join_dimension(base_rows, changed, ["dol_vehicle_id"], changed.count(), how="left_anti").select(
        "*",
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(None).cast("timestamp").alias("last_effective_at"),
    )
    upserts = last.filter(F.col("last.change_kind") != "retire").select(
        "dol_vehicle_id",
        *[F.col(f"last.{c}").alias(c) for c in CHANGE_RECORD_COLUMNS],
        F.col("last.change_id").alias("last_change_id"),
        F.col("last.effective_at").alias("last_effective_at"),
    )
    return untouched.unionByName(upserts)


def _same_location(prev_prefix: str) -> Column:
    cond = F.lit(True)
    for c in LOCATION_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prev_prefix}{c}"))
    return cond


def location_history(changes: DataFrame) -> DataFrame:
    """Versions of each vehicle's location with validity intervals (slowly changing history).

    A new or update change opens a version when none is open or the location
    differs from the open one (null equals null); a retirement closes it; a
    version that would close at the instant it opened is left out.

    Changes are placed in one global order (vehicle, effective_at,
    change_id); each change is compared with the one before it, and each
    opening with the next opening or retirement, by joins on the position
    (see :mod:`voltmart.operators.sequences`), so a vehicle with very many
    changes is spread over many tasks.
    """
    order = ["dol_vehicle_id", "effective_at", "change_id"]
    seq = global_sequence(
        changes.select("dol_vehicle_id", "change_id", "change_kind", "effective_at", *LOCATION_COLUMNS), order, "_seq"
    )
    prev = with_neighbour(seq, "_seq", "dol_vehicle_id", ["change_kind", *LOCATION_COLUMNS], -1, "_prev_")
    is_record = F.col("change_kind").isin("new", "update")
    opens = is_record & (
        F.col("_prev_change_kind").isNull() | (F.col("_prev_change_kind") == "retire") | ~_same_location("_prev_")
    )
    boundaries = prev.filter(opens | (F.col("change_kind") == "retire")).select(
        "dol_vehicle_id", "change_id", "effective_at", *LOCATION_COLUMNS, opens.alias("_opens")
    )
    ordered = global_sequence(boundaries, order, "_bseq")
    closing = with_neighbour(ordered, "_bseq", "dol_vehicle_id", ["effective_at"], 1, "_next_")
    versions = closing.filter(F.col("_opens")).withColumnRenamed("_next_effective_at", "valid_to").filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("effective_at"))
    )
    return versions.select(
        "dol_vehicle_id",
        *LOCATION_COLUMNS,
        F.col("effective_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def arrival_lag_by_day(changes: DataFrame) -> DataFrame:
    """Per UTC arrival date: changes, those more than a day late, and the longest delay in seconds."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("effective_at")
    return (
        changes.select(utc_date(F.col("received_at")).alias("received_date"), lag_us.alias("_lag"))
        .groupBy("received_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("changes"),
            F.count_if(F.col("_lag") > MICROS_PER_DAY).cast("long").alias("late_changes"),
            F.floor(F.max("_lag") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        )
    )


def monthly_new_registrations(changes: DataFrame) -> DataFrame:
    """First registrations per UTC month and make (trimmed, case kept) with the battery share."""
    new = changes.filter(F.col("change_kind") == "new")
    month = F.trunc(utc_date(F.col("effective_at")), "month")
    bev = F.coalesce(contains_ignore_case("ev_type", "battery"), F.lit(False))
    return (
        new.select(month.alias("Month"), trim_spaces("make").alias("Make"), bev.alias("_bev"))
        .groupBy("Month", "Make")
        .agg(
            F.count(F.lit(1)).cast("long").alias("NewRegistrations"),
            F.avg(F.col("_bev").cast("double")).alias("BEVShare"),
        )
    )


def fleet_by_county(current: DataFrame) -> DataFrame:
    """Current vehicles and rows per (county, state) as written, with battery vehicles."""
    bev = F.coalesce(contains_ignore_case("ev_type", "battery"), F.lit(False))
    per_vehicle = current.groupBy("county", "state", "dol_vehicle_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(bev.cast("int")).alias("_bev")
    )
    return per_vehicle.groupBy("county", "state").agg(
        F.count(F.lit(1)).cast("long").alias("Vehicles"),
        F.sum("_rows").cast("long").alias("Rows"),
        F.sum("_bev").cast("long").alias("BEVVehicles"),
    )


def _month_index(ts: Column) -> Column:
    date = utc_date(ts)
    return F.year(date) * 12 + F.month(date) - 1


def fleet_by_month(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Vehicles of each (county, state) at every month's end, and how many arrived and left.

    A vehicle is in every county that one of its rows names. Its rows of
    ``base`` hold until the month of its first change; after that, the last
    change of a month holds until the next month with one. Each such stay adds
    a vehicle to a county in one month and takes it away in another. The moves
    are added up per vehicle first, so a vehicle that stays put does not move,
    and then per county, whose fleet is the running total.
    """
    ensure_checkpoint_dir(base.sparkSession)
    place = ["county", "state"]
    bev = F.coalesce(contains_ignore_case("ev_type", "battery"), F.lit(False)).cast("int").alias("bev")
    image = F.struct("change_kind", *place, bev)
    monthly = (
        changes.groupBy("dol_vehicle_id", _month_index(F.col("effective_at")).alias("month"))
        .agg(F.max_by(image, F.struct("effective_at", "change_id")).alias("last"))
        .checkpoint()
    )
    first, final = monthly.agg(F.min("month"), F.max("month")).first()
    first, final = first or 0, final or -1  # without changes there are no months
    in_turn = Window.partitionBy("dol_vehicle_id").orderBy("month")  # one row a month at most
    stays = monthly.withColumn("until", F.lead("month").over(in_turn)).where("last.change_kind != 'retire'")
    stays = stays.select("dol_vehicle_id", "last.county", "last.state", "last.bev", "month", "until")
    changed = monthly.groupBy("dol_vehicle_id").agg(F.min("month").alias("until"))
    before = base.select("dol_vehicle_id", *place, bev).groupBy("dol_vehicle_id", *place).agg(F.max("bev").alias("bev"))
    before = before.join(changed, "dol_vehicle_id", "left").withColumn("month", F.lit(first - 1))

    ends = F.array(
        F.struct(F.col("month"), F.lit(1).alias("vehicles"), F.col("bev")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("vehicles"), (-F.col("bev")).alias("bev")),
    )
    moves = stays.unionByName(before).select("dol_vehicle_id", *place, F.inline(ends)).where("month is not null")
    moves = moves.groupBy("dol_vehicle_id", *place, "month").agg(F.sum("vehicles").alias("vehicles"), F.sum("bev").alias("bev"))
    changes_in_month = moves.groupBy(*place, "month").agg(
        F.count_if(F.col("vehicles") > 0).alias("Arrived"), F.count_if(F.col("vehicles") < 0).alias("Departed"), F.sum("bev").alias("bev")
    )
    county = Window.partitionBy(*place).orderBy("month")  # one row a month at most
    so_far = county.rowsBetween(Window.unboundedPreceding, 0)
    fleets = changes_in_month.select(
        "*",
        F.sum(F.col("Arrived") - F.col("Departed")).over(so_far).alias("Vehicles"),
        F.sum("bev").over(so_far).alias("BEVVehicles"),
        F.coalesce(F.lead("month").over(county) - 1, F.lit(final)).alias("until"),
    ).where(F.col("until") >= F.col("month"))
    # Months without a move repeat the fleet of the month before.
    every = fleets.withColumn("at", F.explode(F.sequence("month", "until"))).where(F.col("at") >= first)
    moved = F.col("at") == F.col("month")
    return every.select(
        F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1)).alias("Month"),
        *place,
        "Vehicles",
        "BEVVehicles",
        F.when(moved, F.col("Arrived")).otherwise(F.lit(0)).cast("long").alias("Arrived"),
        F.when(moved, F.col("Departed")).otherwise(F.lit(0)).cast("long").alias("Departed"),
    ).where("Vehicles > 0 or Departed > 0")


def hour_index(ts: Column) -> Column:
    """Whole UTC hours since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")
