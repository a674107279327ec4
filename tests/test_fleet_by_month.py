"""Monthly county fleets against the merged register of each month, on a made-up feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.test_changes import made_up_feed
from voltmart.operators import changes
from voltmart.schemas import RAW_COLUMNS, RAW_REGISTRATION, REGISTRATION_CHANGE


def spread_over_months(rows):
    """The made-up feed with a third of the changes moved one or three months on."""
    on = {0: 0, 1: 31, 2: 92}
    return [(*r[:3], r[3] + dt.timedelta(days=on[r[0] % 3]), r[4] + dt.timedelta(days=on[r[0] % 3]), *r[5:]) for r in rows]


def test_fleet_matches_register_at_every_month_end(spark):
    feed = spark.createDataFrame(spread_over_months(made_up_feed(vehicles=15)), REGISTRATION_CHANGE)
    place = RAW_COLUMNS.index("county"), RAW_COLUMNS.index("state"), RAW_COLUMNS.index("dol_vehicle_id"), RAW_COLUMNS.index("ev_type")
    base = []
    for vehicle in range(20):
        for county in ["K", None, "L"][: 1 + vehicle % 3]:
            row = [None] * len(RAW_COLUMNS)
            for at, value in zip(place, (county, "WA", vehicle, "battery" if vehicle % 2 else "plug-in")):
                row[at] = value
            base.append(tuple(row))
    base = spark.createDataFrame(base + base[:3], RAW_REGISTRATION)
    feed = changes.distinct_changes(feed)

    def members(until):
        register = changes.apply_changes(base, feed.where(F.col("effective_at") < F.lit(until)))
        found = {}
        for r in register.select("county", "state", "dol_vehicle_id", "ev_type").collect():
            cars = found.setdefault((r.county, r.state), {})
            cars[r.dol_vehicle_id] = cars.get(r.dol_vehicle_id, False) or "battery" in (r.ev_type or "").lower()
        return found

    months = [dt.datetime(2024, m, 1) for m in range(3, 8)]
    last = max(r.effective_at for r in feed.select("effective_at").collect())
    months = [m for m in months if m <= last] + [next(m for m in months if m > last)]
    expected, before = [], members(months[0])
    for month, after in zip(months, months[1:]):
        now = members(after)
        for county in set(now) | set(before):
            is_in, was_in = set(now.get(county, ())), set(before.get(county, ()))
            bev = sum(now.get(county, {}).values())
            expected.append((month.date(), *county, len(is_in), bev, len(is_in - was_in), len(was_in - is_in)))
        before = now
    got = [tuple(r) for r in changes.fleet_by_month(base, feed).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert changes.fleet_by_month(base, feed.limit(0)).count() == 0
