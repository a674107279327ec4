"""Daily report updates against a full rebuild of the warehouse for each day."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from voltmart.operators import reports
from voltmart.operators.changes import apply_changes, distinct_changes
from voltmart.plans import daily_reports
from voltmart.plans.warehouse import build_warehouse
from voltmart.schemas import RAW_COLUMNS, RAW_REGISTRATION, REGISTRATION_CHANGE
from voltmart.sources.store import replace_table
from voltmart.sources.tables import read_changes, read_registrations, with_source_position

GROUPS = {
    "registrations_by_make": ({"dimVehicle": ["Make"]}, ["Make"]),
    "bev_phev_by_year": ({"dimDate": ["ModelYear", "EVEra"], "dimEVType": ["EVTypeCode"]}, ["ModelYear", "EVEra", "EVTypeCode"]),
    "top_counties": ({"dimLocation": ["County", "State"]}, ["County", "State"]),
    "cafv_eligibility_summary": (
        {"dimEVType": ["EVTypeCode"], "dimCAFV": ["CAFVShortLabel", "IsEligible"]}, ["EVTypeCode", "CAFVShortLabel", "IsEligible"]
    ),
    "top_utilities": ({"dimUtility": ["UtilityLabel"]}, ["UtilityLabel"]),
    "adoption_by_era": ({"dimDate": ["EVEra", "Decade"]}, ["EVEra", "Decade"]),
}


def rebuilt(spark, base, feed, day, root):
    """All figures of all groups in a warehouse built from the register at the end of ``day``."""
    arrived = feed.where(F.to_date("received_at") <= F.lit(day))
    register = apply_changes(base, distinct_changes(arrived)).drop("last_change_id", "last_effective_at")
    register = register.withColumn("vehicle_location", F.lit(None).cast("string")).withColumn("census_tract", F.lit(None).cast("long"))
    stored = replace_table(register.select(*RAW_COLUMNS), f"{root}/register")
    wh = build_warehouse(spark, with_source_position(stored), f"{root}/warehouse")
    found = {}
    for name, (wanted, columns) in GROUPS.items():
        figures = [*reports._counts(), F.max("ElectricRange").alias("top"), *reports._type_counts()]
        for row in wh.joined(**wanted).groupBy(*columns).agg(*figures).collect():
            groups = [None if v is None else str(v) for v in row[: len(columns)]]
            n, mean, bev, phev = row["Registrations"], row["AvgElectricRange"], row["BEVCount"], row["PHEVCount"]
            found[(name, *groups, *[None] * (3 - len(groups)))] = (n, mean, row["top"], bev, phev)
    return found


def latest(updates, day):
    state = {}
    for row in sorted(updates, key=lambda r: r.Day):
        if row.Day <= day:
            state[tuple(row[1:5])] = tuple(row[5:])
    return {group: figures for group, figures in state.items() if figures[0]}


def test_days_equal_rebuilds_also_when_processed_in_turn(spark, tmp_path):
    folder = data_dir("sf0.001")
    base, feed = read_registrations(spark, folder), read_changes(spark, folder)
    days = sorted(r[0] for r in feed.select(F.to_date("received_at")).distinct().collect())
    once = daily_reports.update_reports(spark, base, feed, str(tmp_path / "once"), ["a"]).collect()
    assert len({tuple(r[:5]) for r in once}) == len(once)
    middle = days[len(days) // 2]
    for i, day in enumerate([days[0], middle, days[-1]]):
        assert latest(once, day) == rebuilt(spark, base, feed, day, str(tmp_path / f"day{i}"))

    root = str(tmp_path / "in_turn")
    first = daily_reports.update_reports(spark, base, feed.where(F.to_date("received_at") <= F.lit(middle)), root, ["a"]).count()
    assert first < len(once)
    in_turn = daily_reports.update_reports(spark, base, feed, root, ["a"])
    assert sorted(map(str, in_turn.collect())) == sorted(map(str, once))
    assert daily_reports.update_reports(spark, base, feed, root, ["a"]).count() == len(once)


@pytest.fixture(scope="module")
def made_up(spark):
    """A made-up vehicle that changes make, range and county, retires late and comes back."""
    def record(make, miles):
        return ("VIN", "Oak", "Elm", "WA", 98001, 2020, make, "One", "Battery Electric Vehicle (BEV)", None, miles, 0, None, None)

    raw = [dict(zip(RAW_COLUMNS, [None] * 17)) for _ in range(2)]
    columns = [c for c in RAW_COLUMNS if c not in ("dol_vehicle_id", "vehicle_location", "census_tract")]
    for row, vehicle, miles in zip(raw, (1, 2), (300, 100)):
        row.update(zip(columns, record("Ada", miles)), dol_vehicle_id=vehicle)
    at = lambda day: dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc)
    changes = [
        (10, 1, "update", at(1), at(2), *record("Bea", 200)),
        (11, 1, "retire", at(3), at(6), *[None] * 14),
        (12, 1, "update", at(2), at(7), *record("Cid", 50)),  # overtaken by the retirement
        (13, 1, "new", at(8), at(8), *record("Ada", 10)),
    ]
    return spark.createDataFrame(raw, RAW_REGISTRATION), spark.createDataFrame(changes, REGISTRATION_CHANGE)


def test_largest_range_falls_and_late_changes_do_nothing(spark, made_up, tmp_path):
    rows = daily_reports.update_reports(spark, *made_up, str(tmp_path), []).where("Report = 'registrations_by_make'").collect()
    found = sorted((r.Day.day, r.Group1, r.Registrations, r.AvgElectricRange, r.MaxElectricRange) for r in rows)
    assert found == [(2, "Ada", 1, 100, 100), (2, "Bea", 1, 200, 200), (6, "Bea", 0, None, None), (8, "Ada", 2, 55, 100)]


def test_failed_run_changes_nothing_and_no_changes_give_no_rows(spark, made_up, tmp_path, monkeypatch):
    base, feed = made_up
    assert daily_reports.update_reports(spark, base, feed.limit(0), str(tmp_path), []).count() == 0
    early = feed.where("change_id = 10")
    before = daily_reports.update_reports(spark, base, early, str(tmp_path), []).count()

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(daily_reports, "changed_figures", fail)
        with pytest.raises(OSError):
            daily_reports.update_reports(spark, base, feed, str(tmp_path), [])
    assert daily_reports.update_reports(spark, base, early, str(tmp_path), []).count() == before
    after = daily_reports.update_reports(spark, base, feed, str(tmp_path), []).collect()
    assert len(after) == len(set(after)) and max(r.Day.day for r in after) == 8
