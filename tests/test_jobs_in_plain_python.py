"""Whole jobs against the same work done row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from voltmart.plans import queries
from voltmart.schemas import CHANGE_RECORD_COLUMNS, RAW_COLUMNS

POINT = re.compile(r"POINT \(([-+]?(?:\d+\.?\d*|\.\d+)) ([-+]?(?:\d+\.?\d*|\.\d+))\)")
UTC = dt.timezone.utc


def first_failure(r) -> str | None:
    """The first rule that keeps a raw record out of the fact table."""
    if not 2000 <= (r["model_year"] or 0) <= 2023:
        return "model_year"
    for c in ("make", "model", "county", "city"):
        if not (r[c] or "").strip(" "):
            return c
    if not r["state"]:
        return "state"
    if not any(kind in (r["ev_type"] or "").lower() for kind in ("battery", "plug-in")):
        return "ev_type"
    return "postal_code" if r["postal_code"] is None else None


def is_battery(r) -> bool:
    return "battery" in (r["ev_type"] or "").lower()


def providers(r) -> list[str]:
    return [part.split(",")[0].strip() for part in (r["electric_utility"] or "").split("|")]


class Inputs:
    def __init__(self, folder):
        read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        self.folder, self.raw = folder, read("ev_registrations")
        self.clean = [r for r in self.raw if first_failure(r) in (None, "postal_code")]
        self.fact = [r for r in self.clean if r["postal_code"] is not None]
        self.changes = list({c["change_id"]: c for c in read("registration_changes")}.values())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request):
    return Inputs(data_dir(request.param))


@pytest.fixture
def result(spark, inputs):
    return lambda name: [tuple(r) for r in getattr(queries, name)(spark, inputs.folder).collect()]


def test_rows_of_every_stage(inputs, result):
    trimmed = lambda r, *columns: tuple(r[c].strip(" ") if isinstance(r[c], str) else r[c] for c in columns)
    raw = len(inputs.raw)
    assert dict(result("stage_row_counts")) == {
        "raw": raw, "prepared": raw, "staging": raw, "clean": len(inputs.clean), "fact": len(inputs.fact),
        "dimVehicle": len({trimmed(r, "make", "model") for r in inputs.clean}),
        "dimLocation": len({trimmed(r, "city", "county", "state", "postal_code") for r in inputs.clean}),
        "dimUtility": len({providers(r)[0] or "Unknown" for r in inputs.clean}),
        "dimDate": len({r["model_year"] for r in inputs.clean}),
    }


def test_preview_shows_rows_of_the_fact(inputs, result):
    shown, fact = Counter(result("preview_fact")), Counter(result("build_fact_registration"))
    assert shown.total() == min(20, len(inputs.fact)) and shown <= fact


def test_rejected_rows(inputs, result):
    wanted = Counter((*[repr(r[c]) for c in RAW_COLUMNS], first_failure(r)) for r in inputs.raw if first_failure(r))
    assert Counter((*map(repr, r[:-1]), r[-1]) for r in result("quarantine_rejected_rows")) == wanted


def test_listed_utilities(inputs, result):
    listed, first, figures = Counter(), Counter(), defaultdict(list)
    for r in inputs.clean:
        names = providers(r)
        first[names[0]] += 1
        for name in {n for n in names if n}:
            listed[name] += 1
            if r["postal_code"] is not None:
                figures[name].append((r["electric_range"], is_battery(r)))
    assert set(result("utility_all_providers")) == {(n, count, first[n]) for n, count in listed.items()}

    def row(name, rows):
        miles = [m for m, _ in rows if m is not None]
        battery = sum(b for _, b in rows)
        return name, len(rows), sum(miles) // len(miles) if miles else None, battery, len(rows) - battery

    assert set(result("registrations_by_listed_utility")) == {row(*item) for item in figures.items()}


def test_county_centres(inputs, result):
    points = defaultdict(list)
    for r in inputs.clean:
        at = POINT.fullmatch(r["vehicle_location"] or "")
        points[r["county"].strip(" "), r["state"].strip(" ")].append(at and tuple(map(float, at.groups())))
    found = {r[:2]: r[2:] for r in result("county_centroids")}
    assert found.keys() == points.keys()
    for county, all_points in points.items():
        usable = [p for p in all_points if p]
        mean = [fmean(v) for v in zip(*usable)] or [None, None]
        assert found[county] == (len(usable), len(all_points) - len(usable), *[m and pytest.approx(m, abs=1e-9) for m in mean])


def test_current_fleet(inputs, result):
    last = {}
    for c in sorted(inputs.changes, key=lambda c: (c["effective_at"], c["change_id"])):
        last[c["dol_vehicle_id"]] = c
    columns = ["dol_vehicle_id", *CHANGE_RECORD_COLUMNS]
    rows = {repr([r[c] for c in columns]): r for r in inputs.raw if r["dol_vehicle_id"] not in last}
    rows = [*rows.values(), *[c for c in last.values() if c["change_kind"] != "retire"]]
    fleet = defaultdict(lambda: (set(), [], set()))
    for r in rows:
        vehicles, all_rows, battery = fleet[r["county"], r["state"]]
        vehicles.add(r["dol_vehicle_id"])
        all_rows.append(r)
        if is_battery(r):
            battery.add(r["dol_vehicle_id"])
    assert set(result("current_fleet_by_county")) == {(*k, *map(len, v)) for k, v in fleet.items()}


def test_arrival_lag(inputs, result):
    days = defaultdict(list)
    for c in inputs.changes:
        days[c["received_at"].astimezone(UTC).date()].append(c["received_at"] - c["effective_at"])
    late = lambda lags: sum(lag > dt.timedelta(days=1) for lag in lags)
    assert set(result("change_arrival_lag_by_day")) == {(d, len(v), late(v), max(v) // dt.timedelta(seconds=1)) for d, v in days.items()}


def test_first_registrations_by_month(inputs, result):
    months = defaultdict(list)
    for c in inputs.changes:
        if c["change_kind"] == "new":
            make = c["make"] and c["make"].strip(" ")
            months[c["effective_at"].astimezone(UTC).date().replace(day=1), make].append(is_battery(c))
    assert set(result("monthly_new_registrations_by_make")) == {(*k, len(v), sum(v) / len(v)) for k, v in months.items()}


def test_six_reports(inputs, result):
    """Their grouping and figures; labels are taken from the result."""

    def figures(key):
        groups = defaultdict(list)
        for r in inputs.fact:
            groups[key(r)].append(r)
        miles = {k: [r["electric_range"] for r in v if r["electric_range"] is not None] for k, v in groups.items()}
        return {k: (len(v), sum(miles[k]) // len(miles[k]) if miles[k] else None, sum(map(is_battery, v)), max(miles[k], default=None)) for k, v in groups.items()}

    makes = figures(lambda r: r["make"].strip(" "))
    ranked = sorted(makes.items(), key=lambda i: (-i[1][0], i[0]))
    assert sorted(result("registrations_by_make")) == [(n + 1, m, f[0], f[1], f[3]) for n, (m, f) in enumerate(ranked)]
    years = figures(lambda r: (r["model_year"], "BEV" if is_battery(r) else "PHEV"))
    assert {(r[1], r[3]): r[4:] for r in result("bev_phev_by_year")} == {k: f[:2] for k, f in years.items()}
    both = lambda f: (*f[:3], f[0] - f[2])
    for name, top, key in [
        ("top_counties", 15, lambda r: (r["county"].strip(" "), r["state"].strip(" "))),
        ("top_utilities", 10, lambda r: (providers(r)[0] or "Unknown",)),
    ]:
        ranked = sorted(figures(key).items(), key=lambda i: (-i[1][0], i[0]))[:top]
        assert sorted(result(name)) == [(n + 1, *k, *both(f)) for n, (k, f) in enumerate(ranked)]
    decades = figures(lambda r: r["model_year"] // 10 * 10)
    eras = result("adoption_by_era")
    assert sum(r[3] for r in eras) == len(inputs.fact)
    for decade, f in decades.items():
        mine = [r for r in eras if r[2] == f"{decade}s"]
        assert (sum(r[3] for r in mine), sum(r[5] for r in mine)) == (f[0], f[2])
    types = defaultdict(int)
    for r in result("cafv_eligibility_summary"):
        types[r[1]] += r[4]
    assert types.keys() <= {"BEV", "PHEV"} and sum(types.values()) <= len(inputs.fact)
