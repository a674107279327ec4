"""Change-feed merge, history and streams against brute-force Python on made-up feeds."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from voltmart.operators import changes
from voltmart.schemas import CHANGE_RECORD_COLUMNS, RAW_REGISTRATION, REGISTRATION_CHANGE
from voltmart.streaming import change_feed

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def made_up_feed(seed: int = 3, vehicles: int = 12, n: int = 120):
    """Random changes for a few vehicles, with replays, ties in effective time and late arrivals."""
    rnd = random.Random(seed)
    cities = [("A", "K", "WA", 1), ("B", "K", "WA", 2), (None, "K", "WA", None)]
    rows = []
    for cid in range(1, n + 1):
        vid = rnd.randrange(vehicles)
        kind = rnd.choice(["new", "update", "update", "retire"])
        eff = T0 + dt.timedelta(hours=rnd.randrange(0, 200), minutes=rnd.choice([0, 0, 30]))
        late = rnd.random() < 0.2
        rec = dt.timedelta(hours=rnd.choice([30, 60]) if late else rnd.random())
        city, county, state, pc = rnd.choice(cities)
        record = {c: None for c in CHANGE_RECORD_COLUMNS}
        if kind != "retire":
            record.update(city=city, county=county, state=state, postal_code=pc, make="M", ev_type="Battery")
        rows.append((cid, vid, kind, eff, eff + rec, *[record[c] for c in CHANGE_RECORD_COLUMNS]))
    replays = [rows[i] for i in rnd.sample(range(n), 15)]
    return rows + replays


def _order(row):
    return tuple((v is None, v if v is not None else 0) if not isinstance(v, str) else (False, v) for v in row)


def brute_history(rows):
    out = []
    by_vehicle = {}
    for r in {r[0]: r for r in rows}.values():
        by_vehicle.setdefault(r[1], []).append(r)
    loc_index = [5 + CHANGE_RECORD_COLUMNS.index(c) for c in ("city", "county", "state", "postal_code")]
    for vid, rs in by_vehicle.items():
        rs.sort(key=lambda r: (r[3], r[0]))
        open_v = None
        for r in rs:
            loc = tuple(r[i] for i in loc_index)
            if r[2] == "retire":
                if open_v:
                    out.append((*open_v, r[3]))
                open_v = None
            elif open_v is None or open_v[1] != loc:
                if open_v:
                    out.append((*open_v, r[3]))
                open_v = (vid, loc, r[3])
        if open_v:
            out.append((*open_v, None))
    return sorted(
        ((vid, *loc, start, end, end is None) for vid, loc, start, end in out if end is None or end > start),
        key=_order,
    )


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(made_up_feed(), REGISTRATION_CHANGE)


def test_location_history_matches_brute_force(feed):
    got = changes.location_history(changes.distinct_changes(feed))
    rows = sorted((tuple(r) for r in got.collect()), key=_order)
    assert rows == brute_history(made_up_feed())


def test_apply_changes_last_change_wins(spark, feed):
    # Two identical base rows for each of 20 vehicles; the merge makes them distinct.
    raw = spark.createDataFrame(
        [tuple([None] * 13 + [v, None, None, None]) for v in range(0, 20)] * 2, RAW_REGISTRATION
    )
    current = changes.apply_changes(raw, changes.distinct_changes(feed))
    last = {}
    for r in {r[0]: r for r in made_up_feed()}.values():
        if r[1] not in last or (r[3], r[0]) > (last[r[1]][3], last[r[1]][0]):
            last[r[1]] = r
    expect_ids = sorted([v for v in range(20) if v not in last] + [v for v, r in last.items() if r[2] != "retire"])
    got = current.select("dol_vehicle_id", "last_change_id").collect()
    assert sorted(r[0] for r in got) == expect_ids
    for r in got:
        if r[0] in last:
            assert r[1] == last[r[0]][0]
        else:
            assert r[1] is None


def _write_batches(spark, rows, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(parts):
        chunk = rows[i * len(rows) // parts:(i + 1) * len(rows) // parts]
        spark.createDataFrame(chunk, REGISTRATION_CHANGE).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _stream(spark, folder):
    return spark.readStream.schema(REGISTRATION_CHANGE).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(folder)


def brute_hourly(rows):
    counts = {}
    for r in {r[0]: r for r in rows}.values():
        start = r[3].replace(minute=0, second=0, microsecond=0)
        on_time = r[4] <= start + dt.timedelta(hours=25)
        c = counts.setdefault((start, r[2]), [0, 0])
        c[0 if on_time else 1] += 1
    return sorted((k[0], k[0] + dt.timedelta(hours=1), k[1], v[0], v[1]) for k, v in counts.items())


@pytest.mark.parametrize("order", ["arrival", "shuffled"])
def test_hourly_stream_over_batches_and_restart(spark, order):
    rows = made_up_feed(seed=5, n=200)
    rows.sort(key=lambda r: r[4])
    if order == "shuffled":
        random.Random(1).shuffle(rows)
    folder = _write_batches(spark, rows, 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(tuple(r) for r in change_feed.run_hourly_counts(spark, _stream(spark, folder), root).collect())
    assert first == brute_hourly(rows)
    again = sorted(tuple(r) for r in change_feed.run_hourly_counts(spark, _stream(spark, folder), root).collect())
    assert again == first
    # Emitted windows have passed their allowance on the arrival clock and are open no more.
    clock = max(r[4] for r in rows)
    due = {(s, k) for s, e, k, *_ in first if e + dt.timedelta(hours=24) <= clock}
    hour = dt.timedelta(hours=1)
    emitted = {(dt.datetime(1970, 1, 1) + r.hour * hour, r.change_kind) for r in change_feed.emitted_counts(spark, root).collect()}
    assert emitted == due


def test_dedup_stream_restart_emits_each_change_once(spark):
    rows = made_up_feed(seed=8)
    folder = _write_batches(spark, rows, 3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    change_feed.run_dedup(spark, _stream(spark, folder), root)
    out = change_feed.run_dedup(spark, _stream(spark, folder), root)
    ids = [r[0] for r in out.select("change_id").collect()]
    assert sorted(ids) == sorted({r[0] for r in rows})
