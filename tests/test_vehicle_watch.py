"""Watching the feed: the same findings as from the whole table, however it is cut and ordered."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import data_dir
from voltmart.operators.changes import distinct_changes
from voltmart.schemas import REGISTRATION_CHANGE
from voltmart.sources.tables import read_changes
from voltmart.streaming import vehicle_watch as vw

DAY = dt.timedelta(days=1)


def by_vehicle(changes):
    found = {}
    for c in changes:
        found.setdefault(c.dol_vehicle_id, []).append(c)
    return found.values()


def returns(changes):
    when = lambda c: (c.effective_at, c.change_id)
    for own in by_vehicle(c for c in changes if c.received_at - c.effective_at <= 30 * DAY):
        for r in (c for c in own if c.change_kind == "retire"):
            back = min((c for c in own if c.change_kind != "retire" and when(c) > when(r)), key=when, default=None)
            back = back if back and back.effective_at - r.effective_at <= 30 * DAY else None
            yield (r.change_id, r.dol_vehicle_id, r.effective_at, *((back.change_id, back.effective_at, back.county, back.state) if back else [None] * 4))


def silences(changes):
    latest = max(c.received_at for c in changes)
    for own in by_vehicle(changes):
        own.sort(key=lambda c: (c.received_at, c.change_id))
        for c, after in zip(own, [*own[1:], None]):
            if c.change_kind != "retire" and (after.received_at if after else latest) - c.received_at > 180 * DAY:
                yield (c.change_id, c.dol_vehicle_id, c.received_at, after.received_at if after else None)


def made_up_changes(seed):
    """A made-up year of changes to few vehicles, with ties, replays and very late arrivals."""
    rng = random.Random(seed)
    start, rows = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), []
    for i in range(300):
        effective = start + dt.timedelta(days=rng.randrange(360), hours=rng.choice([0, 0, 7]))
        received = effective + dt.timedelta(days=rng.choice([0, 0, 0, 3, 30, 31, 45]))
        rows.append((i, rng.randrange(60), rng.choice(["new", "update", "retire"]), effective, received, None, rng.choice("AB"), None, "WA", *[None] * 10))
    return rows + rng.sample(rows, 30)


@pytest.mark.parametrize("watch,plain", [(vw.Returns(), returns), (vw.Silences(), silences)])
@pytest.mark.parametrize("in_order", [True, False])
def test_findings_do_not_depend_on_batches(spark, tmp_path, watch, plain, in_order):
    rows = made_up_changes(1)
    rows.sort(key=(lambda r: r[4]) if in_order else (lambda r: r[0] * 7 % 11))
    expected = plain([r for r in distinct_changes(spark.createDataFrame(rows, REGISTRATION_CHANGE)).collect()])
    feed = tmp_path / "feed"
    stream = lambda: spark.readStream.schema(REGISTRATION_CHANGE).option("maxFilesPerTrigger", 1).parquet(str(feed))
    for part in range(4):
        spark.createDataFrame(rows[part * 83 : (part + 1) * 83], REGISTRATION_CHANGE).coalesce(1).write.mode("append").parquet(str(feed))
        # Each part is taken by a stream that starts again where the last one stopped.
        vw.start_watch(stream(), str(tmp_path / "root"), watch).awaitTermination()
    found = [tuple(r) for r in vw.findings(spark, str(tmp_path / "root"), watch).collect()]
    assert len(found) > 5
    assert sorted(map(str, found)) == sorted(map(str, expected))
    if in_order and isinstance(watch, vw.Returns):
        left = spark.read.parquet(vw.finished_tables(spark, str(tmp_path / "root" / "open"))["3"])
        assert left.count() < 100


@pytest.mark.parametrize("watch,plain", [(vw.Returns(), returns), (vw.Silences(), silences)])
def test_findings_of_the_feed(spark, watch, plain):
    folder = data_dir("sf0.01")
    expected = plain(distinct_changes(read_changes(spark, folder)).collect())
    assert sorted(str(tuple(r)) for r in vw.watch_feed(spark, folder, watch).collect()) == sorted(map(str, expected))
