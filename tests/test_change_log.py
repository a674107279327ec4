"""The change log against a plain replay of the feed."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from voltmart.operators import overtaking
from voltmart.operators.change_log import change_log, largest_so_far
from voltmart.operators.changes import distinct_changes
from voltmart.schemas import CHANGE_RECORD_COLUMNS
from voltmart.sources.tables import read_changes, read_registrations


def replayed(base, changes):
    """Apply the changes one after the other, as they arrive."""
    original, arrived, log = {}, {}, {}
    for row in base:
        original.setdefault(row.dol_vehicle_id, []).append([row[c] for c in CHANGE_RECORD_COLUMNS])
    for c in sorted(changes, key=lambda c: (c.received_at, c.change_id)):
        before = arrived.setdefault(c.dol_vehicle_id, [])
        when = lambda x: (x.effective_at, x.change_id)
        last = max(before, key=when, default=None)
        held = original.get(c.dol_vehicle_id, []) if last is None else [] if last.change_kind == "retire" else [[last[k] for k in CHANGE_RECORD_COLUMNS]]
        passed = sum(when(b) > when(c) for b in before)
        differ = [k for i, k in enumerate(CHANGE_RECORD_COLUMNS) if any(h[i] != c[k] for h in held)]
        if passed:
            outcome = "late"
        elif c.change_kind == "retire":
            outcome = "removed" if held else "nothing"
        else:
            outcome = "added" if not held else "changed" if differ else "nothing"
        log[c.change_id] = (c.dol_vehicle_id, outcome, last and last.change_id, passed, ",".join(differ) if outcome == "changed" else "")
        before.append(c)
    return log


@pytest.mark.parametrize("folder,block", [("sf0.01", 1 << 14), ("odd", 100)])
def test_log_equals_a_replay(spark, monkeypatch, folder, block):
    monkeypatch.setattr(overtaking.count_overtakers, "__defaults__", (block,))
    d = data_dir(folder)
    base, changes = read_registrations(spark, d), distinct_changes(read_changes(spark, d))
    log = {r.change_id: tuple(r)[1:] for r in change_log(base, changes, block).collect()}
    expected = replayed(base.collect(), changes.collect())
    assert log == expected
    assert {v[1] for v in log.values()} >= {"late", "removed", "added", "changed"}


def test_one_vehicle_with_most_of_a_disordered_feed(spark):
    rng = np.random.default_rng(1)
    order = rng.permutation(3000)
    points = spark.createDataFrame([(a, int(b), 1) for a, b in enumerate(order)], "a long, b long, weight long")
    found = {r.a: r.passed for r in overtaking.count_overtakers(points, 2999, block=16).collect()}
    assert [found[a] for a in range(3000)] == [(order[:a] > order[a]).sum() for a in range(3000)]
    largest = {r.a: r.top for r in largest_so_far(points, "a", "b", "top", block=7).collect()}
    assert [largest[a] for a in range(1, 3000)] == np.maximum.accumulate(order)[:-1].tolist() and largest[0] is None


def test_weights_with_equal_positions():
    rng = np.random.default_rng(2)
    a, b, w = rng.integers(0, 20, (3, 200))
    expected = [w[(a < x) & (b > y)].sum() for x, y in zip(a, b)]
    assert overtaking.weight_passed(a, b, w).tolist() == expected


def test_no_changes_give_an_empty_log(spark):
    d = data_dir("sf0.001")
    assert change_log(read_registrations(spark, d), read_changes(spark, d).limit(0)).count() == 0
