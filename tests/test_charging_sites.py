import math
import random
from collections import defaultdict

import pytest

from voltmart.operators.charging_sites import charging_sites


def km(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(c) for c in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def one_by_one(rows):
    """The plan by choosing each site from all candidates in turn."""
    by_code = defaultdict(list)
    for code, *at in rows:
        by_code[code].append(at)
    sites = {c: [sum(v) / len(v) for v in zip(*points)] for c, points in by_code.items()}
    reach = {c: {i for i, (_, *p) in enumerate(rows) if km(at, p) <= 10} for c, at in sites.items()}
    open_rows, plan = set(range(len(rows))), []
    while True:
        code = min(sites, key=lambda c: (-len(reach[c] & open_rows), c))
        new = len(reach[code] & open_rows)
        if not new:
            break
        plan.append((code, new))
        open_rows -= reach[code]
    loads = defaultdict(lambda: [0, 0])
    for _, *p in rows:
        apart, rank = min((km(sites[c], p), r) for r, (c, _) in enumerate(plan))
        loads[rank][0] += 1
        loads[rank][1] += apart > 10
    return [(r + 1, c, new, *loads[r]) for r, (c, new) in enumerate(plan)]


@pytest.mark.parametrize("centre", [(-120.0, 47.0), (179.95, 10.0), (0.0, 89.9)])
def test_same_plan_as_choosing_one_by_one(spark, centre):
    rng = random.Random(1)
    rows = []
    for code in range(40):
        lon, lat = centre[0] + rng.gauss(0, 0.3), centre[1] + rng.gauss(0, 0.3)
        for _ in range(rng.choice([1, 4, 4, 30])):
            # Few different positions, so that gains tie and rows repeat; some lie far off.
            at = round(lon + rng.choice([0, 0, 0.02, 0.6]), 2), min(90.0, round(lat + rng.choice([0, 0.03]), 2))
            rows.append((98000 + code, (at[0] + 180) % 360 - 180 if at[0] > 180 else at[0], at[1]))
    if centre[0] > 170:
        rows = [r for r in rows if r[1] > 0] + [(98100, -179.99, 10.0), (98101, 179.99, 10.0)]
    found = charging_sites(spark.createDataFrame(rows, "PostalCode int, longitude double, latitude double")).orderBy("Rank").collect()
    assert [(r.Rank, r.PostalCode, r.NewRows, r.NearestRows, r.FarRows) for r in found] == one_by_one(rows)


def test_no_rows_no_sites(spark):
    assert charging_sites(spark.createDataFrame([], "PostalCode int, longitude double, latitude double")).isEmpty()
