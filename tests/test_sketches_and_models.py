"""Approximate jobs within their stated error, and learned models on held-out rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from voltmart.operators import sketches
from voltmart.plans import queries
from voltmart.plans.warehouse import warehouse_for


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.01")


def test_approx_distinct_within_ten_percent(spark, d):
    clean = warehouse_for(spark, d).clean
    exact = dict(clean.groupBy("Make").agg(F.countDistinct("VIN")).collect())
    got = dict(queries.approx_distinct_vins_by_make(spark, d).collect())
    assert set(got) == set(exact)
    for make, n in exact.items():
        assert abs(got[make] - n) <= 0.1 * n


def test_approx_quantiles_rank_bounds(spark, d):
    rows = warehouse_for(spark, d).joined(dimVehicle=["Make"]).filter(F.col("ElectricRange").isNotNull())
    values = {}
    for make, r in rows.select("Make", "ElectricRange").collect():
        values.setdefault(make, []).append(r)
    got = {r.Make: r for r in queries.approx_range_quantiles_by_make(spark, d).collect()}
    assert set(got) == set(values)
    for make, vs in values.items():
        n = len(vs)
        for q, v in ((0.5, got[make].ApproxMedianRange), (0.9, got[make].ApproxP90Range)):
            assert v in vs
            assert sum(x < v for x in vs) / n <= q + 0.01
            assert sum(x <= v for x in vs) / n >= q - 0.01


def test_heavy_hitters_bounds(spark, d):
    rows = warehouse_for(spark, d).joined(dimLocation=["City", "County", "State"])
    items = [tuple(r) for r in rows.select("City", "County", "State").collect()]
    n = len(items)
    exact = Counter(items)
    got = {(r.City, r.County, r.State): r.EstimatedRows for r in queries.approx_heavy_hitter_locations(spark, d).collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n


def test_misra_gries_on_skewed_partitions(spark):
    # Made-up skewed column: one value holds a third of the rows.
    df = spark.range(0, 30000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("k")
    )
    got = {r.k: r.EstimatedRows for r in sketches.heavy_hitters(df, ["k"], 30000, support=0.01, error=0.001).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 10000) <= 30


def test_sample_is_repeatable_and_close(spark, d):
    a = sorted(tuple(r) for r in queries.sampled_make_counts(spark, d).collect())
    b = sorted(tuple(r) for r in queries.sampled_make_counts(spark, d).collect())
    assert a == b
    df = spark.range(0, 200000)
    kept = sketches.bernoulli_sample(df, "id", 0.01, 42).count()
    assert 1700 <= kept <= 2300


def test_eligibility_classifier_accuracy(spark, d):
    out = queries.eligibility_classifier(spark, d)
    rows = out.collect()
    assert rows and all(r.DOLVehicleID % 5 == 0 for r in rows)
    assert sum(r.ActualLabel == r.PredictedLabel for r in rows) / len(rows) >= 0.95


def test_range_imputation_error(spark, d):
    out = queries.range_imputation(spark, d)
    hold = [r for r in out.collect() if r.Role == "holdout"]
    mae = sum(abs(r.PredictedRange - r.ActualRange) for r in hold) / len(hold)
    assert mae <= 0.15 * (sum(r.ActualRange for r in hold) / len(hold))
    assert out.filter(F.col("PredictedRange") <= 0).count() == 0


def test_service_components_match_union_find(spark, d):
    from voltmart.functions.text import provider_names
    from voltmart.operators.cleaning import keep_condition, staged_registrations
    from voltmart.sources.tables import read_registrations

    staged = staged_registrations(read_registrations(spark, d), keep=("electric_utility",)).filter(keep_condition())
    lists = [r[0] for r in staged.select(provider_names("electric_utility")).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in lists:
        for nm in names:
            find(nm)
        for nm in names[1:]:
            ra, rb = find(names[0]), find(nm)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for nm in parent:
        groups.setdefault(find(nm), []).append(nm)
    expect = {nm: (min(g), len(g)) for g in groups.values() for nm in g}
    got = {r.ProviderName: (r.ComponentId, r.ComponentSize) for r in queries.utility_service_components(spark, d).collect()}
    assert got == expect


def test_location_clusters_cover_every_usable_point(spark, d):
    from voltmart.operators.cleaning import keep_condition, staged_registrations
    from voltmart.operators.geo import with_point
    from voltmart.sources.tables import read_registrations

    staged = staged_registrations(read_registrations(spark, d), keep=("vehicle_location",)).filter(keep_condition())
    usable = with_point(staged).filter(F.col("longitude").isNotNull()).count()
    regions = queries.location_clusters(spark, d).collect()
    assert len(regions) == 8
    assert sum(r.Registrations for r in regions) == usable
    for r in regions:
        assert r.MinLongitude <= r.CenterLongitude <= r.MaxLongitude
        assert r.MinLatitude <= r.CenterLatitude <= r.MaxLatitude
