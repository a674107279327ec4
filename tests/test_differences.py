import random
from collections import Counter

from voltmart.operators.differences import differing_rows
from voltmart.operators.hash_ranges import mark_ranges, pick


def test_differences_against_counting(spark):
    rng = random.Random(5)
    row = lambda: (rng.choice([None, "a", "b"]), rng.choice([None, "a", "b"]), rng.choice([None, 0, 1, 2]))
    before = [row() for _ in range(300)]
    after = before[40:] + [row() for _ in range(30)] + [(None, "only here", 1)] * 3
    schema = "x string, y string, z int"
    tables = [spark.createDataFrame(rows, schema) for rows in (before, after)]
    one, two = Counter(before), Counter(after)
    wanted = {(*r, one[r], two[r]) for r in one | two if one[r] != two[r]}
    assert {tuple(r) for r in differing_rows(*tables, levels=(2, 5)).collect()} == wanted
    assert {(*r[:3], r[4], r[3]) for r in differing_rows(*reversed(tables)).collect()} == wanted
    assert differing_rows(tables[0], tables[0]).isEmpty()
    # Nulls in other places are other rows.
    moved = [spark.createDataFrame([r], schema) for r in ((None, "a", 1), ("a", None, 1))]
    assert differing_rows(*moved).count() == 2


def test_rows_stay_in_place_until_differences_are_known(spark):
    # Made-up tables that differ in one row; no table is taken to be small enough to be sent whole.
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.range(5_000).selectExpr("id", "CAST(id AS string) AS name")
    spark.conf.set(limit, "-1")
    try:
        found = differing_rows(before, before.where("id != 77"))
        assert [tuple(r) for r in found.collect()] == [(77, "77", 1, 0)]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_ranges_pick_rows_and_the_rest(spark):
    rows = spark.range(1 << 14).withColumnRenamed("id", "_range")
    wanted = {0, 63, 64, 4095, 4096, 9_999}
    marks = mark_ranges(rows.where(rows["_range"].isin(wanted)))
    assert {r[0] for r in pick(rows, marks).collect()} == wanted
    assert {r[0] for r in pick(rows, marks, marked=False).collect()} == set(range(1 << 14)) - wanted
