"""Explained shares on a few rows worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltmart.operators.associations import explained_shares


def test_shares_of_variance_between_groups(spark):
    rows = spark.createDataFrame(
        [("a", "x", 1, 5), ("a", "y", 3, 5), (None, "x", 5, None), (None, "y", 7, 5), (None, "y", None, 5)], "g string, h string, v int, same int"
    )
    groups = {"g": ["g"], "both": ["g", "h"], "h": ["h"]}
    got = {r.Characteristic: r for r in explained_shares(rows, groups, {"V": F.col("v"), "Same": F.col("same")}).collect()}
    # Mean 4, squared differences 9 + 1 + 1 + 9 = 20; by g the means are 2 and 6 (16), by h 3 and 5 (4).
    assert {n: r.Groups for n, r in got.items()} == {"g": 2, "both": 4, "h": 2}
    assert (got["g"].V, got["both"].V, got["h"].V) == pytest.approx((0.8, 1.0, 0.2))
    assert all(r.Same is None for r in got.values())


def test_no_rows_give_no_shares(spark):
    rows = spark.createDataFrame([], "g string, v int")
    assert [tuple(r) for r in explained_shares(rows, {"g": ["g"]}, {"V": F.col("v")}).collect()] == [("g", 0, None)]
