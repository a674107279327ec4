"""Dimensions and star view on a handful of records with known answers.

The clean records are made up for the test.
"""

from __future__ import annotations

from voltmart.operators.dimensions import dim_date, dim_location, dim_utility, dim_vehicle

CLEAN = "Make string, Model string, City string, County string, State string, PostalCode int, ElectricUtilityClean string, ModelYear int, ModelYearDateKey int"
ROWS = [
    ("ACME", "ONE", "Seattle", "King", "WA", 98101, "NORTH POWER", 2010, 20100101),
    ("ACME", "ONE", "Seattle", "King", "WA", 98101, "", 2011, 20110101),
    ("ACME", "TWO", "Salem", "Marion", "or", 97301, "NORTH POWER", 2016, 20160101),
    ("ZETA", "ONE", "Surrey", "Metro", "BC", None, "", 2023, 20230101),
]


def members(df, key):
    rows = df.collect()
    assert sorted(r[key] for r in rows) == list(range(1, len(rows) + 1))
    return sorted(tuple(v for c, v in r.asDict().items() if c != key) for r in rows)


def test_dimension_members(spark):
    clean = spark.createDataFrame(ROWS, CLEAN)
    assert members(dim_vehicle(clean), "VehicleKey") == [
        ("ACME", "ONE", "ACME ONE"), ("ACME", "TWO", "ACME TWO"), ("ZETA", "ONE", "ZETA ONE")
    ]
    assert members(dim_utility(clean), "UtilityKey") == [("NORTH POWER", "NORTH POWER"), ("Unknown", "Unknown")]
    assert members(dim_location(clean), "LocationKey") == [
        ("Salem", "Marion", "or", 97301, "Oregon"),
        ("Seattle", "King", "WA", 98101, "Washington"),
        ("Surrey", "Metro", "BC", None, "BC"),
    ]


def test_model_year_labels(spark):
    assert sorted(map(tuple, dim_date(spark.createDataFrame(ROWS, CLEAN)).collect())) == [
        (20100101, 2010, "2010s", "Early Adoption (2000-2010)"),
        (20110101, 2011, "2010s", "Growth Phase (2011-2015)"),
        (20160101, 2016, "2010s", "Mainstream Entry (2016-2019)"),
        (20230101, 2023, "2020s", "Mass Market (2020-2023)"),
    ]
