"""The warehouse and reports on fourteen hand-made records with known answers.

All records are made up for the test. Each changes one thing from a base row;
the expected values were worked out by hand from the cleaning and lookup rules.
"""

from __future__ import annotations

import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from voltmart.operators import reports, reshape
from voltmart.plans.warehouse import build_warehouse
from voltmart.schemas import BEV_NAME, CAFV_STATUSES, RAW_COLUMNS, RAW_REGISTRATION
from voltmart.sources.tables import SOURCE_FILE, SOURCE_ROW

ELIGIBLE, NOT_ELIGIBLE, UNKNOWN = (t for _, t, _, _ in CAFV_STATUSES)
EARLY = "Early Adoption (2000-2010)"
MASS = "Mass Market (2020-2023)"

BASE = dict(
    vin="AAAAA00001", county="King", city="Seattle", state="WA", postal_code=98101, model_year=2020,
    make="ACME", model="ONE", ev_type=BEV_NAME, cafv_eligibility=ELIGIBLE, electric_range=200,
    base_msrp=0, legislative_district=43.0, dol_vehicle_id=0, vehicle_location="POINT (-122.3 47.6)",
    electric_utility="NORTH POWER", census_tract=53033000100,
)

CHANGES = [
    {},
    {"electric_range": 201, "electric_utility": "NORTH POWER||SOUTH POWER"},
    {"electric_range": 0, "cafv_eligibility": UNKNOWN, "electric_utility": "NORTH POWER, INC|X"},
    {"county": " King ", "electric_range": None, "legislative_district": None, "electric_utility": None},
    {"model_year": 2010, "ev_type": "plug-in hybrid", "cafv_eligibility": NOT_ELIGIBLE, "electric_range": 21,
     "electric_utility": "|X"},
    {"model_year": 2000, "state": "BC", "make": "ZETA", "electric_range": 56},
    {"model_year": 2023, "make": "ZETA", "cafv_eligibility": "Pending review", "electric_range": 101},
    {"postal_code": None},
    {"model_year": 1999},
    {"model_year": 2024},
    {"model": None},
    {"make": "   "},
    {"state": None},
    {"ev_type": "Fuel Cell"},
]


@pytest.fixture(scope="module")
def wh(spark):
    rows = []
    for i, change in enumerate(CHANGES, start=1):
        r = {**BASE, **change, "dol_vehicle_id": i}
        rows.append(tuple(r[c] for c in RAW_COLUMNS))
    raw = spark.createDataFrame(rows, RAW_REGISTRATION).select(
        "*", F.lit("edge.parquet").alias(SOURCE_FILE), F.monotonically_increasing_id().alias(SOURCE_ROW)
    )
    root = posixpath.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warehouse")
    return build_warehouse(spark, raw, root)


def tuples(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_row_counts(wh):
    assert wh.rows["EVClean"] == 8
    assert wh.rows["factEVRegistration"] == 7
    assert wh.star().count() == 6
    assert (wh.rows["dimVehicle"], wh.rows["dimLocation"], wh.rows["dimUtility"], wh.rows["dimDate"]) == (2, 3, 2, 4)


def test_clean_rows_are_trimmed_and_keyed(wh):
    clean = wh.clean
    assert sorted(r[0] for r in clean.select("CleanID").collect()) == list(range(1, 9))
    row4 = clean.filter(F.col("DOLVehicleID") == 4).first()
    assert row4["County"] == "King" and row4["ElectricUtilityClean"] == "" and row4["LegislativeDistrict"] is None
    row1 = clean.filter(F.col("DOLVehicleID") == 1).first()
    assert row1["LegislativeDistrict"] == "43" and row1["ModelYearDateKey"] == 20200101


def test_registrations_by_make(wh):
    got = tuples(reports.registrations_by_make(wh), ["Make", "Registrations", "AvgElectricRange", "MaxElectricRange"])
    assert got == [("ACME", 5, 105, 201), ("ZETA", 2, 78, 101)]


def test_bev_phev_by_year(wh):
    got = tuples(reports.bev_phev_by_year(wh), ["ModelYear", "EVEra", "EVTypeCode", "Registrations", "AvgElectricRange"])
    assert got == [
        (2000, EARLY, "BEV", 1, 56),
        (2010, EARLY, "PHEV", 1, 21),
        (2020, MASS, "BEV", 4, 133),
        (2023, MASS, "BEV", 1, 101),
    ]


def test_top_counties(wh):
    got = tuples(reports.top_counties(wh), ["County", "State", "Registrations", "AvgElectricRange", "BEVCount", "PHEVCount"])
    assert got == [("King", "BC", 1, 56, 1, 0), ("King", "WA", 6, 104, 5, 1)]


def test_cafv_eligibility(wh):
    got = tuples(
        reports.cafv_eligibility_summary(wh), ["EVTypeCode", "CAFVShortLabel", "IsEligible", "Registrations", "AvgElectricRange"]
    )
    assert got == [("BEV", "Eligible", "yes", 4, 152), ("BEV", "Unknown", "unknown", 1, 0), ("PHEV", "Not Eligible", "no", 1, 21)]


def test_top_utilities(wh):
    got = tuples(reports.top_utilities(wh), ["UtilityLabel", "Registrations", "AvgElectricRange", "BEVCount", "PHEVCount"])
    assert got == [("NORTH POWER", 5, 111, 5, 0), ("Unknown", 2, 21, 1, 1)]


def test_adoption_by_era_and_rollup(wh):
    by_era = reports.adoption_by_era(wh)
    got = tuples(by_era, ["EVEra", "Decade", "Registrations", "AvgElectricRange", "BEVCount", "PHEVCount"])
    assert got == [(EARLY, "2000s", 1, 56, 1, 0), (EARLY, "2010s", 1, 21, 0, 1), (MASS, "2020s", 5, 125, 5, 0)]
    rolled = tuples(reshape.era_rollup(by_era), ["EVEra", "Registrations", "AvgElectricRange", "BEVCount", "PHEVCount"])
    # 38.5 rounds half to even.
    assert rolled == [(EARLY, 2, 38, 1, 1), (MASS, 5, 125, 5, 0)]


def test_rollup_rounds_half_to_even_on_real_averages(spark):
    rows = spark.createDataFrame(
        [(EARLY, "2000s", 59, 166, 59, 0), (EARLY, "2010s", 147, 245, 100, 47)],
        "EVEra string, Decade string, Registrations bigint, AvgElectricRange bigint, BEVCount bigint, PHEVCount bigint",
    )
    assert reshape.era_rollup(rows).first()["AvgElectricRange"] == 206
