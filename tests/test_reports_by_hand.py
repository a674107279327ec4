"""Reports on eight made-up registrations, against results worked out by hand."""

from __future__ import annotations

import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from voltmart.operators import quality, reports
from voltmart.plans.warehouse import build_warehouse
from voltmart.schemas import BEV_NAME, CAFV_STATUSES, RAW_COLUMNS, RAW_REGISTRATION
from voltmart.sources.tables import SOURCE_FILE, SOURCE_ROW

PHEV = "plug-in hybrid"
SEATTLE, KENT = ("King", "Seattle", "WA", 98101), ("King", "Kent", "WA", 98030)
VANCOUVER, SAN_DIEGO = ("Clark", "Vancouver", "WA", 98660), ("San Diego", "San Diego", "CA", 92101)

# place, model year, make, model, type, range, base price, utilities, district, VIN prefix
ROWS = [
    (SEATTLE, 2019, "ACME", "ONE", BEV_NAME, 100, 30_000, "A POWER", 43.0, "AAAAA00001"),
    (SEATTLE, 2020, "ACME", "ONE", BEV_NAME, 201, 40_001, "A POWER||B LIGHT", 43.0, "AAAAA00001"),
    (SEATTLE, 2020, "ACME", "TWO", BEV_NAME, 0, 0, "B LIGHT||A POWER", 43.0, "AAAAA00001"),
    (KENT, 2020, "ACME", "TWO", PHEV, 20, 0, "B LIGHT", 43.0, "BBBBB00001"),
    (VANCOUVER, 2022, "ACME", "SIX", BEV_NAME, None, 0, "A POWER", 43.0, "CCCCC00001"),
    (VANCOUVER, 2020, "ZETA", "ONE", PHEV, 31, 0, None, 43.0, "DDDDD00001"),
    (SAN_DIEGO, 2020, "ZETA", "ONE", PHEV, 30, 50_000, None, None, "DDDDD00001"),
    (KENT, 2020, "ACME", "TEN", PHEV, 25, 0, "B LIGHT", 43.0, "EEEEE00001"),
]


@pytest.fixture(scope="module")
def wh(spark):
    rows = []
    for i, ((county, city, state, postal), year, make, model, kind, miles, price, utility, district, vin) in enumerate(ROWS, start=1):
        record = dict(
            vin=vin, county=county, city=city, state=state, postal_code=postal, model_year=year, make=make, model=model,
            ev_type=kind, cafv_eligibility=CAFV_STATUSES[0][1], electric_range=miles, base_msrp=price, legislative_district=district,
            dol_vehicle_id=i, vehicle_location="POINT (-122.3 47.6)", electric_utility=utility, census_tract=53033000100,
        )
        rows.append(tuple(record[c] for c in RAW_COLUMNS))
    raw = spark.createDataFrame(rows, RAW_REGISTRATION).select(
        "*", F.lit("made_up.parquet").alias(SOURCE_FILE), F.monotonically_increasing_id().alias(SOURCE_ROW)
    )
    return build_warehouse(spark, raw, posixpath.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warehouse"))


MODELS = [
    ("ACME", "ONE", 2, 100, 201, 150, 0), ("ACME", "TWO", 2, 0, 20, 10, 1), ("ACME", "SIX", 1, None, None, None, 0),
    ("ACME", "TEN", 1, 25, 25, 25, 0), ("ZETA", "ONE", 2, 30, 31, 30, 0),
]

#: Report: the columns to compare and the expected rows.
EXPECTED = {
    "registrations_by_county": (
        "County State Registrations AvgElectricRange BEVCount PHEVCount",
        [("King", "WA", 5, 69, 3, 2), ("Clark", "WA", 2, 31, 1, 1), ("San Diego", "CA", 1, 30, 0, 1)],
    ),
    "registrations_by_location": (
        "City County State Registrations BEVCount PHEVCount",
        [("Seattle", "King", "WA", 3, 3, 0), ("Kent", "King", "WA", 2, 0, 2), ("Vancouver", "Clark", "WA", 2, 1, 1),
         ("San Diego", "San Diego", "CA", 1, 0, 1)],
    ),
    "out_of_state_registrations": ("State Registrations BEVCount PHEVCount", [("CA", 1, 0, 1)]),
    "registrations_by_legislative_district": (
        "LegislativeDistrict Registrations AvgElectricRange BEVCount PHEVCount", [("43", 7, 62, 4, 3), (None, 1, 30, 0, 1)],
    ),
    "msrp_summary_by_make": (
        "Make PricedRegistrations MinMSRP MaxMSRP AvgMSRP", [("ACME", 2, 30_000, 40_001, 35_000), ("ZETA", 1, 50_000, 50_000, 50_000)],
    ),
    "zero_range_share_by_year": (
        "ModelYear EVTypeCode Registrations ZeroRangeRows NullRangeRows ZeroRangeShare",
        [(2019, "BEV", 1, 0, 0, 0.0), (2020, "BEV", 2, 1, 0, 0.5), (2020, "PHEV", 4, 0, 0, 0.0), (2022, "BEV", 1, 0, 1, 0.0)],
    ),
    "model_range_stats": ("Make Model Registrations MinElectricRange MaxElectricRange AvgElectricRange ZeroRangeRows", MODELS),
    "top_models_per_make": (
        "Make Model Registrations RankInMake", [("ACME", "ONE", 2, 1), ("ACME", "TWO", 2, 2), ("ACME", "SIX", 1, 3), ("ZETA", "ONE", 2, 1)],
    ),
    # No ACME of 2021: the growth of 2022 has nothing to compare with.
    "make_yearly_growth": (
        "Make ModelYear Registrations PrevYearRegistrations GrowthRate",
        [("ACME", 2019, 1, 0, None), ("ACME", 2020, 4, 1, 3.0), ("ACME", 2022, 1, 0, None), ("ZETA", 2020, 2, 0, None)],
    ),
    "cumulative_registrations_by_type": (
        "EVTypeCode ModelYear Registrations CumulativeRegistrations",
        [("BEV", 2019, 1, 1), ("BEV", 2020, 2, 3), ("BEV", 2022, 1, 4), ("PHEV", 2020, 4, 4)],
    ),
    "city_rank_within_county": (
        "County City Registrations RankInCounty CountyShare",
        [("King", "Seattle", 3, 1, 0.6), ("King", "Kent", 2, 2, 0.4), ("Clark", "Vancouver", 2, 1, 1.0), ("San Diego", "San Diego", 1, 1, 1.0)],
    ),
    "make_share_by_county": (
        "County Make Registrations ShareOfCounty",
        [("King", "ACME", 5, 1.0), ("Clark", "ACME", 1, 0.5), ("Clark", "ZETA", 1, 0.5), ("San Diego", "ZETA", 1, 1.0)],
    ),
    "utility_share_by_county": (
        "County UtilityLabel Registrations ShareOfCounty",
        [("King", "A POWER", 2, 0.4), ("King", "B LIGHT", 3, 0.6), ("Clark", "A POWER", 1, 0.5), ("Clark", "Unknown", 1, 0.5),
         ("San Diego", "Unknown", 1, 1.0)],
    ),
    "range_rollup_make_model": (
        "Level Make Model Registrations AvgElectricRange",
        [(0, make, model, n, mean) for make, model, n, _, _, mean, _ in MODELS]
        + [(1, "ACME", None, 6, 69), (1, "ZETA", None, 2, 30), (2, None, None, 8, 58)],
    ),
    "make_model_rollup_by_year": (
        "Level Make Model ModelYear Registrations AvgElectricRange",
        [(0, "ACME", "ONE", 2019, 1, 100), (0, "ACME", "ONE", 2020, 1, 201), (0, "ACME", "TWO", 2020, 2, 10),
         (0, "ACME", "SIX", 2022, 1, None), (0, "ACME", "TEN", 2020, 1, 25), (0, "ZETA", "ONE", 2020, 2, 30)]
        + [(1, make, model, None, n, mean) for make, model, n, _, _, mean, _ in MODELS]
        + [(2, "ACME", None, None, 6, 69), (2, "ZETA", None, None, 2, 30), (3, None, None, None, 8, 58)],
    ),
    "range_percentiles_by_type_year": (
        "EVTypeCode ModelYear RangeCount MedianRange P90Range",
        [("BEV", 2019, 1, 100, 100), ("BEV", 2020, 2, 0, 201), ("BEV", 2022, 0, None, None), ("PHEV", 2020, 4, 25, 31)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(wh, name):
    columns, expected = EXPECTED[name]
    got = getattr(reports, name)(wh).select(*columns.split()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_cube_counts_every_row_once_for_each_choice_of_columns(wh):
    rows = reports.type_era_state_cube(wh).collect()
    totals = {g: sum(r.Registrations for r in rows if r.GroupingId == g) for g in range(8)}
    assert totals == dict.fromkeys(range(8), 8)
    assert {r.EVTypeCode: r.Registrations for r in rows if r.GroupingId == 3} == {"BEV": 4, "PHEV": 4}
    assert {r.StateLabel: r.Registrations for r in rows if r.GroupingId == 6}["Washington"] == 7


def test_vin_prefix_conflicts(wh):
    assert [tuple(r) for r in quality.vin_prefix_conflicts(wh.clean).select("VIN", "DistinctMakeModels", "Rows").collect()] == [("AAAAA00001", 2, 3)]
