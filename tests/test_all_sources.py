"""The six reports over several sources, with made-up records."""

import datetime as dt
from collections import Counter

from voltmart.plans.all_sources import reports_of
from voltmart.schemas import PREPARED, PREPARED_COLUMNS, REGISTRATION_CHANGE


def staged(spark, rows):
    same = dict(
        VIN="V", County="Kellam", City="Fox", State="WA", PostalCode=98001, ModelYear=2020, Model="M", ElectricRange=10,
        ElectricVehicleType="battery", CAFVEligibility=None, BaseMSRP=0, LegislativeDistrict="1", ElectricUtility="PUD",
    )
    return spark.createDataFrame([tuple({**same, "DOLVehicleID": i, "Make": make}[c] for c in PREPARED_COLUMNS) for i, make in rows], PREPARED)


def change(number, vehicle, kind, day, make=None):
    at = dt.datetime(2024, 1, day)
    record = {} if kind == "retire" else dict(
        vin="V", county="Kellam", city="Fox", state="WA", postal_code=98001, model_year=2020, make=make, model="M", ev_type="battery", electric_range=30
    )
    known = dict(change_id=number, dol_vehicle_id=vehicle, change_kind=kind, effective_at=at, received_at=at, **record)
    return tuple(known.get(f.name) for f in REGISTRATION_CHANGE.fields)


def test_last_change_replaces_records_of_every_source(spark, tmp_path):
    sources = [[(1, "A"), (1, "A"), (2, "A"), (None, "A")], [(2, "B"), (3, "B"), (4, "B"), (4, "B")]]
    feed = [
        change(1, 2, "update", 3, "C"), change(2, 2, "retire", 2), change(3, 3, "retire", 4), change(3, 3, "retire", 4),
        change(4, 5, "new", 1, "D"), change(5, 6, "new", 1, "D"), change(6, 6, "retire", 1),
    ]
    feed = spark.createDataFrame(feed, REGISTRATION_CHANGE)
    wanted = Counter({"A": 3, "B": 2, "C": 1, "D": 1})
    for turn, order in enumerate((sources, sources[::-1])):
        found = reports_of(spark, [staged(spark, s) for s in order], feed, str(tmp_path / f"{turn}")).collect()
        makes = [r for r in found if r.Report == "registrations_by_make"]
        assert {r.Group1: r.Registrations for r in makes} == wanted and [r.Rank for r in makes] == [1, 2, 3, 4]
        assert {r.Group1: r.MaxElectricRange for r in makes} == {"A": 10, "B": 10, "C": 30, "D": 30}
        (county,) = [r for r in found if r.Report == "top_counties"]
        assert county[2:] == ("Kellam", "WA", None, 7, 15, None, 7, 0)
        assert len({r.Report for r in found}) == 5  # no record tells its eligibility
    lines = spark.read.text(str(tmp_path / "0/reports/registrations_by_make/*")).collect()
    assert [r.value for r in lines] == ["A,3,10,10", "B,2,10,10", "C,1,30,30", "D,1,30,30"]
