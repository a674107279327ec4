"""Parsing delivered CSV lines: quoting, missing tokens, quarantine and the audit law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from voltmart.operators.cleaning import clean_rows, staging_rows, staged_registrations
from voltmart.schemas import RAW_COLUMNS, RAW_REGISTRATION
from voltmart.sources import delivered_csv as dc
from voltmart.sources.tables import read_csv_lines

HEADER = dc.HEADER_TEXT
# Made-up records for the test, in delivered column order.
GOOD = ('AB12345678,King,"Seattle, North",WA,98101,2020,ACME,"ONE ""X""",Battery Electric Vehicle (BEV),'
        'Clean Alternative Fuel Vehicle Eligible,200,0,43.0,7,POINT (-122.3 47.6),"NORTH POWER, INC|SOUTH",53033000100')
MISSING = "AB12345679,King,Seattle,NA,98101,2020,ACME,ONE,Battery Electric Vehicle (BEV),N/A,,0,43,8,,null,53033000100"
LINES = [
    ("f1.csv", 1, "\ufeff" + HEADER),
    ("f1.csv", 2, GOOD + "\r"),
    ("f1.csv", 3, ""),
    ("f1.csv", 4, "\r"),
    ("f1.csv", 5, MISSING),
    ("f1.csv", 6, HEADER),
    ("f1.csv", 7, GOOD[:40]),
    ("f1.csv", 8, GOOD + ",extra"),
    ("f1.csv", 9, GOOD.replace(",2020,", ",20x0,")),
    ("f1.csv", 10, GOOD.replace(",43.0,", ",forty,")),
    ("f2.csv", 1, HEADER),
    ("f2.csv", 2, MISSING),
]


@pytest.fixture(scope="module")
def classified(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_number long, line string")
    return dc.classify_lines(lines)


def test_kinds(classified):
    kinds = dict(((r.file_name, r.line_number), r.kind) for r in classified.select("file_name", "line_number", "kind").collect())
    assert kinds[("f1.csv", 1)] == "header"
    assert kinds[("f1.csv", 2)] == "record"
    assert kinds[("f1.csv", 3)] == "blank" and kinds[("f1.csv", 4)] == "blank"
    assert kinds[("f1.csv", 5)] == "record"
    assert kinds[("f1.csv", 6)] == "repeated_header"
    assert kinds[("f1.csv", 7)] == "field_count" and kinds[("f1.csv", 8)] == "field_count"
    assert kinds[("f1.csv", 9)] == "bad_number" and kinds[("f1.csv", 10)] == "bad_number"


def test_record_values(classified):
    recs = {r.line_number: r for r in dc.prepared_records(classified).filter(F.col("file_name") == "f1.csv").collect()}
    good = recs[2]
    assert good.City == "Seattle, North" and good.Model == 'ONE "X"'
    assert good.ElectricUtility == "NORTH POWER" and good.LegislativeDistrict == "43" and good.DOLVehicleID == 7
    miss = recs[5]
    assert miss.State == "" and miss.CAFVEligibility == "" and miss.ElectricRange is None
    assert miss.ElectricUtility == "" and miss.LegislativeDistrict == "43"


def test_audit(classified):
    audit = {r.file_name: r for r in dc.delivery_audit(classified).collect()}
    f1 = audit["f1.csv"]
    assert (f1.Lines, f1.Records, f1.BlankLines, f1.QuarantinedLines) == (10, 2, 2, 5)
    assert f1.HasByteOrderMark and f1.CarriageReturnLines == 2
    assert not audit["f2.csv"].HasByteOrderMark


def test_audit_law_on_delivered_files(spark):
    audit = dc.delivery_audit(dc.classify_lines(read_csv_lines(spark, data_dir("sf0.01"))))
    for r in audit.collect():
        assert r.Lines == 1 + r.Records + r.BlankLines + r.QuarantinedLines


def test_csv_and_direct_paths_clean_alike(spark, classified):
    via_csv = clean_rows(staging_rows(dc.prepared_records(classified)), keep=("line_number",)).filter(
        F.col("line_number") == 2
    ).drop("line_number").first()
    raw = {c: None for c in RAW_COLUMNS}
    raw.update(vin="AB12345678", county="King", city="Seattle, North", state="WA", postal_code=98101,
               model_year=2020, make="ACME", model='ONE "X"', ev_type="Battery Electric Vehicle (BEV)",
               cafv_eligibility="Clean Alternative Fuel Vehicle Eligible", electric_range=200, base_msrp=0,
               legislative_district=43.0, dol_vehicle_id=7, vehicle_location="POINT (-122.3 47.6)",
               electric_utility="NORTH POWER, INC|SOUTH", census_tract=53033000100)
    df = spark.createDataFrame([tuple(raw[c] for c in RAW_COLUMNS)], RAW_REGISTRATION)
    direct = clean_rows(staged_registrations(df)).first()
    assert via_csv.asDict() == direct.asDict()


def test_stream_matches_batch_over_batches_and_restart(spark):
    import os
    import tempfile

    from voltmart.schemas import RAW_CSV_LINE
    from voltmart.streaming.csv_deliveries import run_csv_ingest

    lines = read_csv_lines(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ordered = lines.orderBy("file_name", "line_number").collect()
    third = len(ordered) // 3
    # A file's lines land in different batches.
    for i, chunk in enumerate([ordered[:third], ordered[third : 2 * third], ordered[2 * third :]]):
        spark.createDataFrame(chunk, RAW_CSV_LINE).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))

    def stream():
        return spark.readStream.schema(RAW_CSV_LINE).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true"
        ).parquet(folder)

    sink = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = run_csv_ingest(spark, stream(), sink)
    again = run_csv_ingest(spark, stream(), sink)
    batch = dc.prepared_records(dc.classify_lines(lines))
    assert again.count() == first.count() == batch.count()
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def _brute_force_records(rows):
    """Prepared records from lines by Python's csv module and the stated line rules."""
    import csv
    import re

    from voltmart.schemas import CSV_HEADER_NAMES, MISSING_TOKENS

    header = ",".join(CSV_HEADER_NAMES)
    whole = re.compile(r"^[+-]?[0-9]+$")
    number = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
    space = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
    out = {}
    for file_name, line_number, line in rows:
        text = line.rstrip("\r")
        if line_number == 1 or text == "" or text.lstrip("\ufeff") == header:
            continue
        if text.count('"') % 2:
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 17:
            continue
        fields = [None if f in MISSING_TOKENS else f for f in fields]
        ints = {4: 2**31, 5: 2**31, 10: 2**31, 11: 2**31, 13: 2**63}
        if any(fields[i] is not None and (not whole.match(fields[i]) or abs(int(fields[i])) >= lim) for i, lim in ints.items()):
            continue
        if fields[12] is not None and not number.match(fields[12]):
            continue
        kept = [f for i, f in enumerate(fields) if i not in (14, 16)]
        util = kept[14]
        first = "" if util is None else util.split("|")[0].split(",")[0].strip(space)
        district = "" if kept[12] is None else str(int(float(kept[12])))
        rec = []
        for i, v in enumerate(kept[:14]):
            if i in (4, 5, 10, 11, 13):
                rec.append(None if v is None else int(v))
            elif i == 12:
                rec.append(district)
            else:
                rec.append("" if v is None else v)
        out[(file_name, line_number)] = tuple(rec) + (first,)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_python_csv(spark, folder):
    lines = read_csv_lines(spark, data_dir(folder))
    expect = _brute_force_records([tuple(r) for r in lines.collect()])
    got = {(r[0], r[1]): tuple(r[2:]) for r in dc.prepared_records(dc.classify_lines(lines)).collect()}
    assert got.keys() == expect.keys()
    for k in expect:
        assert got[k] == expect[k], k
