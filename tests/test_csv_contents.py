"""Whole delivered CSV files: records split as Python's csv module does, and the way into a warehouse.

The records are made up for the test, some broken on purpose.
"""

from __future__ import annotations

import csv
import io
import os
import tempfile

from voltmart.plans import queries
from voltmart.schemas import BEV_NAME, CAFV_STATUSES, CSV_FILE, CSV_HEADER_NAMES
from voltmart.sources.delivered_csv import split_records


def record(vehicle, city="Seattle", model="ONE", utility="NORTH POWER||SOUTH", eligibility=CAFV_STATUSES[0][1]):
    return ["AAAAA00001", "King", city, "WA", "98101", "2020", "ACME", model, BEV_NAME, eligibility, "200", "0", "43.0", vehicle,
            "POINT (1 2)", utility, "53033000100"]


def written(rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO()
    csv.writer(out, lineterminator=end, quoting=quoting).writerows(rows)
    return out.getvalue()


def test_records_keep_quoted_line_feeds(spark):
    text = 'a,"b\nc"\n\x01a\x01,"\x01\n\x01b"\n"x""\ny"\r\nlast'
    rows = split_records(spark.createDataFrame([("f", text)], CSV_FILE)).orderBy("line_number").collect()
    assert [r.line for r in rows] == ['a,"b\nc"', '\x01a\x01,"\x01\n\x01b"', '"x""\ny"\r', "last"]
    assert [r.line_number for r in rows] == [1, 2, 3, 4]


def test_warehouse_from_files(spark):
    odd = [record("1"), record("2", city="Port\nHill, East"), record("3", model='VELOX "S"'), record("4", city="A\r\nB", eligibility="N/A"), record("5", utility="")]
    files = [
        ("plain.csv", written([CSV_HEADER_NAMES, *odd])),
        ("quoted.csv", "\ufeff" + written([CSV_HEADER_NAMES, *odd, CSV_HEADER_NAMES, ["broken"], []], "\r\n", csv.QUOTE_ALL)),
        ("header.csv", written([CSV_HEADER_NAMES]).rstrip("\n")),
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(files, CSV_FILE).write.parquet(os.path.join(folder, "csv_files.parquet"))
    expected = sorted(
        [(1, "Seattle", "ONE", "Eligible", "NORTH POWER"), (2, "Port\nHill, East", "ONE", "Eligible", "NORTH POWER"),
         (3, "Seattle", 'VELOX "S"', "Eligible", "NORTH POWER"), (4, "A\r\nB", "ONE", None, "NORTH POWER"), (5, "Seattle", "ONE", "Eligible", "Unknown")] * 2
    )
    for _ in range(2):  # a rerun replaces everything
        got = queries.warehouse_from_csv_files(spark, folder)
        assert sorted(tuple(r) for r in got.select("DOLVehicleID", "City", "Model", "CAFVShortLabel", "UtilityLabel").collect()) == expected
