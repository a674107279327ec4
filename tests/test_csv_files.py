"""Round trips through real CSV files: raw read, load-ready write, staging load."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from voltmart.operators.cleaning import prepare_registrations, staging_rows
from voltmart.schemas import CSV_HEADER_NAMES, PREPARED_COLUMNS, PREPARED_TEXT_COLUMNS
from voltmart.sources import csv_files
from voltmart.sources.tables import read_registrations


def test_positional_rename_and_drop(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert csv_files.drop_columns(df, ["b", "zz"]).columns == ["a", "c"]
    assert csv_files.rename_positional(df, ["x", "y", "z"]).columns == ["x", "y", "z"]
    with pytest.raises(ValueError):
        csv_files.rename_positional(df, ["x", "y"])


def test_raw_csv_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "raw.csv")
    # Made-up raw file: a quoted comma, missing tokens and a district written as 43.0.
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(f'"{h}"' if "," in h else h for h in CSV_HEADER_NAMES) + "\n")
        f.write('AB1,King,"Seattle, North",WA,98101,2020,ACME,ONE,Battery Electric Vehicle (BEV),N/A,200,0,43.0,7,'
                'POINT (-122.3 47.6),"NORTH POWER|X",53033000100\n')
        f.write("AB2,King,Seattle,WA,NA,2020,ACME,ONE,Battery Electric Vehicle (BEV),,,0,,8,,,\n")
    rows = {r.vin: r for r in csv_files.read_raw_csv(spark, path).collect()}
    assert rows["AB1"].city == "Seattle, North" and rows["AB1"].cafv_eligibility is None
    assert rows["AB1"].legislative_district == 43.0 and rows["AB1"].census_tract == 53033000100
    assert rows["AB2"].postal_code is None and rows["AB2"].electric_range is None


def test_prepared_csv_round_trip_restores_nulls(spark):
    prepared = prepare_registrations(read_registrations(spark, data_dir("sf0.01")))
    no_commas = prepared.filter(~F.col("City").contains(","))
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "prepared")
    csv_files.write_prepared_csv(no_commas, folder)
    loaded = csv_files.load_staging_csv(spark, folder)
    expected = staging_rows(no_commas)
    assert loaded.columns == PREPARED_COLUMNS
    diff = expected.exceptAll(loaded).count() + loaded.exceptAll(expected).count()
    assert diff == 0
    assert loaded.filter(F.col("State").isNull()).count() == prepared.filter(F.col("State") == "").count()
    assert set(PREPARED_TEXT_COLUMNS) <= set(loaded.columns)


def test_report_round_trip_equals_report(spark):
    from voltmart.plans import queries

    d = data_dir("sf0.01")
    back = queries.report_csv_roundtrip(spark, d)
    report = queries.registrations_by_make(spark, d)
    assert back.columns == report.columns
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in report.collect())
    written = dict(queries.export_reports(spark, d).collect())
    assert written["top_counties"] == queries.top_counties(spark, d).count()


def test_report_reader_tolerates_bom_and_crlf(spark):
    from pyspark.sql import types as T

    from voltmart.sources.report_csv import read_report

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up report file with a byte-order mark, CRLF line ends and a null average.
    with open(os.path.join(folder, "r.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffACME,5,105,201\r\n\"ZETA, INC\",2,,101\r\n")
    schema = T.StructType.fromDDL("Make string, Registrations bigint, AvgElectricRange bigint, MaxElectricRange int")
    rows = [tuple(r) for r in read_report(spark, folder, schema).orderBy("Rank").collect()]
    assert rows == [(1, "ACME", 5, 105, 201), (2, "ZETA, INC", 2, None, 101)]
