"""Each check finds a planted fault and reports zero on clean input."""

from __future__ import annotations

from voltmart.operators import quality


def test_primary_key_faults(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,), (3,), (3,)], "k int")
    r = quality.check_primary_key(df, "t", "k").first()
    assert (r.NullKeys, r.DuplicateKeys) == (1, 2)
    ok = quality.check_primary_key(spark.range(1, 50).withColumnRenamed("id", "k"), "t", "k").first()
    assert (ok.NullKeys, ok.DuplicateKeys) == (0, 0)


def test_foreign_key_faults(spark):
    fact = spark.createDataFrame([(1,), (2,), (9,), (None,), (9,)], "VehicleKey int")
    dim = spark.createDataFrame([(1,), (2,)], "VehicleKey int")
    r = quality.check_foreign_keys(fact, [("VehicleKey", dim, "VehicleKey")], {"VehicleKey": 2}).first()
    assert (r.OrphanRows, r.NullRows) == (2, 1)


def test_column_limits(spark):
    # Made-up values: an 11-character VIN, a 10-character one, a null.
    df = spark.createDataFrame([("ABCDEFGHIJK",), ("ABCDEFGHIJ",), (None,), ("ÅBCDEFGHIJ",)], "VIN string")
    r = quality.check_column_limits(df, "staging", [("VIN", 10)]).first()
    assert (r.TableName, r.ColumnName, r.MaxLength, r.RowsOverLimit) == ("staging", "VIN", 10, 1)


def test_delimiter_audit_counts_commas(spark):
    df = spark.createDataFrame([("Seattle, North", "x"), ("Tacoma", ""), ("a,b", None)], "City string, Make string")
    got = dict(quality.delimiter_audit(df, ["City", "Make"]).collect())
    assert got == {"City": 2, "Make": 0}


def test_duplicate_audit_tells_repeats_from_versions(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (1, "b", None), (2, "a", 1.0), (3, "a", 1.0), (3, "a", 1.0)],
        "dol_vehicle_id long, city string, d double",
    )
    got = {r.dol_vehicle_id: (r.Rows, r.DistinctVersions, r.ExactRepeats) for r in quality.duplicate_registration_audit(df).collect()}
    assert got == {1: (3, 2, 1), 3: (2, 1, 1)}


def test_make_name_variants(spark):
    df = spark.createDataFrame([("Voltara",), ("VOLTARA",), ("VOLTARA",), ("Volt\u3000ara",), ("ZETA",)], "Make string")
    got = sorted(tuple(r) for r in quality.make_name_variants(df).collect())
    assert got == [("VOLTARA", "VOLTARA", 2), ("VOLTARA", "Voltara", 1)]
    df2 = spark.createDataFrame([("Ab c",), ("AB\tC",), ("ab  c ",)], "Make string")
    assert {r.NormalizedMake for r in quality.make_name_variants(df2).collect()} == {"AB C"}
    assert quality.make_name_variants(df2).count() == 3
