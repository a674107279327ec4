"""Column functions on hand-made values."""

from __future__ import annotations


from voltmart.functions import keys, text


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_first_provider(spark):
    cases = {
        "NORTH POWER": "NORTH POWER",
        "NORTH POWER||SOUTH POWER": "NORTH POWER",
        "NORTH POWER, INC|X": "NORTH POWER",
        "|X": "",
        "\u3000 NORTH\u00a0POWER \t|X": "NORTH\u00a0POWER",
        None: "",
    }
    for value, expect in cases.items():
        assert one(spark, text.first_provider("v"), value) == expect, value


def test_provider_names(spark):
    got = one(spark, text.provider_names("v"), " A, INC | B ||A|\u2003C\u2003| ")
    assert got == ["A", "B", "C"]
    assert one(spark, text.provider_names("v"), None) == []


def test_blank_and_unknown(spark):
    assert one(spark, text.is_blank("v"), "   ") is True
    assert one(spark, text.is_blank("v"), "\t") is False
    assert one(spark, text.default_unknown("v"), "") == "Unknown"
    assert one(spark, text.empty_to_null("v"), "") is None
    assert one(spark, text.empty_to_null("v"), " ") == " "


def test_keys_and_labels(spark):
    assert one(spark, keys.year_date_key("v"), 2020, "v int") == 20200101
    assert one(spark, keys.decade_label("v"), 2017, "v int") == "2010s"
    assert one(spark, keys.era_label("v"), 2010, "v int") == "Early Adoption (2000-2010)"
    assert one(spark, keys.era_label("v"), 2024, "v int") is None
    assert one(spark, keys.state_label("v"), "wa") == "Washington"
    assert one(spark, keys.state_label("v"), "BC") == "BC"
    assert one(spark, keys.cafv_key("v"), "clean alternative fuel vehicle eligible") == 1
    assert one(spark, keys.cafv_key("v"), "Pending review") is None
    assert one(spark, keys.canonical_ev_type("v"), "plug-in hybrid") == "Plug-in Hybrid Electric Vehicle (PHEV)"


def test_truncated_average(spark):
    df = spark.createDataFrame([(1, 5), (1, 0), (1, None), (2, None), (3, -7), (3, 0)], "g int, v int")
    got = {r.g: r.a for r in df.groupBy("g").agg(keys.truncated_avg("v").alias("a")).collect()}
    assert got == {1: 2, 2: None, 3: -3}
