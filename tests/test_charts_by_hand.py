"""Chart tables made from small made-up reports, against rows worked out by hand."""

from __future__ import annotations

from voltmart.operators import reshape


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_chart_makes_puts_the_longest_range_at_the_highest_count(spark):
    schema = "Rank int, Make string, Registrations bigint, AvgElectricRange bigint, MaxElectricRange int"
    by_make = spark.createDataFrame([(1, "ACME", 200, 50, 90), (2, "ZETA", 80, 100, 120), (3, "NOVA", 9, None, None), (4, "LAST", 1, 400, 400)], schema)
    assert rows(reshape.chart_makes(by_make, n=3)) == [(1, "ACME", 200, 50, 100.0), (2, "ZETA", 80, 100, 200.0), (3, "NOVA", 9, None, None)]
    flat = reshape.chart_makes(by_make.selectExpr("Rank", "Make", "Registrations", "0L AS AvgElectricRange", "MaxElectricRange"))
    assert {r.ScaledRange for r in flat.collect()} == {None}


def test_chart_counties_keeps_counties_of_one_name_apart(spark):
    counties = spark.createDataFrame([(1, "King", "WA", 5, 2), (2, "King", "BC", 1, 0)], "Rank int, County string, State string, BEVCount bigint, PHEVCount bigint")
    assert rows(reshape.chart_counties(counties)) == [(1, "King", "BEV", 5), (1, "King", "PHEV", 2), (2, "King", "BEV", 1), (2, "King", "PHEV", 0)]


def test_chart_cafv_labels_and_writes_out_counts(spark):
    cafv = spark.createDataFrame([(1, "BEV", "Eligible", 1_234_567), (2, "PHEV", "Unknown", 12)], "Rank int, EVTypeCode string, CAFVShortLabel string, Registrations bigint")
    assert rows(reshape.chart_cafv(cafv)) == [(1, "BEV — Eligible", 1_234_567, "1,234,567"), (2, "PHEV — Unknown", 12, "12")]


def test_chart_utilities_uses_short_names_where_there_are_any(spark):
    utilities = spark.createDataFrame([(1, "NORTH POWER INC", 3, 1), (2, "Unknown", 0, 2)], "Rank int, UtilityLabel string, BEVCount bigint, PHEVCount bigint")
    aliases = spark.createDataFrame([("NORTH POWER INC", "North"), ("OTHER", "Other")], "utility_name string, short_name string")
    expected = [(1, "North", "BEV", 3), (1, "North", "PHEV", 1), (2, "Unknown", "BEV", 0), (2, "Unknown", "PHEV", 2)]
    assert rows(reshape.chart_utilities(utilities, aliases, 2)) == expected


def test_chart_eras_repeats_the_scaled_range_for_both_types(spark):
    eras = spark.createDataFrame(
        [(1, "Early", 40, 30, 25, 15), (2, "Late", 100, 60, 90, 10)],
        "EraOrder int, EVEra string, Registrations bigint, AvgElectricRange bigint, BEVCount bigint, PHEVCount bigint",
    )
    assert rows(reshape.chart_eras(eras)) == [
        (1, "Early", "BEV", 25, 30, 50.0), (1, "Early", "PHEV", 15, 30, 50.0), (2, "Late", "BEV", 90, 60, 100.0), (2, "Late", "PHEV", 10, 60, 100.0),
    ]
