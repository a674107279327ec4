"""Reports over the stored fact table.

Each report joins the fact to only the dimensions it needs (small, broadcast
behind a size check) and aggregates with partial aggregation, so a county or
make holding a third of all rows is pre-counted in every task before the
shuffle. Averages are truncated integer means of the non-null ranges, zeros
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.keys import count_where, truncated_avg
from voltmart.operators.ordering import rank_rows, sort_by_aggregate, top_k, top_k_per_group
from voltmart.operators.star import join_dimension


def _counts():
    return [
        F.count(F.lit(1)).alias("Registrations"),
        truncated_avg("ElectricRange").alias("AvgElectricRange"),
    ]


def _full_detail(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows counted once per combination of the columns, so that subtotals are made from few rows."""
    return rows.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("ElectricRange").cast("long")).alias("_miles"),
        F.count("ElectricRange").alias("_ranges"),
    )


def _subtotals():
    """What :func:`_counts` gives, from rows of :func:`_full_detail`."""
    return [
        F.sum("_rows").alias("Registrations"),
        F.call_function("div", F.sum("_miles"), F.nullif(F.sum("_ranges"), F.lit(0))).alias("AvgElectricRange"),
    ]


def _type_counts():
    return [
        count_where(F.col("EVTypeKey") == 1).alias("BEVCount"),
        count_where(F.col("EVTypeKey") == 2).alias("PHEVCount"),
    ]


def registrations_by_make(wh) -> DataFrame:
    """Registrations, truncated average and maximum range per make, most registered first."""
    agg = (
        wh.joined(dimVehicle=["Make"])
        .groupBy("Make")
        .agg(*_counts(), F.max("ElectricRange").alias("MaxElectricRange"))
    )
    ranked = rank_rows(agg, [F.col("Registrations").desc(), F.col("Make").asc()])
    return ranked.select("Rank", "Make", "Registrations", "AvgElectricRange", "MaxElectricRange")


def bev_phev_by_year(wh) -> DataFrame:
    """Registrations and truncated average range per model year, era and type code."""
    agg = (
        wh.joined(dimDate=["ModelYear", "EVEra"], dimEVType=["EVTypeCode"])
        .groupBy("ModelYear", "EVEra", "EVTypeCode")
        .agg(*_counts())
    )
    ranked = rank_rows(agg, [F.col("ModelYear").asc(), F.col("EVTypeCode").asc()])
    return ranked.select("Rank", "ModelYear", "EVEra", "EVTypeCode", "Registrations", "AvgElectricRange")


def _county_agg(wh) -> DataFrame:
    return wh.joined(dimLocation=["County", "State"]).groupBy("County", "State").agg(*_counts(), *_type_counts())


def top_counties(wh, n: int = 15) -> DataFrame:
    """The n (County, State) groups with most registrations, with type counts."""
    order = [F.col("Registrations").desc(), F.col("County").asc(), F.col("State").asc()]
    ranked = top_k(_county_agg(wh), order, n)
    return ranked.select(
        "Rank", "County", "State", "Registrations", "AvgElectricRange", "BEVCount", "PHEVCount"
    )


def cafv_eligibility_summary(wh) -> DataFrame:
    """Registrations and average range per type and eligibility status (unknown text left out)."""
    agg = (
        wh.joined(dimEVType=["EVTypeCode"], dimCAFV=["CAFVShortLabel", "IsEligible"])
        .groupBy("EVTypeCode", "CAFVShortLabel", "IsEligible")
        .agg(*_counts())
    )
    ranked = rank_rows(
        agg, [F.col("EVTypeCode").asc(), F.col("Registrations").desc(), F.col("CAFVShortLabel").asc()]
    )
    return ranked.select(
        "Rank", "EVTypeCode", "CAFVShortLabel", "IsEligible", "Registrations", "AvgElectricRange"
    )


def top_utilities(wh, n: int = 10) -> DataFrame:
    """The n first-listed utilities serving most registrations; 'Unknown' competes too."""
    agg = wh.joined(dimUtility=["UtilityLabel"]).groupBy("UtilityLabel").agg(*_counts(), *_type_counts())
    ranked = top_k(agg, [F.col("Registrations").desc(), F.col("UtilityLabel").asc()], n)
    return ranked.select("Rank", "UtilityLabel", "Registrations", "AvgElectricRange", "BEVCount", "PHEVCount")


def adoption_by_era(wh) -> DataFrame:
    """Registrations, average range and type counts per era and decade, oldest first."""
    agg = (
        wh.joined(dimDate=["EVEra", "Decade", "ModelYear"])
        .groupBy("EVEra", "Decade")
        .agg(*_counts(), *_type_counts(), F.min("ModelYear").alias("_first_year"))
    )
    ranked = sort_by_aggregate(agg, "_first_year", [F.col("_first_year").asc(), F.col("EVEra").asc(), F.col("Decade").asc()])
    return ranked.select(
        "Rank", "EVEra", "Decade", "Registrations", "AvgElectricRange", "BEVCount", "PHEVCount"
    )


def registrations_by_county(wh) -> DataFrame:
    """Every (County, State) with its state label, counts and type counts; no top-n cut."""
    agg = (
        wh.joined(dimLocation=["County", "State", "StateLabel"])
        .groupBy("County", "State", "StateLabel")
        .agg(*_counts(), *_type_counts())
    )
    return agg.select("County", "State", "StateLabel", "Registrations", "AvgElectricRange", "BEVCount", "PHEVCount")


def registrations_by_location(wh) -> DataFrame:
    """Registrations and type counts per location used by the fact.

    Counted on the location key first (an integer), then labelled, so the
    shuffle carries one small row per key and task.
    """
    per_key = wh.fact.groupBy("LocationKey").agg(F.count(F.lit(1)).alias("Registrations"), *_type_counts())
    loc = wh.dims["dimLocation"].select("LocationKey", "City", "County", "State", "PostalCode")
    labelled = join_dimension(per_key, loc, ["LocationKey"], wh.rows.get("dimLocation"))
    return labelled.select("City", "County", "State", "PostalCode", "Registrations", "BEVCount", "PHEVCount")


def registrations_by_legislative_district(wh) -> DataFrame:
    """Registrations, average range and type counts per district text (null is a group)."""
    return wh.fact.groupBy("LegislativeDistrict").agg(*_counts(), *_type_counts())


def msrp_summary_by_make(wh) -> DataFrame:
    """Collected base prices per make; 0 (not collected) and null are left out."""
    priced = wh.joined(dimVehicle=["Make"]).filter(F.col("BaseMSRP") > 0)
    return priced.groupBy("Make").agg(
        F.count(F.lit(1)).alias("PricedRegistrations"),
        F.min("BaseMSRP").alias("MinMSRP"),
        F.max("BaseMSRP").alias("MaxMSRP"),
        truncated_avg("BaseMSRP").alias("AvgMSRP"),
    )


def zero_range_share_by_year(wh) -> DataFrame:
    """Per model year and type: rows, zero-range rows, missing-range rows and the zero share."""
    agg = (
        wh.joined(dimDate=["ModelYear"], dimEVType=["EVTypeCode"])
        .groupBy("ModelYear", "EVTypeCode")
        .agg(
            F.count(F.lit(1)).alias("Registrations"),
            count_where(F.col("ElectricRange") == 0).alias("ZeroRangeRows"),
            count_where(F.col("ElectricRange").isNull()).alias("NullRangeRows"),
        )
    )
    return agg.withColumn("ZeroRangeShare", F.col("ZeroRangeRows") / F.col("Registrations"))


def model_range_stats(wh) -> DataFrame:
    """Registrations and range statistics per (Make, Model)."""
    return (
        wh.joined(dimVehicle=["Make", "Model"])
        .groupBy("Make", "Model")
        .agg(
            F.count(F.lit(1)).alias("Registrations"),
            F.min("ElectricRange").alias("MinElectricRange"),
            F.max("ElectricRange").alias("MaxElectricRange"),
            truncated_avg("ElectricRange").alias("AvgElectricRange"),
            count_where(F.col("ElectricRange") == 0).alias("ZeroRangeRows"),
        )
    )


def _make_model_counts(wh) -> DataFrame:
    per_key = wh.fact.groupBy("VehicleKey").agg(F.count(F.lit(1)).alias("Registrations"))
    veh = wh.dims["dimVehicle"].select("VehicleKey", "Make", "Model")
    return join_dimension(per_key, veh, ["VehicleKey"], wh.rows.get("dimVehicle"))


def top_models_per_make(wh, k: int = 3) -> DataFrame:
    """The k most registered models of every make (ties by model name)."""
    counts = _make_model_counts(wh)
    top = top_k_per_group(counts, ["Make"], [F.col("Registrations").desc(), F.col("Model").asc()], k, "RankInMake")
    return top.select("Make", "Model", "Registrations", "RankInMake")


def make_yearly_growth(wh) -> DataFrame:
    """Registrations per (Make, ModelYear) with the change from the previous model year.

    The previous year is looked up by ``ModelYear - 1`` (a gap year gives 0),
    not by the previous row, so missing years are not skipped.
    """
    counts = wh.joined(dimVehicle=["Make"], dimDate=["ModelYear"]).groupBy("Make", "ModelYear").agg(
        F.count(F.lit(1)).alias("Registrations")
    )
    prev = counts.select(
        "Make", (F.col("ModelYear") + 1).alias("ModelYear"), F.col("Registrations").alias("_prev")
    )
    joined = counts.join(prev, ["Make", "ModelYear"], "left")
    prev_count = F.coalesce(F.col("_prev"), F.lit(0)).cast("long")
    return joined.select(
        "Make",
        "ModelYear",
        "Registrations",
        prev_count.alias("PrevYearRegistrations"),
        F.when(prev_count > 0, (F.col("Registrations") - prev_count) / prev_count).alias("GrowthRate"),
    )


def cumulative_registrations_by_type(wh) -> DataFrame:
    """Running total of registrations over model years, per type code."""
    counts = wh.joined(dimDate=["ModelYear"], dimEVType=["EVTypeCode"]).groupBy("EVTypeCode", "ModelYear").agg(
        F.count(F.lit(1)).alias("Registrations")
    )
    w = Window.partitionBy("EVTypeCode").orderBy("ModelYear").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("CumulativeRegistrations", F.sum("Registrations").over(w))


def city_rank_within_county(wh) -> DataFrame:
    """Cities ranked by registrations within (County, State), with their share of it."""
    counts = wh.joined(dimLocation=["County", "State", "City"]).groupBy("County", "State", "City").agg(
        F.count(F.lit(1)).alias("Registrations")
    )
    county = Window.partitionBy("County", "State")
    ranked = counts.withColumn(
        "RankInCounty",
        F.row_number().over(county.orderBy(F.col("Registrations").desc(), F.col("City").asc())).cast("int"),
    ).withColumn("CountyShare", F.col("Registrations") / F.sum("Registrations").over(county))
    return ranked.select("County", "State", "City", "Registrations", "RankInCounty", "CountyShare")


def _share_of_county(counts: DataFrame, member: str) -> DataFrame:
    county = Window.partitionBy("County", "State")
    return counts.withColumn("ShareOfCounty", F.col("Registrations") / F.sum("Registrations").over(county)).select(
        "County", "State", member, "Registrations", "ShareOfCounty"
    )


def make_share_by_county(wh) -> DataFrame:
    """Each make's share of registrations within every (County, State)."""
    counts = wh.joined(dimLocation=["County", "State"], dimVehicle=["Make"]).groupBy("County", "State", "Make").agg(
        F.count(F.lit(1)).alias("Registrations")
    )
    return _share_of_county(counts, "Make")


def utility_share_by_county(wh) -> DataFrame:
    """Each first-listed utility's share of registrations within every (County, State)."""
    counts = (
        wh.joined(dimLocation=["County", "State"], dimUtility=["UtilityLabel"])
        .groupBy("County", "State", "UtilityLabel")
        .agg(F.count(F.lit(1)).alias("Registrations"))
    )
    return _share_of_county(counts, "UtilityLabel")


def range_rollup_make_model(wh) -> DataFrame:
    """Registrations and average range per model, per make and overall, in one result."""
    agg = (
        _full_detail(wh.joined(dimVehicle=["Make", "Model"]), "Make", "Model")
        .rollup("Make", "Model")
        .agg(*_subtotals(), F.grouping_id().alias("_gid"))
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("Level"), "Make", "Model", "Registrations", "AvgElectricRange")


def type_era_state_cube(wh) -> DataFrame:
    """Registrations for all subsets of (type code, era, state label), with a grouping id."""
    rows = wh.joined(dimEVType=["EVTypeCode"], dimDate=["EVEra"], dimLocation=["StateLabel"])
    columns = ["EVTypeCode", "EVEra", "StateLabel"]
    agg = rows.groupBy(*columns).count().cube(*columns).agg(
        F.grouping_id().cast("int").alias("GroupingId"), F.sum("count").alias("Registrations")
    )
    return agg.select("GroupingId", "EVTypeCode", "EVEra", "StateLabel", "Registrations")


def out_of_state_registrations(wh) -> DataFrame:
    """Registrations outside Washington per state code as written, with type counts."""
    rows = wh.joined(dimLocation=["State", "StateLabel"]).filter(F.col("StateLabel") != "Washington")
    return rows.groupBy("State", "StateLabel").agg(F.count(F.lit(1)).alias("Registrations"), *_type_counts())


def exact_percentiles(values: DataFrame, group: list[str], value: str, targets: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact lower percentiles per group: the smallest v with at least p of the values <= v.

    ``targets`` maps an output name to p as a fraction (num, den). Values are
    first counted per (group, value), so memory follows the number of
    distinct values, never the number of rows in a group.
    """
    per_value = values.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    g = Window.partitionBy(*group)
    running = per_value.withColumn(
        "_cum", F.sum("_n").over(g.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_total", F.sum("_n").over(g))
    aggs = [F.sum("_n").alias("RangeCount")]
    for name, (num, den) in targets.items():
        aggs.append(F.min(F.when(F.col("_cum") * den >= F.col("_total") * num, F.col(value))).alias(name))
    return running.groupBy(*group).agg(*aggs)


def range_percentiles_by_type_year(wh) -> DataFrame:
    """Exact median and 90th percentile of range per type code and model year."""
    rows = wh.joined(dimEVType=["EVTypeCode"], dimDate=["ModelYear"])
    groups = rows.select("EVTypeCode", "ModelYear").distinct()
    pct = exact_percentiles(rows, ["EVTypeCode", "ModelYear"], "ElectricRange", {"MedianRange": (1, 2), "P90Range": (9, 10)})
    out = groups.join(pct, ["EVTypeCode", "ModelYear"], "left")
    return out.select(
        "EVTypeCode",
        "ModelYear",
        F.coalesce(F.col("RangeCount"), F.lit(0)).cast("long").alias("RangeCount"),
        F.col("MedianRange").cast("int").alias("MedianRange"),
        F.col("P90Range").cast("int").alias("P90Range"),
    )


def make_model_rollup_by_year(wh) -> DataFrame:
    """Registrations and truncated average range per make, model and model year, with subtotals.

    Level 0 is (Make, Model, ModelYear), 1 is (Make, Model), 2 is Make and 3
    the overall total; left-out columns are null.
    """
    rows = wh.joined(dimVehicle=["Make", "Model"], dimDate=["ModelYear"])
    columns = ["Make", "Model", "ModelYear"]
    agg = _full_detail(rows, *columns).rollup(*columns).agg(*_subtotals(), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return agg.select(
        level.cast("int").alias("Level"), "Make", "Model", "ModelYear", "Registrations", "AvgElectricRange"
    )
