"""Chart tables: the reports reshaped into the long or labelled forms charts plot.

Each takes a report DataFrame, so a chart table is one lazy plan on top of
its report; the report's rows are few (bounded by the dimension), so the
windows used for maxima here run over a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmart.operators.ordering import category_order
from voltmart.schemas import EV_ERAS
from voltmart.operators.star import join_dimension

TYPE_COUNT_COLUMNS = {"BEVCount": "BEV", "PHEVCount": "PHEV"}


def unpivot_counts(df: DataFrame, ids: Sequence[str], name: str = "EVType", value: str = "Count") -> DataFrame:
    """Turn BEVCount and PHEVCount into (EVType, Count) rows labelled BEV and PHEV; zeros kept."""
    long = df.unpivot(list(ids), list(TYPE_COUNT_COLUMNS), name, value)
    return recode(long, name, TYPE_COUNT_COLUMNS)


def recode(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Rename values of one column; unmapped values pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(col, F.coalesce(F.try_element_at(lookup, F.col(col)), F.col(col)))


def rescale_to_max(df: DataFrame, value: str, target: str, name: str) -> DataFrame:
    """value * max(target) / max(value) over all rows; null when the max is null or 0."""
    everything = Window.partitionBy()
    top_value = F.max(value).over(everything)
    top_target = F.max(target).over(everything)
    scaled = F.when(top_value.isNotNull() & (top_value != 0), F.col(value) * top_target / top_value)
    return df.withColumn(name, scaled.cast("double"))


def era_rollup(by_era: DataFrame) -> DataFrame:
    """One row per era: counts summed, averages of the decades averaged and rounded half to even."""
    agg = by_era.groupBy("EVEra").agg(
        F.sum("Registrations").cast("long").alias("Registrations"),
        F.when(
            F.count_if(F.col("AvgElectricRange").isNull()) == 0,
            F.bround(F.avg("AvgElectricRange"), 0),
        )
        .cast("long")
        .alias("AvgElectricRange"),
        F.sum("BEVCount").cast("long").alias("BEVCount"),
        F.sum("PHEVCount").cast("long").alias("PHEVCount"),
    )
    ordered = category_order(agg, "EVEra", [label for _, _, label in EV_ERAS], "EraOrder")
    return ordered.select(
        "EraOrder",
        "EVEra",
        "Registrations",
        "AvgElectricRange",
        "BEVCount",
        "PHEVCount",
    )


def chart_makes(by_make: DataFrame, n: int = 10) -> DataFrame:
    """The n most registered makes with their average range rescaled onto the count axis."""
    top = by_make.filter(F.col("Rank") <= n)
    scaled = rescale_to_max(top, "AvgElectricRange", "Registrations", "ScaledRange")
    return scaled.select("Rank", "Make", "Registrations", "AvgElectricRange", "ScaledRange")


def chart_counties(counties: DataFrame) -> DataFrame:
    """Top counties in long form; Rank keeps same-named counties of two states apart."""
    return unpivot_counts(counties.select("Rank", "County", "BEVCount", "PHEVCount"), ["Rank", "County"]).select(
        "Rank", "County", "EVType", "Count"
    )


def chart_cafv(cafv: DataFrame) -> DataFrame:
    """Eligibility rows with a 'BEV — Eligible' label and the count written with thousands separators."""
    return cafv.select(
        "Rank",
        F.concat(F.col("EVTypeCode"), F.lit(" — "), F.col("CAFVShortLabel")).alias("Label"),
        "Registrations",
        F.format_number(F.col("Registrations"), 0).alias("RegistrationsText"),
    )


def chart_utilities(utilities: DataFrame, aliases: DataFrame, alias_rows: int | None) -> DataFrame:
    """Top utilities in long form with short display names (exact name match, else the name)."""
    lookup = aliases.select(F.col("utility_name").alias("UtilityLabel"), F.col("short_name"))
    named = join_dimension(utilities, lookup, ["UtilityLabel"], alias_rows, how="left").withColumn(
        "UtilityShort", F.coalesce(F.col("short_name"), F.col("UtilityLabel"))
    )
    return unpivot_counts(named.select("Rank", "UtilityShort", "BEVCount", "PHEVCount"), ["Rank", "UtilityShort"]).select(
        "Rank", "UtilityShort", "EVType", "Count"
    )


def chart_eras(eras: DataFrame) -> DataFrame:
    """Counts per era and type, with each era's average range rescaled onto the count axis."""
    scaled = rescale_to_max(eras, "AvgElectricRange", "Registrations", "ScaledRange")
    long = unpivot_counts(
        scaled.select("EraOrder", "EVEra", "AvgElectricRange", "ScaledRange", "BEVCount", "PHEVCount"),
        ["EraOrder", "EVEra", "AvgElectricRange", "ScaledRange"],
    )
    return long.select("EraOrder", "EVEra", "EVType", "Count", "AvgElectricRange", "ScaledRange")
