"""How strongly characteristics of a registration go with range and vehicle type.

A characteristic splits the rows into groups. The share of a measure's
variance that lies between the groups (the correlation ratio, eta squared)
says how much of the measure the characteristic explains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTERISTICS = {
    "Make": ["Make"],
    "Model": ["Make", "Model"],
    "ModelYear": ["ModelYear"],
    "EVTypeCode": ["EVTypeCode"],
    "State": ["State"],
    "County": ["County", "State"],
    "City": ["City", "County", "State"],
    "LegislativeDistrict": ["LegislativeDistrict"],
    "UtilityLabel": ["UtilityLabel"],
}


def explained_shares(rows: DataFrame, characteristics: dict[str, list[str]], measures: dict[str, Column]) -> DataFrame:
    """One row per characteristic: its number of groups and the explained share of each measure.

    Measures are whole numbers; a null is left out of its measure. A share is
    null when the measure has no value or never varies. The rows are read once
    and reduced to counts, sums and sums of squares per combination of columns;
    all groupings are made from those.
    """
    columns = sorted({c for group in characteristics.values() for c in group})
    sums = [(f"{m}_{part}", m, part) for m in measures for part in ("n", "sum", "squares")]
    of = {"n": lambda v: F.count(v), "sum": lambda v: F.coalesce(F.sum(v), F.lit(0)), "squares": lambda v: F.coalesce(F.sum(v * v), F.lit(0))}
    values = rows.select(*columns, *[v.cast("long").alias(m) for m, v in measures.items()])
    cells = values.groupBy(*columns).agg(*[of[part](F.col(m)).alias(name) for name, m, part in sums])

    # Spark numbers a grouping by the columns it leaves out, the first column counting highest.
    number = {name: sum((c not in group) << (len(columns) - 1 - i) for i, c in enumerate(columns)) for name, group in characteristics.items()}
    groups = cells.groupingSets([[F.col(c) for c in group] for group in characteristics.values()], *columns).agg(
        F.grouping_id().alias("_grouping"), *[F.sum(name).alias(name) for name, _, _ in sums]
    )
    totals = groups.groupBy("_grouping").agg(
        F.count(F.lit(1)).alias("Groups"),
        *[F.sum(name).alias(name) for name, _, _ in sums],
        *[F.sum(F.col(f"{m}_sum").cast("double") * F.col(f"{m}_sum") / F.nullif(F.col(f"{m}_n"), F.lit(0))).alias(f"{m}_between") for m in measures],
    )

    def share(m: str) -> Column:
        n, total, squares = (F.col(f"{m}_{part}").cast("decimal(19,0)") for part in ("n", "sum", "squares"))
        spread = n * squares - total * total  # exact, so that a measure that never varies gives zero
        between = F.col(f"{m}_between") * F.col(f"{m}_n") - (total * total).cast("double")
        return F.when(spread > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), between / spread.cast("double")))).alias(m)

    names = rows.sparkSession.createDataFrame(list(number.items()), "Characteristic string, _grouping long")
    return names.join(totals, "_grouping", "left").select(
        "Characteristic", F.coalesce("Groups", F.lit(0)).alias("Groups"), *[share(m) for m in measures]
    )


def range_and_type_associations(wh) -> DataFrame:
    """Explained shares of electric range, of known range, and of being a battery vehicle, over the fact."""
    rows = wh.joined(
        dimVehicle=["Make", "Model"], dimDate=["ModelYear"], dimEVType=["EVTypeCode"], dimLocation=["City", "County", "State"], dimUtility=["UtilityLabel"]
    )
    miles = F.col("ElectricRange")
    return explained_shares(
        rows, CHARACTERISTICS,
        {"RangeExplained": miles, "KnownRangeExplained": F.when(miles > 0, miles), "TypeExplained": (F.col("EVTypeKey") == 1).cast("int")},
    )
