"""Fact load and star joins.

Every join here goes from many fact rows to one dimension row. A dimension is
broadcast only when its row count, known from the build, is under a bound;
past it the join falls back to a shuffle join (with adaptive skew handling).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.keys import cafv_key, ev_type_key
from voltmart.operators.dimensions import utility_name
from voltmart.operators.keys import key_by_sequence
from voltmart.schemas import FACT_COLUMNS

# Largest dimension (in bytes, as the optimizer estimates it from the stored files) that is shipped whole to every task.
BROADCAST_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Size of a DataFrame by the optimizer's estimate, an upper bound where rows are filtered."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_dimension(
    rows: DataFrame,
    dim: DataFrame,
    on: Sequence[str] | Column,
    dim_rows: int | None,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a dimension, broadcasting it only when its size is known and small."""
    if dim_rows is not None and estimated_bytes(dim) <= BROADCAST_BYTES:
        dim = F.broadcast(dim)
    return rows.join(dim, on, how)


def fact_rows(clean: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int], keep: Sequence[str] = ()) -> DataFrame:
    """Fact rows by CleanID, not yet keyed: one per clean row whose four looked-up dimensions all match.

    The location lookup is an equality, so a clean row with a null postal code
    finds no location and is left out. Type and eligibility keys come from
    the text directly; unknown eligibility text gives a null key and the row
    stays.
    """
    vehicle = dims["dimVehicle"].select("VehicleKey", "Make", "Model")
    location = dims["dimLocation"].select("LocationKey", "City", "County", "State", "PostalCode")
    utility = dims["dimUtility"].select("UtilityKey", "UtilityName")
    date = dims["dimDate"].select("DateKey")

    rows = clean.withColumn("UtilityName", utility_name())
    rows = join_dimension(rows, vehicle, ["Make", "Model"], dim_rows.get("dimVehicle"))
    rows = join_dimension(rows, location, ["City", "County", "State", "PostalCode"], dim_rows.get("dimLocation"))
    rows = join_dimension(rows, utility, ["UtilityName"], dim_rows.get("dimUtility"))
    rows = join_dimension(
        rows.withColumnRenamed("ModelYearDateKey", "DateKey"), date, ["DateKey"], dim_rows.get("dimDate")
    )
    return rows.select(
        *keep,
        "CleanID",
        "VehicleKey",
        "LocationKey",
        ev_type_key("ElectricVehicleType").cast("int").alias("EVTypeKey"),
        cafv_key("CAFVEligibility").cast("int").alias("CAFVKey"),
        "UtilityKey",
        F.col("DateKey").cast("int").alias("DateKey"),
        "ElectricRange",
        "BaseMSRP",
        "LegislativeDistrict",
        "DOLVehicleID",
    )


def fact_registration(clean: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int]) -> DataFrame:
    """Fact rows of any clean rows, keyed in the order of CleanID."""
    return key_by_sequence(fact_rows(clean, dims, dim_rows), "EVFactKey", "CleanID").select(*FACT_COLUMNS)


STAR_COLUMNS = [
    "EVFactKey",
    "Make",
    "Model",
    "City",
    "County",
    "State",
    "EVTypeCode",
    "EVTypeCategory",
    "CAFVShortLabel",
    "IsEligible",
    "UtilityLabel",
    "ModelYear",
    "EVEra",
    "ElectricRange",
    "BaseMSRP",
    "LegislativeDistrict",
]

# Dimension, its key, and the attributes the star view takes from it.
STAR_DIMENSIONS = [
    ("dimVehicle", "VehicleKey", ["Make", "Model"]),
    ("dimLocation", "LocationKey", ["City", "County", "State"]),
    ("dimEVType", "EVTypeKey", ["EVTypeCode", "EVTypeCategory"]),
    ("dimCAFV", "CAFVKey", ["CAFVShortLabel", "IsEligible"]),
    ("dimUtility", "UtilityKey", ["UtilityLabel"]),
    ("dimDate", "DateKey", ["ModelYear", "EVEra"]),
]


def star_join(fact: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int]) -> DataFrame:
    """The fact joined to all six dimensions; rows missing any dimension (null CAFV key) drop out."""
    rows = fact
    for name, key, attrs in STAR_DIMENSIONS:
        rows = join_dimension(rows, dims[name].select(key, *attrs), [key], dim_rows.get(name))
    return rows.select(*STAR_COLUMNS)


def with_dimensions(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    dim_rows: dict[str, int],
    wanted: dict[str, Sequence[str]],
) -> DataFrame:
    """The fact joined to only the named dimensions, taking the listed attributes."""
    keys = {name: key for name, key, _ in STAR_DIMENSIONS}
    rows = fact
    for name, attrs in wanted.items():
        key = keys[name]
        rows = join_dimension(rows, dims[name].select(key, *attrs), [key], dim_rows.get(name))
    return rows
