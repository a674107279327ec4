"""Dimension builds: four derived from clean rows, two seeded.

Each derived dimension is one ``distinct`` (partial aggregation first, so a
hot value never reaches one task whole), labels computed on the distinct
rows, then a surrogate key from :mod:`voltmart.operators.keys`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltmart.functions.keys import decade_label, era_label, state_label
from voltmart.functions.text import default_unknown
from voltmart.operators.keys import key_distinct_rows
from voltmart.schemas import CAFV_STATUSES, EV_TYPES


def dim_vehicle(clean: DataFrame) -> DataFrame:
    """One row per distinct (Make, Model), compared exactly, with a display label."""
    pairs = clean.select("Make", "Model").distinct()
    labelled = pairs.withColumn("VehicleLabel", F.concat(F.col("Make"), F.lit(" "), F.col("Model")))
    return key_distinct_rows(labelled, "VehicleKey", ["Make", "Model"])


def dim_location(clean: DataFrame) -> DataFrame:
    """One row per distinct (City, County, State, PostalCode); a null postal code is its own value."""
    places = clean.select("City", "County", "State", "PostalCode").distinct()
    labelled = places.withColumn("StateLabel", state_label("State"))
    return key_distinct_rows(labelled, "LocationKey", ["City", "County", "State", "PostalCode"])


def utility_name(clean_utility: str = "ElectricUtilityClean"):
    """The utility a clean row is served by: its first provider, or 'Unknown'."""
    return default_unknown(clean_utility)


def dim_utility(clean: DataFrame) -> DataFrame:
    """One row per distinct first utility, missing ones (and 'Unknown') as 'Unknown'."""
    names = clean.select(utility_name().alias("UtilityName")).distinct()
    labelled = names.withColumn("UtilityLabel", F.col("UtilityName"))
    return key_distinct_rows(labelled, "UtilityKey", ["UtilityName"])


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per model year present; no gap filling."""
    years = clean.select(F.col("ModelYearDateKey").alias("DateKey"), "ModelYear").filter(
        F.col("DateKey").isNotNull()
    ).distinct()
    return years.select(
        F.col("DateKey").cast("int").alias("DateKey"),
        F.col("ModelYear").cast("int").alias("ModelYear"),
        decade_label("ModelYear").alias("Decade"),
        era_label("ModelYear").alias("EVEra"),
    )


EV_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("EVTypeKey", T.IntegerType(), False),
        T.StructField("EVTypeCode", T.StringType()),
        T.StructField("EVTypeFullName", T.StringType()),
        T.StructField("EVTypeCategory", T.StringType()),
    ]
)

CAFV_SCHEMA = T.StructType(
    [
        T.StructField("CAFVKey", T.IntegerType(), False),
        T.StructField("CAFVEligibility", T.StringType()),
        T.StructField("CAFVShortLabel", T.StringType()),
        T.StructField("IsEligible", T.StringType()),
    ]
)


def dim_ev_type(spark: SparkSession) -> DataFrame:
    """The two seeded vehicle types."""
    return spark.createDataFrame(EV_TYPES, EV_TYPE_SCHEMA)


def dim_cafv(spark: SparkSession) -> DataFrame:
    """The three seeded eligibility statuses."""
    return spark.createDataFrame(CAFV_STATUSES, CAFV_SCHEMA)
