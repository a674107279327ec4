"""Preparation and cleaning of registration records.

``prepare_registrations`` turns raw records into the 15 load-ready columns.
``staging_rows`` applies what a comma-delimited bulk load does to them (empty
text comes back as null). ``keep_condition`` and ``shape_clean`` hold the
cleaning rules, shared by the direct path from raw records and the path
through delivered CSV files, so one record is cleaned the same way on both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.keys import canonical_ev_type, year_date_key
from voltmart.functions.text import contains_ignore_case, empty_to_null, first_provider, is_blank, trim_spaces
from voltmart.schemas import (
    EV_TYPE_PATTERNS,
    MODEL_YEAR_RANGE,
    PREPARED_TEXT_COLUMNS,
    RAW_COLUMNS,
)

# Raw column feeding each prepared column.
RAW_TO_PREPARED = {
    "VIN": "vin",
    "County": "county",
    "City": "city",
    "State": "state",
    "PostalCode": "postal_code",
    "ModelYear": "model_year",
    "Make": "make",
    "Model": "model",
    "ElectricVehicleType": "ev_type",
    "CAFVEligibility": "cafv_eligibility",
    "ElectricRange": "electric_range",
    "BaseMSRP": "base_msrp",
    "LegislativeDistrict": "legislative_district",
    "DOLVehicleID": "dol_vehicle_id",
    "ElectricUtility": "electric_utility",
}

def district_text(c: Column | str) -> Column:
    """A numeric district as integer text ('43.0' gives '43'); missing or NaN gives null."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d), d.try_cast("int").cast("string"))


def prepare_registrations(raw: DataFrame, keep: tuple[str, ...] = (), names: dict[str, str] = RAW_TO_PREPARED) -> DataFrame:
    """Raw records as the 15 load-ready columns, one output row per input row.

    Missing text is '' (as the load-ready file holds it); the utility list is
    reduced to its first provider; the district becomes integer text.
    ``keep`` names extra input columns to carry along, ``names`` the input column
    of each load-ready one.
    """
    cols = []
    for out, src in names.items():
        c = F.col(src)
        if out == "ElectricUtility":
            c = first_provider(empty_to_null(c))
        elif out == "LegislativeDistrict":
            c = F.coalesce(district_text(c), F.lit(""))
        elif out in PREPARED_TEXT_COLUMNS:
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(out))
    return raw.select(*cols, *keep)


def staging_rows(prepared: DataFrame) -> DataFrame:
    """What a comma-delimited load makes of prepared rows: '' text becomes null.

    Text made only of spaces stays as it is; numbers are unchanged.
    """
    return prepared.withColumns({c: empty_to_null(c) for c in PREPARED_TEXT_COLUMNS})


def year_in_range(lo: int = MODEL_YEAR_RANGE[0], hi: int = MODEL_YEAR_RANGE[1], col: str = "ModelYear") -> Column:
    """Model year within the inclusive range; a null year fails (false, never null).

    Written as a null test and a range so the Parquet scan can apply it.
    """
    return F.col(col).isNotNull() & F.col(col).between(lo, hi)


def required_present(
    non_blank: tuple[str, ...] = ("Make", "Model", "County", "City"), non_null: tuple[str, ...] = ("State",)
) -> Column:
    """Columns that must be non-null and not only spaces, and columns that must be non-null."""
    cond = F.lit(True)
    for c in non_blank:
        cond = cond & ~is_blank(c)
    for c in non_null:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_electric(col: str = "ElectricVehicleType", patterns: tuple[str, ...] = tuple(EV_TYPE_PATTERNS)) -> Column:
    """The type text contains one of the patterns, ignoring case; null fails."""
    ev = None
    for p in patterns:
        m = contains_ignore_case(col, p)
        ev = m if ev is None else (ev | m)
    return F.coalesce(ev, F.lit(False))


def keep_condition() -> Column:
    """The cleaning filter on untrimmed staged values: year, required fields, vehicle type."""
    return year_in_range() & required_present() & is_electric()


def shape_clean(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean columns of kept staged rows (no row id): trim, canonical type, date key."""
    return staged.select(
        *keep,
        "VIN",
        trim_spaces("County").alias("County"),
        trim_spaces("City").alias("City"),
        trim_spaces("State").alias("State"),
        "PostalCode",
        "ModelYear",
        year_date_key("ModelYear").cast("int").alias("ModelYearDateKey"),
        trim_spaces("Make").alias("Make"),
        trim_spaces("Model").alias("Model"),
        canonical_ev_type("ElectricVehicleType").alias("ElectricVehicleType"),
        trim_spaces("CAFVEligibility").alias("CAFVEligibility"),
        "ElectricRange",
        "BaseMSRP",
        "LegislativeDistrict",
        "DOLVehicleID",
        F.coalesce(trim_spaces("ElectricUtility"), F.lit("")).alias("ElectricUtilityClean"),
    )


def clean_rows(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Filter and shape staged rows into clean rows; repeats are kept."""
    return shape_clean(staged.filter(keep_condition()), keep)


def staged_registrations(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw records straight to staged rows, without writing the load-ready file."""
    return staging_rows(prepare_registrations(raw, keep))


def rejection_reason() -> Column:
    """First cleaning rule a staged row fails, then a null postal code; null if none."""
    return (
        F.when(~year_in_range(), F.lit("model_year"))
        .when(is_blank("Make"), F.lit("make"))
        .when(is_blank("Model"), F.lit("model"))
        .when(is_blank("County"), F.lit("county"))
        .when(is_blank("City"), F.lit("city"))
        .when(F.col("State").isNull(), F.lit("state"))
        .when(~is_electric(), F.lit("ev_type"))
        .when(F.col("PostalCode").isNull(), F.lit("postal_code"))
    )


def quarantine_rejected(raw: DataFrame) -> DataFrame:
    """Every raw record that cannot reach the fact table, as read, with its first failed rule."""
    originals = tuple(f"_raw_{c}" for c in RAW_COLUMNS)
    with_copies = raw.select("*", *[F.col(c).alias(f"_raw_{c}") for c in RAW_COLUMNS])
    return (
        staged_registrations(with_copies, keep=originals)
        .withColumn("RejectReason", rejection_reason())
        .filter(F.col("RejectReason").isNotNull())
        .select(*[F.col(f"_raw_{c}").alias(c) for c in RAW_COLUMNS], "RejectReason")
    )
