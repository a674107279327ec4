"""Declared schemas, column lists and fixed labels of the registration warehouse.

Every table the jobs read or write has its schema spelled out here, so no job
ever infers a schema from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a raw registration record, in the order of the delivered files.
RAW_REGISTRATION = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.IntegerType()),
        T.StructField("model_year", T.IntegerType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("ev_type", T.StringType()),
        T.StructField("cafv_eligibility", T.StringType()),
        T.StructField("electric_range", T.IntegerType()),
        T.StructField("base_msrp", T.IntegerType()),
        T.StructField("legislative_district", T.DoubleType()),
        T.StructField("dol_vehicle_id", T.LongType()),
        T.StructField("vehicle_location", T.StringType()),
        T.StructField("electric_utility", T.StringType()),
        T.StructField("census_tract", T.LongType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_REGISTRATION.fields]

# The record columns a change carries (the raw record without point and tract).
CHANGE_RECORD_COLUMNS = [
    c for c in RAW_COLUMNS if c not in ("dol_vehicle_id", "vehicle_location", "census_tract")
]

REGISTRATION_CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("dol_vehicle_id", T.LongType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("effective_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [RAW_REGISTRATION[c] for c in CHANGE_RECORD_COLUMNS]
)

RAW_CSV_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CSV_FILE = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("content", T.StringType())])

UTILITY_ALIAS = T.StructType(
    [
        T.StructField("utility_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
    ]
)

# Names of the 15 load-ready columns, assigned by position after the point and
# census tract are dropped.
PREPARED_COLUMNS = [
    "VIN",
    "County",
    "City",
    "State",
    "PostalCode",
    "ModelYear",
    "Make",
    "Model",
    "ElectricVehicleType",
    "CAFVEligibility",
    "ElectricRange",
    "BaseMSRP",
    "LegislativeDistrict",
    "DOLVehicleID",
    "ElectricUtility",
]

PREPARED = T.StructType(
    [
        T.StructField("VIN", T.StringType()),
        T.StructField("County", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("PostalCode", T.IntegerType()),
        T.StructField("ModelYear", T.IntegerType()),
        T.StructField("Make", T.StringType()),
        T.StructField("Model", T.StringType()),
        T.StructField("ElectricVehicleType", T.StringType()),
        T.StructField("CAFVEligibility", T.StringType()),
        T.StructField("ElectricRange", T.IntegerType()),
        T.StructField("BaseMSRP", T.IntegerType()),
        T.StructField("LegislativeDistrict", T.StringType()),
        T.StructField("DOLVehicleID", T.LongType()),
        T.StructField("ElectricUtility", T.StringType()),
    ]
)

PREPARED_TEXT_COLUMNS = [f.name for f in PREPARED.fields if isinstance(f.dataType, T.StringType)]

# Source column names of a delivered CSV file, in file order.
CSV_HEADER_NAMES = [
    "VIN (1-10)",
    "County",
    "City",
    "State",
    "Postal Code",
    "Model Year",
    "Make",
    "Model",
    "Electric Vehicle Type",
    "Clean Alternative Fuel Vehicle (CAFV) Eligibility",
    "Electric Range",
    "Base MSRP",
    "Legislative District",
    "DOL Vehicle ID",
    "Vehicle Location",
    "Electric Utility",
    "2020 Census Tract",
]
CSV_DROPPED_COLUMNS = ["Vehicle Location", "2020 Census Tract"]

CLEAN_COLUMNS = [
    "CleanID",
    "VIN",
    "County",
    "City",
    "State",
    "PostalCode",
    "ModelYear",
    "ModelYearDateKey",
    "Make",
    "Model",
    "ElectricVehicleType",
    "CAFVEligibility",
    "ElectricRange",
    "BaseMSRP",
    "LegislativeDistrict",
    "DOLVehicleID",
    "ElectricUtilityClean",
]

FACT_COLUMNS = [
    "EVFactKey",
    "VehicleKey",
    "LocationKey",
    "EVTypeKey",
    "CAFVKey",
    "UtilityKey",
    "DateKey",
    "ElectricRange",
    "BaseMSRP",
    "LegislativeDistrict",
    "DOLVehicleID",
]

# Canonical vehicle type names and the seeded type dimension:
# (key, code, full name, category).
BEV_NAME = "Battery Electric Vehicle (BEV)"
PHEV_NAME = "Plug-in Hybrid Electric Vehicle (PHEV)"
EV_TYPES = [
    (1, "BEV", BEV_NAME, "Fully Electric"),
    (2, "PHEV", PHEV_NAME, "Hybrid Electric"),
]

# Seeded clean-alternative-fuel eligibility statuses:
# (key, eligibility text, short label, is-eligible flag).
CAFV_STATUSES = [
    (1, "Clean Alternative Fuel Vehicle Eligible", "Eligible", "yes"),
    (2, "Not eligible due to low battery range", "Not Eligible", "no"),
    (3, "Eligibility unknown as battery range has not been researched", "Unknown", "unknown"),
]

# Adoption eras by model year, bounds inclusive, in chronological order.
EV_ERAS = [
    (2000, 2010, "Early Adoption (2000-2010)"),
    (2011, 2015, "Growth Phase (2011-2015)"),
    (2016, 2019, "Mainstream Entry (2016-2019)"),
    (2020, 2023, "Mass Market (2020-2023)"),
]

# State codes spelled out in the location dimension; any other code is its own label.
STATE_NAMES = {
    "WA": "Washington",
    "CA": "California",
    "OR": "Oregon",
    "TX": "Texas",
    "FL": "Florida",
    "NY": "New York",
    "AZ": "Arizona",
    "NV": "Nevada",
    "CO": "Colorado",
    "VA": "Virginia",
    "IL": "Illinois",
    "MD": "Maryland",
    "GA": "Georgia",
    "NC": "North Carolina",
    "PA": "Pennsylvania",
    "OH": "Ohio",
    "MN": "Minnesota",
    "MA": "Massachusetts",
    "NJ": "New Jersey",
    "HI": "Hawaii",
}

# Model years kept by the cleaning step, inclusive.
MODEL_YEAR_RANGE = (2000, 2023)

# Vehicle type fragments that make a record an electric vehicle, matched ignoring case.
EV_TYPE_PATTERNS = ["battery", "plug-in"]

# Tokens a delivered CSV field may hold to mean "missing".
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Declared widths of staged text columns, and of the clean utility column.
STAGING_WIDTHS = [
    ("VIN", 10),
    ("County", 100),
    ("City", 100),
    ("State", 5),
    ("Make", 100),
    ("Model", 100),
    ("ElectricVehicleType", 100),
    ("CAFVEligibility", 100),
    ("LegislativeDistrict", 10),
    ("ElectricUtility", 300),
]
CLEAN_WIDTHS = [("ElectricUtilityClean", 200)]

# The text columns audited for commas that would break a comma-delimited load.
DELIMITER_AUDIT_COLUMNS = [
    "VIN",
    "County",
    "City",
    "State",
    "Make",
    "Model",
    "ElectricVehicleType",
    "CAFVEligibility",
    "ElectricUtility",
    "LegislativeDistrict",
]

# Warehouse table names and their primary keys, in build order.
WAREHOUSE_KEYS = [
    ("EVClean", "CleanID"),
    ("dimVehicle", "VehicleKey"),
    ("dimLocation", "LocationKey"),
    ("dimEVType", "EVTypeKey"),
    ("dimCAFV", "CAFVKey"),
    ("dimUtility", "UtilityKey"),
    ("dimDate", "DateKey"),
    ("factEVRegistration", "EVFactKey"),
]
