"""One register from everything received, and the six reports over it."""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.operators import reports
from voltmart.operators.changes import distinct_changes, last_change_per_vehicle
from voltmart.operators.cleaning import clean_rows, staged_registrations
from voltmart.operators.star import join_dimension
from voltmart.plans.warehouse import warehouse_of_clean_rows
from voltmart.schemas import CHANGE_RECORD_COLUMNS, PREPARED_COLUMNS
from voltmart.sources import report_csv
from voltmart.sources.store import replace_table
from voltmart.sources.tables import SOURCE_FILE, SOURCE_ROW, with_source_position

#: The columns that group each report.
GROUPS = {
    "registrations_by_make": ["Make"],
    "bev_phev_by_year": ["ModelYear", "EVEra", "EVTypeCode"],
    "top_counties": ["County", "State"],
    "cafv_eligibility_summary": ["EVTypeCode", "CAFVShortLabel", "IsEligible"],
    "top_utilities": ["UtilityLabel"],
    "adoption_by_era": ["EVEra", "Decade"],
}
FIGURES = {"Registrations": "long", "AvgElectricRange": "long", "MaxElectricRange": "int", "BEVCount": "long", "PHEVCount": "long"}


def merged_register(received: list[DataFrame], feed: DataFrame) -> DataFrame:
    """Staged rows of all sources after the change feed: the last change of a vehicle replaces all its records.

    ``received`` are staged rows. Records of other vehicles, and those without a
    vehicle id, stay as they are, repeats included.
    """
    rows = reduce(DataFrame.unionByName, [r.select(*PREPARED_COLUMNS) for r in received])
    last = last_change_per_vehicle(distinct_changes(feed)).checkpoint()
    touched = last.select(F.col("dol_vehicle_id").alias("DOLVehicleID"))
    kept = join_dimension(rows, touched, ["DOLVehicleID"], touched.count(), how="left_anti")
    images = last.where("last.change_kind != 'retire'").select("dol_vehicle_id", *[F.col(f"last.{c}") for c in CHANGE_RECORD_COLUMNS])
    return kept.select(*PREPARED_COLUMNS).unionByName(staged_registrations(images).select(*PREPARED_COLUMNS))


def reports_in_one(spark: SparkSession, wh, folder: str) -> DataFrame:
    """Write each report as a headerless CSV file under ``folder``, and return all of them in one table."""

    def published(name: str) -> DataFrame:
        report = getattr(reports, name)(wh)
        report_csv.export_report(report, posixpath.join(folder, name))
        groups = [F.col(g).cast("string") for g in GROUPS[name]] + [F.lit(None).cast("string")] * (3 - len(GROUPS[name]))
        figures = [(F.col(f) if f in report.columns else F.lit(None)).cast(t).alias(f) for f, t in FIGURES.items()]
        return report.select(F.lit(name).alias("Report"), "Rank", *[g.alias(f"Group{k + 1}") for k, g in enumerate(groups)], *figures)

    with ThreadPoolExecutor(max_workers=len(GROUPS)) as pool:
        return reduce(DataFrame.union, pool.map(published, GROUPS))


def reports_of(spark: SparkSession, received: list[DataFrame], feed: DataFrame, root: str) -> DataFrame:
    """Merge, build and report: the register, its warehouse and the report files are written under ``root``."""
    register = replace_table(merged_register(received, feed), posixpath.join(root, "register"))
    rows = clean_rows(with_source_position(register), keep=(SOURCE_FILE, SOURCE_ROW))
    wh = warehouse_of_clean_rows(spark, rows, posixpath.join(root, "warehouse"))
    return replace_table(reports_in_one(spark, wh, posixpath.join(root, "reports")), posixpath.join(root, "all_reports"))
