"""A warehouse from a folder of downloaded registration files."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

from voltmart.operators.cleaning import clean_rows, prepare_registrations, staging_rows
from voltmart.plans.warehouse import Warehouse, warehouse_of_clean_rows
from voltmart.schemas import PREPARED_COLUMNS
from voltmart.sources import csv_files
from voltmart.sources.store import replace_table
from voltmart.sources.tables import SOURCE_FILE, SOURCE_ROW, with_source_position

#: Columns of the raw files that the warehouse has no use for.
UNUSED = ["vehicle_location", "census_tract"]


def build_from_csv(spark: SparkSession, csv_path: str, root: str) -> Warehouse:
    """Read raw CSV files, write the load-ready CSV, load it into staging and build the warehouse, all under ``root``.

    Short records are filled up with nulls and extra fields are cut off; what then
    lacks a required value is left out by the cleaning rules.
    """
    raw = csv_files.drop_columns(csv_files.read_raw_csv(spark, csv_path, line_breaks=True), UNUSED)
    named = csv_files.rename_positional(raw, PREPARED_COLUMNS)
    load_ready = posixpath.join(root, "load_ready")
    csv_files.write_prepared_csv(prepare_registrations(named, names={c: c for c in PREPARED_COLUMNS}), load_ready, quote_all=True)
    staging = staging_rows(csv_files.load_staging_csv(spark, load_ready, quoted=True))
    staging = with_source_position(replace_table(staging, posixpath.join(root, "staging")))
    return warehouse_of_clean_rows(spark, clean_rows(staging, keep=(SOURCE_FILE, SOURCE_ROW)), posixpath.join(root, "warehouse"))
