"""Named jobs over a folder of input tables.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds the input
tables (``ev_registrations.parquet`` and friends). Warehouse jobs build the
star schema once per session (see :func:`warehouse_for`) and read its stored
tables.
"""

from __future__ import annotations

import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltmart.functions.text import trim_spaces
from voltmart.operators import (
    associations, change_log, changes, charging_sites, differences, geo, learning, name_matching, providers, quality, reports, reshape, sketches,
)
from voltmart.operators.cleaning import (
    clean_rows,
    keep_condition,
    prepare_registrations,
    quarantine_rejected,
    staged_registrations,
    staging_rows,
)
from voltmart.plans import all_sources, daily_reports, refresh
from voltmart.plans.warehouse import build_warehouse as build_tables, table_row_counts, warehouse_for, warehouse_of_clean_rows
from voltmart.schemas import (
    CLEAN_COLUMNS,
    CLEAN_WIDTHS,
    DELIMITER_AUDIT_COLUMNS,
    FACT_COLUMNS,
    STAGING_WIDTHS,
    WAREHOUSE_KEYS,
)
from voltmart.session import output_dir
from voltmart.sources import csv_files, delivered_csv, report_csv
from voltmart.sources.store import replace_table
from voltmart.sources.tables import (
    SOURCE_FILE,
    SOURCE_ROW,
    input_signature,
    read_changes,
    read_csv_contents,
    read_csv_lines,
    read_registrations,
    read_utility_aliases,
    with_source_position,
)
from voltmart.streaming import change_feed, csv_deliveries, vehicle_watch

log = logging.getLogger(__name__)

# Outputs written earlier in this session from the same input files, reused by
# the jobs that build on them.
_written: dict[tuple[str, str, str, str], DataFrame] = {}
_INPUTS = ("ev_registrations", "registration_changes", "raw_csv_lines", "csv_files")


def _key(spark: SparkSession, kind: str, data_dir: str) -> tuple[str, str, str, str]:
    inputs = str(input_signature(spark, data_dir, _INPUTS))
    return (spark.sparkContext.applicationId, kind, data_dir.rstrip("/"), inputs)


def _remember(spark: SparkSession, kind: str, data_dir: str, df: DataFrame) -> DataFrame:
    _written[_key(spark, kind, data_dir)] = df
    return df


def _recall(spark: SparkSession, kind: str, data_dir: str) -> DataFrame | None:
    return _written.get(_key(spark, kind, data_dir))


def _reuse(spark: SparkSession, kind: str, data_dir: str, job) -> DataFrame:
    """The output of ``kind`` written earlier in this session, else run ``job`` to write it."""
    found = _recall(spark, kind, data_dir)
    return found if found is not None else job(spark, data_dir)


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean registration table (written by the warehouse build)."""
    return warehouse_for(spark, data_dir).clean.select(*CLEAN_COLUMNS)


def build_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).tables["dimVehicle"].select("VehicleKey", "Make", "Model", "VehicleLabel")


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).tables["dimLocation"].select(
        "LocationKey", "City", "County", "State", "PostalCode", "StateLabel"
    )


def build_dim_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).tables["dimUtility"].select("UtilityKey", "UtilityName", "UtilityLabel")


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).tables["dimDate"].select("DateKey", "ModelYear", "Decade", "EVEra")


def build_fact_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).fact.select(*FACT_COLUMNS)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the warehouse; one row per written table with its row count."""
    return table_row_counts(spark, warehouse_for(spark, data_dir, rebuild=True))


def star_join_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).star()


def preview_fact(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few fact rows for a visual check."""
    return warehouse_for(spark, data_dir).fact.select(*FACT_COLUMNS).limit(n)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw records to the fact table, one row per stage.

    Preparation and staging are projections of the raw records (they drop
    nothing), so all three share the raw count; the warehouse stages come
    from the counts recorded when its tables were written.
    """
    wh = warehouse_for(spark, data_dir)
    raw = read_registrations(spark, data_dir).select(F.lit(1)).count()
    counts = [
        ("raw", raw),
        ("prepared", raw),
        ("staging", raw),
        ("clean", wh.rows["EVClean"]),
        ("dimVehicle", wh.rows["dimVehicle"]),
        ("dimLocation", wh.rows["dimLocation"]),
        ("dimUtility", wh.rows["dimUtility"]),
        ("dimDate", wh.rows["dimDate"]),
        ("fact", wh.rows["factEVRegistration"]),
    ]
    return spark.createDataFrame(counts, "Stage string, Rows bigint")


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that do not reach the fact, with the first rule each fails; stored for review."""
    rejected = quarantine_rejected(read_registrations(spark, data_dir))
    return replace_table(rejected, posixpath.join(output_dir(spark, "quarantine", data_dir), "rejected_registrations"))


def _report(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(warehouse_for(spark, data_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


registrations_by_make = _report(reports.registrations_by_make)
bev_phev_by_year = _report(reports.bev_phev_by_year)
top_counties = _report(reports.top_counties)
cafv_eligibility_summary = _report(reports.cafv_eligibility_summary)
top_utilities = _report(reports.top_utilities)
adoption_by_era = _report(reports.adoption_by_era)
registrations_by_county = _report(reports.registrations_by_county)
registrations_by_location = _report(reports.registrations_by_location)
registrations_by_legislative_district = _report(reports.registrations_by_legislative_district)
msrp_summary_by_make = _report(reports.msrp_summary_by_make)
zero_range_share_by_year = _report(reports.zero_range_share_by_year)
model_range_stats = _report(reports.model_range_stats)
top_models_per_make = _report(reports.top_models_per_make)
make_yearly_growth = _report(reports.make_yearly_growth)
cumulative_registrations_by_type = _report(reports.cumulative_registrations_by_type)
city_rank_within_county = _report(reports.city_rank_within_county)
make_share_by_county = _report(reports.make_share_by_county)
utility_share_by_county = _report(reports.utility_share_by_county)
range_rollup_make_model = _report(reports.range_rollup_make_model)
type_era_state_cube = _report(reports.type_era_state_cube)
out_of_state_registrations = _report(reports.out_of_state_registrations)
range_percentiles_by_type_year = _report(reports.range_percentiles_by_type_year)
make_model_rollup_by_year = _report(reports.make_model_rollup_by_year)
range_and_type_associations = _report(associations.range_and_type_associations)


def era_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The era-and-decade report merged into one row per era."""
    return reshape.era_rollup(reports.adoption_by_era(warehouse_for(spark, data_dir)))


def chart_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.chart_makes(reports.registrations_by_make(warehouse_for(spark, data_dir)))


def chart_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.chart_counties(reports.top_counties(warehouse_for(spark, data_dir)))


def chart_cafv(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.chart_cafv(reports.cafv_eligibility_summary(warehouse_for(spark, data_dir)))


def chart_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    aliases = read_utility_aliases(spark, data_dir)
    return reshape.chart_utilities(
        reports.top_utilities(warehouse_for(spark, data_dir)), aliases, aliases.select(F.lit(1)).count()
    )


def chart_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.chart_eras(era_rollup(spark, data_dir))


def _prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_registrations(read_registrations(spark, data_dir))


def delimiter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commas left in the prepared text columns.

    Logs a warning per affected column and still writes the prepared records
    as the load-ready CSV file, as the preparation step does.
    """
    prepared = _prepared_rows(spark, data_dir)
    audit = quality.delimiter_audit(prepared, DELIMITER_AUDIT_COLUMNS)
    warn_commas(audit)
    csv_files.write_prepared_csv(prepared, posixpath.join(output_dir(spark, "prepared_csv", data_dir), "registrations"))
    return audit


def warn_commas(audit: DataFrame) -> None:
    for row in audit.filter(F.col("RowsWithComma") > 0).collect():
        log.warning("%s still has %d rows with commas", row["ColumnName"], row["RowsWithComma"])


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return quality.check_primary_keys(wh.tables, WAREHOUSE_KEYS)


FACT_FOREIGN_KEYS = [
    ("VehicleKey", "dimVehicle"),
    ("LocationKey", "dimLocation"),
    ("EVTypeKey", "dimEVType"),
    ("CAFVKey", "dimCAFV"),
    ("UtilityKey", "dimUtility"),
    ("DateKey", "dimDate"),
]


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    dims = [(fk, wh.tables[d], fk) for fk, d in FACT_FOREIGN_KEYS]
    return quality.check_foreign_keys(wh.fact, dims, {fk: wh.rows[d] for fk, d in FACT_FOREIGN_KEYS})


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    staged = staged_registrations(read_registrations(spark, data_dir))
    return quality.check_column_limits(staged, "staging", STAGING_WIDTHS).unionByName(
        quality.check_column_limits(wh.clean, "clean", CLEAN_WIDTHS)
    )


def duplicate_registration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_registration_audit(read_registrations(spark, data_dir)).select(
        "dol_vehicle_id", "Rows", "DistinctVersions", "ExactRepeats"
    )


def vin_prefix_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vin_prefix_conflicts(warehouse_for(spark, data_dir).clean).select(
        "VIN", "DistinctMakeModels", "Rows"
    )


def make_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.make_name_variants(warehouse_for(spark, data_dir).clean)


def _clean_filtered_raw(spark: SparkSession, data_dir: str, extra: tuple[str, ...]) -> DataFrame:
    """Raw rows passing the cleaning filter, with staged columns plus the named raw ones."""
    staged = staged_registrations(read_registrations(spark, data_dir), keep=extra)
    return staged.filter(keep_condition())


def utility_all_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _clean_filtered_raw(spark, data_dir, ("electric_utility",))
    return providers.utility_all_providers(providers.provider_lists(rows))


def utility_service_components(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _clean_filtered_raw(spark, data_dir, ("electric_utility",))
    return providers.utility_service_components(providers.provider_lists(rows))


def county_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _clean_filtered_raw(spark, data_dir, ("vehicle_location",)).select(
        trim_spaces("County").alias("County"), trim_spaces("State").alias("State"), "vehicle_location"
    )
    return geo.county_centroids(rows)


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _clean_filtered_raw(spark, data_dir, ("vehicle_location",))
    return geo.location_clusters(rows)


REPORT_SCHEMAS = {
    "registrations_by_make": "Make string, Registrations bigint, AvgElectricRange bigint, MaxElectricRange int",
    "bev_phev_by_year": "ModelYear int, EVEra string, EVTypeCode string, Registrations bigint, AvgElectricRange bigint",
    "top_counties": "County string, State string, Registrations bigint, AvgElectricRange bigint, BEVCount bigint, PHEVCount bigint",
    "cafv_eligibility_summary": "EVTypeCode string, CAFVShortLabel string, IsEligible string, Registrations bigint, AvgElectricRange bigint",
    "top_utilities": "UtilityLabel string, Registrations bigint, AvgElectricRange bigint, BEVCount bigint, PHEVCount bigint",
    "adoption_by_era": "EVEra string, Decade string, Registrations bigint, AvgElectricRange bigint, BEVCount bigint, PHEVCount bigint",
}


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six reports as headerless ordered CSV files; one row per file with its line count."""
    wh = warehouse_for(spark, data_dir)
    folder = output_dir(spark, "reports", data_dir)

    def export(name: str) -> tuple[str, int]:
        path = posixpath.join(folder, name)
        written = report_csv.export_report(getattr(reports, name)(wh), path)
        return name, spark.read.text(written).filter(F.col("value") != "").count()

    # Six small independent writes, submitted together.
    with ThreadPoolExecutor(max_workers=len(REPORT_SCHEMAS)) as pool:
        written = list(pool.map(export, REPORT_SCHEMAS))
    return _remember(spark, "reports_exported", data_dir, spark.createDataFrame(written, "Report string, Rows bigint"))


def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export registrations by make, then read the file back with its declared columns."""
    path = posixpath.join(output_dir(spark, "reports", data_dir), "registrations_by_make")
    if _recall(spark, "reports_exported", data_dir) is None:
        report_csv.export_report(reports.registrations_by_make(warehouse_for(spark, data_dir)), path)
    schema = T.StructType.fromDDL(REPORT_SCHEMAS["registrations_by_make"])
    return report_csv.read_report(spark, path, schema)


def _classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines parsed once and stored, partitioned by line kind.

    Records, quarantine and audit then read the stored parse (only the kinds
    and columns each needs) instead of parsing the text again.
    """
    folder = output_dir(spark, "csv", data_dir)
    classified = delivered_csv.classify_lines(read_csv_lines(spark, data_dir)).select(
        "file_name", "line_number", "line", "fields", "kind"
    )
    stored = replace_table(classified, posixpath.join(folder, "lines"), partition_by=["kind"])
    return _remember(spark, "csv_lines", data_dir, stored)


def preprocess_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines to load-ready records; writes records, quarantine and audit."""
    folder = output_dir(spark, "csv", data_dir)
    classified = _classified_lines(spark, data_dir)
    outputs = {
        "quarantine": delivered_csv.quarantined_lines(classified),
        "audit": delivered_csv.delivery_audit(classified),
        "prepared": delivered_csv.prepared_records(classified),
    }
    # Three independent writes of the stored parse, submitted together.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        written = {n: pool.submit(replace_table, df, posixpath.join(folder, n)) for n, df in outputs.items()}
        prepared = written["prepared"].result()
        for f in written.values():
            f.result()
    _remember(spark, "csv_audit", data_dir, written["audit"].result())
    warn_commas(quality.delimiter_audit(prepared, DELIMITER_AUDIT_COLUMNS))
    return _remember(spark, "csv_prepared", data_dir, prepared)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared CSV records loaded into the typed staging table ('' text back to null)."""
    folder = output_dir(spark, "csv", data_dir)
    prepared = _reuse(spark, "csv_prepared", data_dir, preprocess_raw_csv)
    staging = replace_table(staging_rows(prepared), posixpath.join(folder, "staging"))
    return _remember(spark, "csv_staging", data_dir, staging)


def clean_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning rules applied to staged CSV records, keeping file and line lineage."""
    staging = _reuse(spark, "csv_staging", data_dir, load_staging)
    return clean_rows(staging, keep=("file_name", "line_number"))


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per delivered file; written next to the quarantined lines."""
    audit = _recall(spark, "csv_audit", data_dir)
    if audit is not None:
        return audit
    folder = output_dir(spark, "csv", data_dir)
    classified = _reuse(spark, "csv_lines", data_dir, _classified_lines)
    replace_table(delivered_csv.quarantined_lines(classified), posixpath.join(folder, "quarantine"))
    audit = replace_table(delivered_csv.delivery_audit(classified), posixpath.join(folder, "audit"))
    return _remember(spark, "csv_audit", data_dir, audit)


def stream_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming ingest of delivered lines, run over all lines delivered so far."""
    return csv_deliveries.ingest_csv_deliveries(spark, data_dir)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies are brought together before any is dropped: no task holds a whole file split.
    return changes.distinct_changes(read_changes(spark, data_dir).repartition("change_id"))


def dedup_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed deduplicated by a restartable stream."""
    return change_feed.dedup_change_feed(spark, data_dir)


def apply_registration_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the registration records and store the current table."""
    current = changes.apply_changes(read_registrations(spark, data_dir), _changes(spark, data_dir))
    stored = replace_table(current, posixpath.join(output_dir(spark, "current", data_dir), "registrations"))
    return _remember(spark, "current", data_dir, stored)


def vehicle_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned location history of each vehicle from the change feed, stored as a table."""
    history = changes.location_history(_changes(spark, data_dir))
    return replace_table(history, posixpath.join(output_dir(spark, "current", data_dir), "location_history"))


def hourly_change_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per hour of effect and kind, on time versus late, from the streaming count."""
    return change_feed.hourly_change_counts(spark, data_dir)


def change_arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.arrival_lag_by_day(_changes(spark, data_dir))


def monthly_new_registrations_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.monthly_new_registrations(_changes(spark, data_dir))


def current_fleet_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    current = _reuse(spark, "current", data_dir, apply_registration_changes)
    return changes.fleet_by_county(current)


def county_fleet_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of every county at each month's end of the change feed, with arrivals and departures."""
    return changes.fleet_by_month(read_registrations(spark, data_dir), _changes(spark, data_dir))


def warehouse_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warehouse of its own from whole delivered CSV files; every registration with its labels."""
    staging = _stage_csv_files(spark, data_dir)
    rows = clean_rows(with_source_position(staging), keep=(SOURCE_FILE, SOURCE_ROW))
    root = posixpath.join(output_dir(spark, "csv_warehouse", data_dir), "warehouse")
    return warehouse_of_clean_rows(spark, rows, root).labelled()


def _stage_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table of whole delivered CSV files.

    Each step works on what the one before stored: parsed records (malformed
    ones are kept aside with file and text), the load-ready CSV, and the staging
    table loaded from it.
    """
    folder = output_dir(spark, "csv_warehouse", data_dir)
    records = delivered_csv.classify_lines(delivered_csv.split_records(read_csv_contents(spark, data_dir)))
    records = replace_table(records.select("file_name", "line_number", "line", "fields", "kind"), posixpath.join(folder, "records"), ["kind"])
    replace_table(delivered_csv.quarantined_lines(records), posixpath.join(folder, "quarantine"))
    prepared = delivered_csv.prepared_records(records)
    warn_commas(quality.delimiter_audit(prepared, DELIMITER_AUDIT_COLUMNS))
    load_ready = posixpath.join(folder, "load_ready")
    csv_files.write_prepared_csv(prepared, load_ready, quote_all=True)
    staging = replace_table(staging_rows(csv_files.load_staging_csv(spark, load_ready, quoted=True)), posixpath.join(folder, "staging"))
    return _remember(spark, "csv_files_staging", data_dir, staging)


def approx_distinct_vins_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct VINs per make among clean rows (HyperLogLog++)."""
    return sketches.approx_distinct(warehouse_for(spark, data_dir).clean, ["Make"], "VIN", "ApproxDistinctVins")


def approx_range_quantiles_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of range per make over the fact."""
    rows = warehouse_for(spark, data_dir).joined(dimVehicle=["Make"])
    q = sketches.approx_quantiles(rows, ["Make"], "ElectricRange", {"ApproxMedianRange": 0.5, "ApproxP90Range": 0.9})
    return q.select("Make", F.col("ApproxMedianRange").cast("int"), F.col("ApproxP90Range").cast("int"))


def approx_heavy_hitter_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(City, County, State) items with at least 1% of fact rows, from Misra-Gries summaries."""
    wh = warehouse_for(spark, data_dir)
    return sketches.heavy_hitter_places(wh.fact, wh.tables["dimLocation"], wh.rows["factEVRegistration"], support=0.01, error=0.0005)


def sampled_make_counts(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Registrations per make estimated from a 1% Bernoulli sample of the fact."""
    rows = warehouse_for(spark, data_dir).joined(dimVehicle=["Make"])
    sample = sketches.bernoulli_sample(rows, "EVFactKey", 0.01, seed)
    return sample.groupBy("Make").agg(F.count(F.lit(1)).cast("long").alias("SampledRows")).withColumn(
        "EstimatedRegistrations", (F.col("SampledRows") * 100).cast("double")
    )


def eligibility_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible versus not eligible, learned on most vehicles and predicted for held-out ones."""
    rows = warehouse_for(spark, data_dir).joined(
        dimDate=["ModelYear"], dimEVType=["EVTypeCode"], dimCAFV=["CAFVShortLabel"]
    ).filter(F.col("CAFVKey").isin(1, 2))
    return learning.eligibility_classifier(rows)


def range_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery range learned from make, model and year; estimated where it reads 0."""
    rows = warehouse_for(spark, data_dir).joined(dimVehicle=["Make", "Model"], dimDate=["ModelYear"]).filter(
        F.col("EVTypeKey") == 1
    )
    return learning.range_imputation(rows)


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the built warehouse without a rebuild; rows changed per table."""
    wh = warehouse_for(spark, data_dir)
    root = output_dir(spark, "warehouse_refreshed", data_dir)
    _, summary = refresh.refresh_warehouse(spark, wh, read_changes(spark, data_dir), root)
    return summary


def registrations_by_listed_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations and type counts per utility named anywhere in a registration's provider list.

    The warehouse keeps only the first provider; a utility planning charging
    capacity serves every address that lists it. Rows are the registrations
    that reach the fact table (cleaning filter passed, postal code present).
    """
    staged = staged_registrations(read_registrations(spark, data_dir), keep=("electric_utility",))
    rows = clean_rows(staged.filter(F.col("PostalCode").isNotNull()), keep=("electric_utility",))
    return providers.registrations_by_listed_provider(rows)


def daily_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report figures that each day's changes altered, kept up to date run by run."""
    root = output_dir(spark, "daily_reports", data_dir)
    inputs = input_signature(spark, data_dir)
    return daily_reports.update_reports(spark, read_registrations(spark, data_dir), read_changes(spark, data_dir), root, inputs)


def registration_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every change did to the register when it arrived, stored as a table."""
    log_rows = change_log.change_log(read_registrations(spark, data_dir), _changes(spark, data_dir))
    return replace_table(log_rows, posixpath.join(output_dir(spark, "current", data_dir), "change_log"))


def returning_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retirements with the vehicle's return within 30 days, from the feed as a stream."""
    return vehicle_watch.watch_feed(spark, data_dir, vehicle_watch.Returns())


def silent_vehicle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of which nothing was heard for 180 days, from the feed as a stream."""
    return vehicle_watch.watch_feed(spark, data_dir, vehicle_watch.Silences())


def utility_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display name of every provider named in the registrations, misspelt ones included."""
    return name_matching.display_names(utility_all_providers(spark, data_dir), read_utility_aliases(spark, data_dir))


def warehouse_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations that the warehouse holds in other numbers once it is built from the current registrations."""
    current = _reuse(spark, "current", data_dir, apply_registration_changes)
    after = build_tables(spark, with_source_position(current), output_dir(spark, "warehouse_of_current", data_dir))
    return differences.differing_rows(warehouse_for(spark, data_dir).labelled(), after.labelled())


PROFILED_COLUMNS = [
    "VIN", "County", "City", "State", "PostalCode", "ModelYear", "Make", "Model", "ElectricVehicleType", "CAFVEligibility",
    "ElectricRange", "BaseMSRP", "LegislativeDistrict", "ElectricUtilityClean",
]


def charging_site_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal areas for charging sites, in the order in which they reach the most vehicles not yet served."""
    rows = geo.with_point(_clean_filtered_raw(spark, data_dir, ("vehicle_location",)))
    usable = "PostalCode IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90"
    return charging_sites.charging_sites(rows.where(usable))


def reports_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports over snapshot, delivered CSV files and change feed together."""
    received = [
        staged_registrations(read_registrations(spark, data_dir)),
        _reuse(spark, "csv_files_staging", data_dir, _stage_csv_files),
        _reuse(spark, "csv_staging", data_dir, load_staging),
    ]
    return all_sources.reports_of(spark, received, read_changes(spark, data_dir), output_dir(spark, "all_sources", data_dir))
