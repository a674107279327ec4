"""The warehouse build: raw records to a stored star schema.

Order of work, each step reading the stored output of the one before:

1. clean rows, numbered in source order (``CleanID``) and written as ``EVClean``;
2. four derived dimensions from the stored clean table, plus two seeded ones;
3. the fact table, looking dimensions up with size-checked broadcast joins.

Every table is a full refresh: a rerun on the same input rewrites the same
rows with the same keys. Reports then read the stored tables, so the raw
records are cleaned once however many reports run.
"""

from __future__ import annotations

import datetime
import json
import posixpath
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart import __version__
from voltmart.operators.cleaning import clean_rows, staged_registrations
from voltmart.operators.dimensions import dim_cafv, dim_date, dim_ev_type, dim_location, dim_utility, dim_vehicle
from voltmart.operators.keys import key_by_position, key_stored_rows
from voltmart.operators.star import fact_rows, join_dimension, star_join, with_dimensions
from voltmart.schemas import CLEAN_COLUMNS, FACT_COLUMNS, WAREHOUSE_KEYS
from voltmart.session import output_dir
from voltmart.sources.store import current_version, delete_folder, open_table, replace_table, write_version
from voltmart.sources.tables import SOURCE_FILE, SOURCE_ROW, input_signature, read_registrations, with_source_position

DIMENSIONS = ["dimVehicle", "dimLocation", "dimEVType", "dimCAFV", "dimUtility", "dimDate"]


@dataclass
class Warehouse:
    """Handle on a built warehouse: stored tables and their row counts."""

    root: str
    tables: dict[str, DataFrame]
    rows: dict[str, int] = field(default_factory=dict)

    @property
    def clean(self) -> DataFrame:
        return self.tables["EVClean"]

    @property
    def fact(self) -> DataFrame:
        return self.tables["factEVRegistration"]

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {n: self.tables[n] for n in DIMENSIONS}

    def joined(self, **wanted: Sequence[str]) -> DataFrame:
        """Fact rows joined to the named dimensions, e.g. ``joined(dimVehicle=["Make"])``."""
        return with_dimensions(self.fact, self.dims, self.rows, wanted)

    def star(self) -> DataFrame:
        return star_join(self.fact, self.dims, self.rows)

    def labelled(self) -> DataFrame:
        """Every registration with its own values and its dimensions' labels, without surrogate keys."""
        rows = self.joined(
            dimVehicle=["Make", "Model"], dimLocation=["City", "County", "State", "PostalCode", "StateLabel"],
            dimEVType=["EVTypeCode"], dimUtility=["UtilityLabel"], dimDate=["ModelYear", "EVEra"],
        )
        eligibility = self.tables["dimCAFV"].select("CAFVKey", "CAFVShortLabel")
        return join_dimension(rows, eligibility, ["CAFVKey"], self.rows["dimCAFV"], how="left").select(
            "DOLVehicleID", "Make", "Model", "City", "County", "State", "PostalCode", "StateLabel", "EVTypeCode", "CAFVShortLabel",
            "UtilityLabel", "ModelYear", "EVEra", "ElectricRange", "BaseMSRP", "LegislativeDistrict",
        )


def kept_rows(raw_with_position: DataFrame) -> DataFrame:
    """Clean rows of raw records with their source position, not yet keyed."""
    staged = staged_registrations(raw_with_position, keep=(SOURCE_FILE, SOURCE_ROW))
    return clean_rows(staged, keep=(SOURCE_FILE, SOURCE_ROW))


def clean_registrations(raw_with_position: DataFrame) -> DataFrame:
    """Clean rows of raw records, keyed 1..n in source order by ``CleanID``."""
    return key_by_position(kept_rows(raw_with_position), "CleanID", SOURCE_FILE, SOURCE_ROW).select(*CLEAN_COLUMNS)


def build_warehouse(spark: SparkSession, raw_with_position: DataFrame, root: str) -> Warehouse:
    """Build and store the clean table, six dimensions and the fact of raw records under ``root``."""
    return warehouse_of_clean_rows(spark, kept_rows(raw_with_position), root)


def warehouse_of_clean_rows(spark: SparkSession, kept: DataFrame, root: str) -> Warehouse:
    """Number clean rows by their source position, and store them, six dimensions and the fact under ``root``."""
    tables: dict[str, DataFrame] = {}
    rows: dict[str, int] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        tables[name] = replace_table(df, posixpath.join(root, name))
        rows[name] = tables[name].count()
        return tables[name]

    def store_keyed(name: str, rows: DataFrame, key: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Rows are written before they have keys: these follow from where a row is stored."""
        unkeyed = write_version(spark, posixpath.join(root, "_unkeyed", name), rows.write.parquet)
        table = store(name, key(spark.read.parquet(unkeyed)))
        delete_folder(spark, unkeyed)
        return table

    clean = store_keyed("EVClean", kept, lambda rows: key_stored_rows(rows, "CleanID", [SOURCE_FILE], SOURCE_ROW, [SOURCE_FILE]).select(*CLEAN_COLUMNS))
    # The six dimensions are independent: their jobs are submitted together
    # and share the cluster; the fact waits for all of them.
    builds = {
        "dimVehicle": lambda: dim_vehicle(clean),
        "dimLocation": lambda: dim_location(clean),
        "dimEVType": lambda: dim_ev_type(spark),
        "dimCAFV": lambda: dim_cafv(spark),
        "dimUtility": lambda: dim_utility(clean),
        "dimDate": lambda: dim_date(clean),
    }
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        for done in [pool.submit(lambda n=n, b=b: store(n, b())) for n, b in builds.items()]:
            done.result()
    # Where ids follow each other in a stored file, they differ from the rows' places by the same number.
    ordered = with_source_position(clean).withColumn(SOURCE_ROW, F.col("CleanID") - F.col(SOURCE_ROW))
    run = [SOURCE_FILE, SOURCE_ROW]
    facts = fact_rows(ordered, {n: tables[n] for n in DIMENSIONS}, rows, keep=run)
    store_keyed("factEVRegistration", facts, lambda rows: key_stored_rows(rows, "EVFactKey", run, "CleanID").select(*FACT_COLUMNS))
    return Warehouse(root, tables, rows)


def table_row_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per written table with its row count, in build order."""
    data = [(name, wh.rows[name]) for name, _ in WAREHOUSE_KEYS]
    return spark.createDataFrame(data, "TableName string, Rows bigint")


_built: dict[tuple[str, str, str], Warehouse] = {}
_lock = threading.Lock()

CURRENT = "_current"


def publish(spark: SparkSession, base: str, wh: Warehouse, signature: list[list]) -> None:
    """Point ``base/_current`` at a finished build, with what it read and wrote."""
    body = json.dumps({"version": __version__, "inputs": signature, "root": wh.root, "rows": wh.rows}, sort_keys=True)
    replace_table(spark.createDataFrame([(body,)], "manifest string"), posixpath.join(base, CURRENT))


def stored_warehouse(spark: SparkSession, base: str, signature: list[list]) -> Warehouse | None:
    """The current build under ``base`` if it was made by this version from the same inputs."""
    pointer = posixpath.join(base, CURRENT)
    if current_version(spark, pointer) is None:
        return None
    body = json.loads(open_table(spark, pointer).first()["manifest"])
    if body.get("version") != __version__ or body.get("inputs") != signature:
        return None
    root = body["root"]
    names = [name for name, _ in WAREHOUSE_KEYS]
    if not all(current_version(spark, posixpath.join(root, n)) for n in names):
        return None
    tables = {n: open_table(spark, posixpath.join(root, n)) for n in names}
    return Warehouse(root, tables, {n: int(body["rows"][n]) for n in names})


def new_build_root(base: str) -> str:
    """A fresh folder for one build; earlier builds stay readable while it is written."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return posixpath.join(base, f"build-{stamp}-{uuid.uuid4().hex[:8]}")


def warehouse_for(spark: SparkSession, data_dir: str, rebuild: bool = False) -> Warehouse:
    """The warehouse built from ``data_dir``'s registrations.

    Built once per session and state of the input files. The current build stored by an earlier session
    is reused when its manifest shows the same library version and the same
    input files (path, size, modification time). Otherwise, or with
    ``rebuild``, a full refresh is written into a new build folder and then
    published as current, so tables already handed out keep reading the
    build they came from.
    """
    signature = input_signature(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), json.dumps(signature))
    with _lock:
        if rebuild or key not in _built:
            base = output_dir(spark, "warehouse", data_dir)
            wh = None if rebuild else stored_warehouse(spark, base, signature)
            if wh is None:
                raw = read_registrations(spark, data_dir, with_position=True)
                wh = build_warehouse(spark, raw, new_build_root(base))
                publish(spark, base, wh, signature)
            _built[key] = wh
        return _built[key]

