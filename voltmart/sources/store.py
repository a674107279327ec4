"""Writing tables as full refreshes that survive a failed write.

A table is a folder of versions. Each write goes into a version of its own,
and the newest one that Spark finished (its ``_SUCCESS`` marker is there) is
the table. A write that fails leaves the table as it was, a rerun simply adds
the next version, and DataFrames handed out earlier keep reading theirs.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of the table at ``path``."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(posixpath.join(path, name, "_SUCCESS"))):
            return posixpath.join(path, name)
    return None


def finished_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and current version of every table in ``folder`` that has a finished one."""
    fs, hpath, _ = _fs_and_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    versions = {name: current_version(spark, posixpath.join(folder, name)) for name in names}
    return {name: version for name, version in versions.items() if version}


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version of the table at ``path``; returns the version's folder."""
    folder = posixpath.join(path, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    try:
        write(folder)
    except BaseException:
        delete_folder(spark, folder)
        raise
    return folder


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh: write ``df`` as the table at ``path`` and return it read back.

    Reading the written files back cuts the lineage, so later steps start from
    stored data.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    return df.sparkSession.read.parquet(write_version(df.sparkSession, path, writer.parquet))


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as last written."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(version)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote in this run."""
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.delete(hpath, True)
