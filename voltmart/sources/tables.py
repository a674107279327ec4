"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.schemas import CSV_FILE, RAW_CSV_LINE, RAW_REGISTRATION, REGISTRATION_CHANGE, UTILITY_ALIAS

SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"
#: Each micro-batch has a fixed cost, such as committing all state, so the number
#: of batches follows the size of a table and not the number of its files.
BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_registrations(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    """Raw registration records.

    With ``with_position`` each row also carries its source file and row
    position, which give a stable order for numbering rows across reruns.
    """
    df = spark.read.schema(RAW_REGISTRATION).parquet(table_path(data_dir, "ev_registrations"))
    return with_source_position(df) if with_position else df


def with_source_position(stored: DataFrame) -> DataFrame:
    """Add the file and row position that each row of a Parquet table was read from."""
    return stored.select(
        "*", F.col("_metadata.file_path").alias(SOURCE_FILE), F.col("_metadata.row_index").alias(SOURCE_ROW)
    )


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registration change feed, as delivered (replays included)."""
    return spark.read.schema(REGISTRATION_CHANGE).parquet(table_path(data_dir, "registration_changes"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered CSV files."""
    return spark.read.schema(RAW_CSV_LINE).parquet(table_path(data_dir, "raw_csv_lines"))


def read_csv_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, each held whole in one row."""
    return spark.read.schema(CSV_FILE).parquet(table_path(data_dir, "csv_files"))


def read_utility_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short display names of utilities."""
    return spark.read.schema(UTILITY_ALIAS).parquet(table_path(data_dir, "utility_aliases"))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A table read as a stream of its parquet files, whether it is one file or a folder of part files.

    A micro-batch takes files of about BATCH_BYTES together, at least one.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    is_folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if is_folder:
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def input_signature(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("ev_registrations",)) -> list[list]:
    """For each named table that exists, its number of files and a digest of their paths, sizes and modification times.

    Spark lists the files and adds up the digest, so the driver's work does not
    follow their number; file contents are not read.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        if path.getFileSystem(conf).exists(path):
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
            mark = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
            count, digest = files.agg(F.count(F.lit(1)), mark).first()
            out.append([name, count, str(digest)])
    return out
