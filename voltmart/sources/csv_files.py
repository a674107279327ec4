"""Registration data as real CSV files: the raw download, the load-ready file, staging.

* :func:`read_raw_csv` reads raw files with a header; every field arrives as
  text, missing-value tokens become null, then the declared types are cast.
* :func:`write_prepared_csv` writes load-ready records: header, fields quoted
  only where needed, '' and null both written as an empty field.
* :func:`load_staging_csv` loads a load-ready file as a comma-delimited bulk
  load does: 15 typed columns by position, header skipped, no quote handling,
  an empty field becomes null; a malformed row fails the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltmart.schemas import CSV_HEADER_NAMES, MISSING_TOKENS, PREPARED, PREPARED_COLUMNS, RAW_REGISTRATION
from voltmart.sources.store import current_version, write_version


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    return df.drop(*names)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the columns new names by position; any other column count is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def read_raw_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Raw registration files (header, quoted fields) as typed raw records.

    Fields are read as text under the delivered header names, missing tokens
    become null, and each column is cast to its declared raw type (a value
    that does not parse becomes null rather than failing the read). With
    ``line_breaks``, quoted fields may hold line breaks, which all become line
    feeds; each file is then read by one task.
    """
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in CSV_HEADER_NAMES])
    df = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for name, field in zip(CSV_HEADER_NAMES, RAW_REGISTRATION.fields):
        c = F.when(~F.col(f"`{name}`").isin(*MISSING_TOKENS), F.col(f"`{name}`"))
        if isinstance(field.dataType, T.DoubleType):
            c = c.try_cast("double")
        elif not isinstance(field.dataType, T.StringType):
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_prepared_csv(prepared: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write load-ready records with a header; quote only where needed unless told otherwise, '' written empty."""
    writer = (
        prepared.select(*PREPARED_COLUMNS)
        .write.option("header", True)
        .option("quoteAll", quote_all)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    write_version(prepared.sparkSession, path, writer.csv)


def load_staging_csv(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """A load-ready file as the typed staging table: by position, empty is null.

    With ``quoted``, quoted fields are understood, which may hold commas, quotes
    and line breaks; otherwise a quote is a character like any other.
    """
    reader = spark.read.option("multiLine", True).option("escape", '"') if quoted else spark.read
    return (
        reader.option("header", True)
        .option("quote", '"' if quoted else "\u0000")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .schema(PREPARED)
        .csv(current_version(spark, path) or path)
    )
