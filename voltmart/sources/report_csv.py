"""Report files: headerless, ordered CSV for charting, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltmart.operators.ordering import sort_rows
from voltmart.sources.store import current_version, write_version


def export_report(df: DataFrame, path: str) -> str:
    """Write a report as one headerless CSV file, rows in Rank order, without Rank; returns its folder.

    Nulls are empty fields. A report has one row per dimension member at most,
    so gathering it into one file is cheap; the rows are sorted before the
    single-partition coalesce, which keeps their order.
    """
    out = sort_rows(df, [F.col("Rank")]).drop("Rank").coalesce(1)
    writer = out.write.option("header", False).option("nullValue", "").option(
        "escape", '"'
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return write_version(df.sparkSession, path, writer.csv)


def read_report(spark: SparkSession, path: str, schema: T.StructType, rank: str = "Rank") -> DataFrame:
    """Read a headerless report back under the given columns, restoring order as ``rank``.

    Tolerates a leading byte-order mark and carriage-return line ends. Each
    file is read whole so its line numbers are exact; a report file is small
    by construction.
    """
    files = spark.read.text(current_version(spark, path) or path, wholetext=True)
    text = F.regexp_replace(F.col("value"), "^\ufeff", "")
    lines = files.select(F.posexplode(F.split(text, "\r?\n")).alias("_pos", "_line")).filter(
        F.col("_line") != ""
    )
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = lines.select(
        (F.col("_pos") + 1).cast("int").alias(rank),
        F.from_csv(F.col("_line"), ddl, {"nullValue": "", "escape": '"', "mode": "FAILFAST"}).alias("_r"),
    )
    return parsed.select(rank, *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])
