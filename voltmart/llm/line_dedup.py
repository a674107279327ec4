"""Removal of boilerplate lines that spread over many sites.

How often a line occurs says little; on how many distinct sites it occurs does.
Each line hash gets a small HyperLogLog sketch of its sites; sketches merge by
aggregation, so a line with a third of all occurrences is no bottleneck. Lines
whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.texts import read_table
from voltmart.session import ensure_checkpoint_dir

#: A line on at least this many distinct sites is boilerplate.
MIN_SITES = 5
SKETCH_LOG2 = 10
#: Estimates this part above or below the threshold are settled by an exact count: over four standard errors.
NEAR = 0.15


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _sites_by_line(docs: DataFrame, site: str) -> DataFrame:
    """One row for each line that is not blank: h, site. A null site counts as one named by the empty string."""
    lines = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    return lines.where(F.btrim("line", F.lit(" \t\r")) != "").select(_line_hash(F.col("line")).alias("h"), "site")


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes h of the lines that occur on at least ``min_sites`` distinct sites."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _sites_by_line(docs, site)
    spread = lines.groupBy("h").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2))).alias("sites"))
    spread = spread.where(F.col("sites") >= min_sites * (1 - NEAR)).checkpoint()
    sure = spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("h")
    unsure = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("h")
    counted = lines.join(unsure, "h", "left_semi").distinct().groupBy("h").count()
    return sure.union(counted.where(F.col("count") >= min_sites).select("h")).checkpoint()


def without_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """doc_id, n_removed and the text without its boilerplate lines, one row for each row of ``docs``.

    Lines are compared without blanks at either end; blank lines always stay. A
    null text stays null. Other columns of ``docs`` are left out.
    """
    spread = boilerplate_lines(docs, site, min_sites)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    lines = keyed.select("row", F.explode(F.transform(F.split("text", "\n"), lambda l: _line_hash(l))).alias("h"))
    found = lines.join(spread, "h").groupBy("row").agg(F.collect_set("h").alias("found"))
    split = F.split("text", "\n")
    kept = F.filter(split, lambda l: (F.btrim(l, F.lit(" \t\r")) == "") | ~F.array_contains("found", _line_hash(l)))
    cleaned = keyed.join(found, "row", "left").withColumn("kept", F.when(F.col("found").isNull(), None).otherwise(kept))
    return cleaned.select(
        "doc_id",
        F.when(F.col("found").isNull(), 0).otherwise(F.size(split) - F.size("kept")).cast("long").alias("n_removed"),
        F.when(F.col("found").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return without_boilerplate(read_table(spark, data_dir, "documents"))
