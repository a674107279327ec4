"""Data-quality checks: each returns a small DataFrame of counts.

All checks are single aggregations (or an anti join plus an aggregation), so
they cost one scan of the table they check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.functions.text import collapse_unicode_space
from voltmart.operators.star import join_dimension


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def delimiter_audit(prepared: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose value contains a comma, per column; one row per column, 0 when none."""
    counts = prepared.agg(
        *[F.count_if(F.coalesce(F.col(c).contains(","), F.lit(False))).alias(c) for c in columns]
    )
    return counts.unpivot([], list(columns), "ColumnName", "RowsWithComma")


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """NullKeys (rows with a null key) and DuplicateKeys (non-null keys held by several rows)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("NullKeys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("long").alias("DuplicateKeys"),
    ).select(F.lit(table).alias("TableName"), F.lit(key).alias("KeyColumn"), "NullKeys", "DuplicateKeys")


def check_primary_keys(tables: dict[str, DataFrame], keys: Sequence[tuple[str, str]]) -> DataFrame:
    return _union([check_primary_key(tables[t], t, k) for t, k in keys])


def check_foreign_keys(
    fact: DataFrame, dims: Sequence[tuple[str, DataFrame, str]], dim_rows: dict[str, int | None]
) -> DataFrame:
    """OrphanRows (non-null key absent from the dimension) and NullRows, one row per fact key.

    ``dims`` lists (fact key, dimension, dimension key). The fact is read once:
    each row looks up all its keys, and one aggregation counts every outcome.
    """
    rows, counts = fact.select(*[fk for fk, _, _ in dims]), []
    for fk, dim, dim_key in dims:
        keys = dim.select(F.col(dim_key).alias(fk), F.lit(True).alias(f"_has_{fk}")).distinct()
        rows = join_dimension(rows, keys, [fk], dim_rows.get(fk), how="left")
        counts += [
            F.count_if(F.col(fk).isNotNull() & F.col(f"_has_{fk}").isNull()).alias(f"_orphans_{fk}"),
            F.count_if(F.col(fk).isNull()).alias(f"_nulls_{fk}"),
        ]
    results = [
        F.struct(F.lit(fk).alias("ForeignKey"), F.col(f"_orphans_{fk}").alias("OrphanRows"), F.col(f"_nulls_{fk}").alias("NullRows"))
        for fk, _, _ in dims
    ]
    return rows.agg(*counts).select(F.inline(F.array(*results)))


def check_column_limits(df: DataFrame, table: str, widths: Sequence[tuple[str, int]]) -> DataFrame:
    """Rows whose text is longer than its declared width (in code points); nulls never count."""
    counts = df.agg(*[F.count_if(F.length(F.col(c)) > n).cast("long").alias(c) for c, n in widths])
    long = counts.unpivot([], [c for c, _ in widths], "ColumnName", "RowsOverLimit")
    limit = F.create_map(*[F.lit(x) for c, n in widths for x in (c, n)])
    return long.select(
        F.lit(table).alias("TableName"),
        "ColumnName",
        F.element_at(limit, F.col("ColumnName")).cast("int").alias("MaxLength"),
        "RowsOverLimit",
    )


def duplicate_registration_audit(raw: DataFrame, id_col: str = "dol_vehicle_id") -> DataFrame:
    """Ids held by several raw rows: rows, distinct versions and exact repeats.

    Counted first per distinct full row, then per id: two aggregations, each
    pre-aggregated per task, so one id repeated a million times is never
    gathered in one place as rows.
    """
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy(id_col).agg(
        F.sum("_copies").cast("long").alias("Rows"),
        F.count(F.lit(1)).cast("long").alias("DistinctVersions"),
    )
    return per_id.filter(F.col("Rows") > 1).withColumn("ExactRepeats", F.col("Rows") - F.col("DistinctVersions"))


def vin_prefix_conflicts(clean: DataFrame) -> DataFrame:
    """VINs recorded with two or more distinct (Make, Model) pairs among clean rows."""
    pairs = clean.groupBy("VIN", "Make", "Model").agg(F.count(F.lit(1)).alias("_n"))
    per_vin = pairs.groupBy("VIN").agg(
        F.count(F.lit(1)).cast("long").alias("DistinctMakeModels"), F.sum("_n").cast("long").alias("Rows")
    )
    return per_vin.filter(F.col("DistinctMakeModels") >= 2)


def normalized_name(c: str):
    """Upper-cased (full case mapping) with each whitespace run made one space and the ends stripped."""
    return collapse_unicode_space(F.upper(F.col(c)))


def make_name_variants(clean: DataFrame) -> DataFrame:
    """Make spellings that differ only in case or white space, with their row counts."""
    spellings = clean.groupBy("Make").agg(F.count(F.lit(1)).cast("long").alias("Rows")).withColumn(
        "NormalizedMake", normalized_name("Make")
    )
    variants = spellings.groupBy("NormalizedMake").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        spellings.join(variants.filter(F.col("_spellings") >= 2), ["NormalizedMake"], "left_semi")
        .select("NormalizedMake", "Make", "Rows")
    )
