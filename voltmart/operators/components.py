"""Connected components of a graph given as a table of links.

Each round applies two star operations: every node's larger neighbours are
linked to its smallest neighbour, then every node's smaller neighbours are.
Chains shorten to stars in a number of rounds that grows with the logarithm of
their length, links never outnumber those given, and only equi-joins and
pre-aggregated minima are used, so one node with very many links is no
bottleneck. Each round is written and read back, which cuts lineage and keeps
the size estimates true.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.session import shared_root
from voltmart.sources.store import delete_folder


def _stars(links: DataFrame) -> DataFrame:
    """One round over links (node, low) with node > low."""
    both = links.union(links.select("low", "node")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    large = both.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), F.col("m").alias("low"))
    large = large.distinct()
    roots = large.groupBy("node").agg(F.min("low").alias("m"))
    joined = large.join(roots, "node")
    small = joined.where("low > m").select(F.col("low").alias("node"), F.col("m").alias("low"))
    return small.union(roots.toDF("node", "low")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest node reachable from each linked node: columns node, component.

    Links may repeat, run either way or lead to their own start. Null ends are
    ignored. A node whose only links lead to itself is not returned.
    """
    spark = links.sparkSession
    folder = posixpath.join(shared_root(spark), "_components", uuid.uuid4().hex)

    def stored(df: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        path = posixpath.join(folder, str(turn))
        df.write.parquet(path)
        kept = spark.read.parquet(path)
        mark = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
        return kept, tuple(kept.agg(F.count(F.lit(1)), mark).first())

    ordered = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    turn, (current, mark) = 0, stored(ordered.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") > F.col("low"))).distinct(), 0)
    while mark[0]:
        following, new_mark = stored(_stars(current), turn + 1)
        delete_folder(spark, posixpath.join(folder, str(turn)))
        turn, current, same, mark = turn + 1, following, new_mark == mark, new_mark
        if same:
            break
    return current.toDF("node", "component")
