"""Approximate and sampled aggregates with bounded memory and stated error.

* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* quantiles: Greenwald-Khanna style summaries (``percentile_approx``);
* heavy hitters: Misra-Gries summaries, one per partition, summed;
* sampling: per-row Bernoulli draws from a seeded hash of the row key, so a
  row's draw does not depend on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltmart.operators.star import join_dimension


def approx_distinct(df: DataFrame, group: Sequence[str], col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values of ``col`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def approx_quantiles(
    df: DataFrame, group: Sequence[str], col: str, targets: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``col`` per group; each result is one of the group's values.

    The rank error is at most 1/accuracy of the group's value count.
    """
    values = df.filter(F.col(col).isNotNull())
    q = F.percentile_approx(col, list(targets.values()), accuracy)
    agg = values.groupBy(*group).agg(q.alias("_q"))
    return agg.select(*group, *[F.col("_q")[i].alias(name) for i, name in enumerate(targets)])


def misra_gries_counter(keys: Sequence[str], capacity: int):
    """A per-partition Misra-Gries pass over Arrow batches, as a closure for ``mapInPandas``.

    Keeps at most ``capacity`` counters. Each batch's exact counts are merged
    into the counters; when more than ``capacity`` remain, the
    (capacity+1)-th largest count is subtracted from all and non-positive
    ones dropped. Every estimate is then a lower bound within
    n / (capacity + 1) of the true count among the partition's n rows.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = None
        for pdf in batches:
            counts = pdf.groupby(keys, dropna=False).size()
            counters = counts if counters is None else counters.add(counts, fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        if counters is not None and len(counters):
            out = counters.rename("count").reset_index()
            out.columns = [*keys, "count"]
            out["count"] = out["count"].astype("int64")
            yield out

    return run


def heavy_hitters(df: DataFrame, keys: Sequence[str], rows: int, support: float, error: float) -> DataFrame:
    """Items holding at least ``support`` of all ``rows``, found in one pass with bounded memory.

    Per-partition Misra-Gries summaries with 1/error counters are summed by
    item with a Spark aggregation; summed estimates stay lower bounds within
    ``error * rows`` of the truth. Items whose estimate reaches
    ``(support - error) * rows`` are returned, so every item at ``support`` is
    included and none below ``support - error``.
    """
    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField("count", T.LongType())])
    summaries = df.select(*keys).mapInPandas(misra_gries_counter(keys, int(1 / error) + 1), schema)
    totals = summaries.groupBy(*keys).agg(F.sum("count").cast("double").alias("EstimatedRows"))
    return totals.filter(F.col("EstimatedRows") >= F.lit((support - error) * rows))


def heavy_hitter_places(fact: DataFrame, locations: DataFrame, rows: int, support: float, error: float) -> DataFrame:
    """Cities with at least ``support`` of all fact rows.

    Postal codes of one city share its number (its smallest location key). Only
    these numbers go through the sketch; the few that are left get their names.
    """
    city = ["City", "County", "State"]
    numbered = locations.select("LocationKey", *city, F.min("LocationKey").over(Window.partitionBy(*city)).alias("CityKey"))
    keys = join_dimension(fact.select("LocationKey"), numbered.select("LocationKey", "CityKey"), ["LocationKey"], rows)
    found = heavy_hitters(keys, ["CityKey"], rows, support, error)
    # At most 1 / (support - error) cities are left.
    return numbered.where("LocationKey = CityKey").join(F.broadcast(found), "CityKey").select(*city, "EstimatedRows")


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, drawn from a seeded hash of its key."""
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.filter(draw < F.lit(int(round(fraction * buckets))))
