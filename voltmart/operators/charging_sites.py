"""Choosing charging sites: each new site reaches the most vehicles not yet served.

Positions become points in space and meet in cubes as wide as the reach, so only
neighbours are compared, also across the date line and at the poles. Vehicles
reached by the same sites are counted together. Sites are then chosen in rounds:
one that is ahead of every other site it shares open vehicles with would be
chosen before them anyway, so all such sites are taken at once. The result is
the same as choosing one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
REACH_KM = 10.0


def distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance on a sphere."""
    lon1, lat1, lon2, lat2 = (F.radians(c) for c in (lon1, lat1, lon2, lat2))
    h = F.sin((lat2 - lat1) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(width: float, lon: str, lat: str) -> list[Column]:
    """The cube that holds a position on the sphere."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [F.floor(EARTH_KM * c / width) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def reached(places: DataFrame, sites: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Each place (longitude, latitude, rows) beside every site (PostalCode, Longitude, Latitude) within reach, with km."""
    axes = ["x", "y", "z"]
    cubes = sites.select("*", *[c.alias(a) for c, a in zip(_cube(reach_km, "Longitude", "Latitude"), axes)])
    for a in axes:
        cubes = cubes.withColumn(a, F.explode(F.sequence(F.col(a) - 1, F.col(a) + 1)))
    near = places.select("*", *[c.alias(a) for c, a in zip(_cube(reach_km, "longitude", "latitude"), axes)])
    # Spark's column names ignore case, so the site's position goes by names of its own.
    cubes = cubes.toDF("PostalCode", "site_lon", "site_lat", *axes)
    km = distance_km(F.col("longitude"), F.col("latitude"), F.col("site_lon"), F.col("site_lat"))
    return near.join(cubes, axes).select("longitude", "latitude", "rows", "PostalCode", km.alias("km")).where(F.col("km") <= reach_km)


def _chosen(groups: DataFrame) -> DataFrame:
    """PostalCode and NewRows of the chosen sites; ``groups`` has arrays of sites and the rows that just these reach."""
    open_groups, rounds = groups.withColumn("id", F.monotonically_increasing_id()).checkpoint(), []
    while not open_groups.isEmpty():
        pairs = open_groups.select("id", "rows", F.explode("sites").alias("PostalCode"))
        gains = pairs.groupBy("PostalCode").agg(F.sum("rows").alias("NewRows"))
        ahead = F.max_by("PostalCode", F.struct("NewRows", -F.col("PostalCode")))
        leaders = pairs.join(gains, "PostalCode").groupBy("id").agg(ahead.alias("leader"))
        led = pairs.join(leaders, "id").groupBy("PostalCode").agg(F.bool_and(F.col("leader") == F.col("PostalCode")).alias("first"))
        taken = gains.join(led.where("first"), "PostalCode").select("PostalCode", "NewRows").checkpoint()
        rounds.append(taken)
        served = pairs.join(taken, "PostalCode", "left_semi").select("id").distinct()
        open_groups = open_groups.join(served, "id", "left_anti").checkpoint()
    found = groups.sparkSession.createDataFrame([], "PostalCode int, NewRows long")
    for taken in rounds:
        found = found.union(taken)
    return found


def charging_sites(rows: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Sites in order of choice: Rank, PostalCode, Longitude, Latitude, NewRows, NearestRows, FarRows.

    ``rows`` has PostalCode, longitude and latitude, none null; repeated rows
    count each time. Every postal code is a possible site at the mean position of
    its rows. Equal gains go to the smaller postal code, equal distances to the
    lower rank. Rows out of reach of every site still have a nearest one. An
    empty table gives no sites.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select(F.col("PostalCode").cast("int"), "longitude", "latitude")
    sites = rows.groupBy("PostalCode").agg(F.avg("longitude").alias("Longitude"), F.avg("latitude").alias("Latitude")).checkpoint()
    places = rows.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    pairs = reached(places, sites, reach_km).checkpoint()
    at = ["longitude", "latitude", "rows"]
    groups = pairs.groupBy(*at).agg(F.array_sort(F.collect_set("PostalCode")).alias("sites"))
    chosen = _chosen(groups.groupBy("sites").agg(F.sum("rows").alias("rows")))
    # One row for each postal code at most, so one task can number them.
    rank = F.row_number().over(Window.orderBy(F.desc("NewRows"), "PostalCode"))
    ranked = chosen.join(sites, "PostalCode").select(rank.alias("Rank"), "PostalCode", "Longitude", "Latitude", "NewRows").checkpoint()

    best = F.min(F.struct("km", "Rank")).alias("best")
    near = pairs.join(ranked.select("Rank", "PostalCode"), "PostalCode").groupBy(*at).agg(best)
    near = near.select("rows", "best.Rank", F.lit(False).alias("far"))
    beyond = places.join(pairs.select("longitude", "latitude").distinct(), ["longitude", "latitude"], "left_anti")
    # Three numbers for each five-digit postal code at most.
    held = ranked.select("Rank", F.radians("Longitude").alias("lon"), F.radians("Latitude").alias("lat")).orderBy("Rank").toPandas()

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch[k : k + 64] for k in range(0, len(batch) if len(held) else 0, 64)):
                lon, lat = (np.radians(part[c].to_numpy())[:, None] for c in ("longitude", "latitude"))
                apart = np.sin((held.lat.to_numpy() - lat) / 2) ** 2
                apart += np.cos(lat) * np.cos(held.lat.to_numpy()) * np.sin((held.lon.to_numpy() - lon) / 2) ** 2
                yield pd.DataFrame({"rows": part["rows"], "Rank": held.Rank.to_numpy()[apart.argmin(axis=1)], "far": True})

    served = near.union(beyond.mapInPandas(nearest, "rows long, Rank int, far boolean"))
    loads = served.groupBy("Rank").agg(
        F.sum("rows").alias("NearestRows"), F.coalesce(F.sum(F.when(F.col("far"), F.col("rows"))), F.lit(0)).alias("FarRows")
    )
    return ranked.join(loads, "Rank", "left").select(
        "Rank", "PostalCode", "Longitude", "Latitude", "NewRows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("NearestRows", "FarRows")]
    )
