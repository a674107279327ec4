"""Clustering many points in tasks of a bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltmart.operators import geo


def test_a_large_partition_of_points_is_dealt_out(spark):
    # Made-up positions around four places, all in one partition.
    x, y = (F.col("id") % 2 * 50 + F.col("id") % 7 / 10, F.floor(F.col("id") / 2) % 2 * 40 + F.col("id") % 5 / 10)
    rows = spark.range(0, 4_000, 1, 1).select(F.format_string("POINT (%.2f %.2f)", x, y).alias("vehicle_location"))
    points = geo.with_point(rows).select("longitude", "latitude").localCheckpoint()
    geo.ensure_checkpoint_dir(spark)
    sizes = [r["count"] for r in geo._spread(points, 500).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4_000 and max(sizes) <= 510
    assert geo._spread(points, 4_000) is points
    regions = geo.location_clusters(rows, k=4, most=500).collect()
    assert sorted(r.Registrations for r in regions) == [1_000] * 4
