"""Vehicle positions from the WKT location points of raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.session import ensure_checkpoint_dir

# 'POINT (x y)' with two decimal numbers: x is longitude, y latitude.
POINT_PATTERN = r"^POINT \(([-+]?(?:\d+\.?\d*|\.\d+)) ([-+]?(?:\d+\.?\d*|\.\d+))\)$"

# Clustering keeps about 90 bytes in memory for each point.
POINTS_PER_TASK = 1 << 20


def with_point(df: DataFrame, col: str = "vehicle_location") -> DataFrame:
    """Add longitude and latitude parsed from a WKT point; null when the text is not a point."""
    usable = F.coalesce(F.col(col).rlike(POINT_PATTERN), F.lit(False))
    return df.withColumns(
        {
            "longitude": F.when(usable, F.regexp_extract(F.col(col), POINT_PATTERN, 1).cast("double")),
            "latitude": F.when(usable, F.regexp_extract(F.col(col), POINT_PATTERN, 2).cast("double")),
        }
    )


def county_centroids(rows: DataFrame) -> DataFrame:
    """Per (County, State): usable points, rows without one, and the mean position."""
    pts = with_point(rows)
    return pts.groupBy("County", "State").agg(
        F.count("longitude").cast("long").alias("Points"),
        F.count_if(F.col("longitude").isNull()).cast("long").alias("RowsWithoutPoint"),
        F.avg("longitude").alias("MeanLongitude"),
        F.avg("latitude").alias("MeanLatitude"),
    )


def _spread(points: DataFrame, most: int) -> DataFrame:
    """Stored points, dealt out anew if a partition holds more than ``most`` of them."""
    sizes = points.groupBy(F.spark_partition_id()).count()
    total, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    return points.repartition(-(-total // most)).checkpoint() if (largest or 0) > most else points


def location_clusters(rows: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 1_000, most: int = POINTS_PER_TASK) -> DataFrame:
    """Service regions: k-means over vehicle positions (Spark ML), refined until the centres settle.

    Returns one row per region with its centre, the registrations assigned to
    it, their spread (mean distance to the centre in degrees) and their extent.
    Every refinement reads all points, so these are parsed once and a task gets
    about ``most`` of them.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    pts = with_point(rows).filter(F.col("longitude").isNotNull()).select("longitude", "latitude")
    pts = _spread(pts.checkpoint(), most)
    features = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="RegionId").fit(features)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"Regions had not settled after {max_iter} refinements")
    assigned = model.transform(features)
    centres = model.clusterCenters()
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "RegionId int, CenterLongitude double, CenterLatitude double",
    )
    joined = assigned.join(F.broadcast(centre_df), "RegionId")
    dist = F.sqrt((F.col("longitude") - F.col("CenterLongitude")) ** 2 + (F.col("latitude") - F.col("CenterLatitude")) ** 2)
    return joined.groupBy("RegionId", "CenterLongitude", "CenterLatitude").agg(
        F.count(F.lit(1)).cast("long").alias("Registrations"),
        F.avg(dist).alias("MeanDistance"),
        F.min("longitude").alias("MinLongitude"),
        F.max("longitude").alias("MaxLongitude"),
        F.min("latitude").alias("MinLatitude"),
        F.max("latitude").alias("MaxLatitude"),
    )
