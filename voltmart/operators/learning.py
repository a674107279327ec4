"""Models learned from the fact table: eligibility classes and missing ranges.

Both split rows by vehicle id (``DOLVehicleID % 5 == 0`` held out), so a
vehicle never lands in training and evaluation at once. Training and scoring
run on Spark (MLlib on the JVM, or grouped aggregates), not on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.operators.star import join_dimension
from voltmart.session import ensure_checkpoint_dir

HOLDOUT_MODULUS = 5


def is_holdout(id_col: str = "DOLVehicleID") -> Column:
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


def eligibility_classifier(rows: DataFrame, max_depth: int = 8) -> DataFrame:
    """Predict 'Eligible' versus 'Not Eligible' for held-out rows with a decision tree.

    Features: battery or plug-in type, range (missing as -1) and model year,
    all numeric, so the tree's size does not grow with the number of makes
    or models. The label is never a feature. Training is Spark ML's
    distributed decision tree.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    data = rows.select(
        "DOLVehicleID",
        F.col("CAFVShortLabel").alias("ActualLabel"),
        (F.col("CAFVShortLabel") == "Eligible").cast("double").alias("label"),
        (F.col("EVTypeCode") == "BEV").cast("double").alias("is_bev"),
        F.coalesce(F.col("ElectricRange"), F.lit(-1)).cast("double").alias("range"),
        F.col("ModelYear").cast("double").alias("year"),
    )
    assemble = VectorAssembler(inputCols=["is_bev", "range", "year"], outputCol="features")
    train = assemble.transform(data.filter(~is_holdout()))
    test = assemble.transform(data.filter(is_holdout()))
    model = DecisionTreeClassifier(maxDepth=max_depth, labelCol="label", featuresCol="features").fit(train)
    return model.transform(test).select(
        "DOLVehicleID",
        "ActualLabel",
        F.when(F.col("prediction") == 1.0, F.lit("Eligible")).otherwise(F.lit("Not Eligible")).alias("PredictedLabel"),
    )


def range_imputation(rows: DataFrame) -> DataFrame:
    """Estimate battery range from make, model and year by backed-off group means.

    The model is the mean known range per (Make, Model, ModelYear), backing off
    to (Make, Model), then Make, then all training rows when a group was not
    seen in training. Held-out known rows are scored to measure the error;
    rows recording 0 (not researched) get an imputed range.
    """
    grain = ["Make", "Model", "ModelYear"]
    known = F.col("ElectricRange") > 0
    # Sums at the finest level, stored once; every coarser mean is made from them.
    ensure_checkpoint_dir(rows.sparkSession)
    sums = (
        rows.filter(known & ~is_holdout())
        .groupBy(*grain)
        .agg(F.sum("ElectricRange").alias("_miles"), F.count(F.lit(1)).alias("_rows"))
        .checkpoint()
    )
    mean = F.sum("_miles") / F.sum("_rows")
    role = F.when(F.col("ElectricRange") == 0, F.lit("impute")).when(known & is_holdout(), F.lit("holdout"))
    scored = rows.select("DOLVehicleID", role.alias("Role"), F.col("ElectricRange").alias("ActualRange"), *grain)
    scored = scored.filter(F.col("Role").isNotNull())
    for n in (3, 2, 1):
        means = sums.groupBy(*grain[:n]).agg(mean.alias(f"_mean{n}"))
        scored = join_dimension(scored, means, grain[:n], means.count(), how="left")
    overall = sums.agg(mean).first()[0]
    predicted = F.coalesce("_mean3", "_mean2", "_mean1", F.lit(overall).cast("double"))
    return scored.select(
        "DOLVehicleID", "Role", F.col("ActualRange").cast("int").alias("ActualRange"), predicted.cast("double").alias("PredictedRange")
    )
