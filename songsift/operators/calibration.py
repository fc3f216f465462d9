"""How far a predicted probability can be trusted, learned from predictions with known outcomes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_confidence(predictions: DataFrame) -> IsotonicRegressionModel | None:
    """The rising curve from ``probability`` to how often ``predicted_genre`` equals ``genre``.

    It has the least squared error of all curves that never fall. Rows meet Spark's isotonic
    regression as one weighted point per distinct probability. Only the curve's corners reach
    the driver. None without any predictions.
    """
    right = F.coalesce(F.col("predicted_genre") == F.col("genre"), F.lit(False)).cast("double")
    points = predictions.groupBy("probability").agg(
        F.avg(right).alias("share_right"), F.count("*").cast("double").alias("rows")).persist()
    try:
        if points.isEmpty():
            return None
        return IsotonicRegression(featuresCol="probability", labelCol="share_right", weightCol="rows",
                                  predictionCol="confidence").fit(points)
    finally:
        points.unpersist()


def with_confidence(results: DataFrame, curve: IsotonicRegressionModel | None,
                    probability_col: str = "top_probability") -> DataFrame:
    """``results`` with ``confidence``: NULL where the probability is, or without a curve.

    Between the probabilities it was learned from, the curve runs straight; outside it is level.
    """
    if curve is None:
        return results.withColumn("confidence", F.lit(None).cast("double"))
    return curve.copy().setFeaturesCol(probability_col).transform(results)
