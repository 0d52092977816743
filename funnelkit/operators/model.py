"""Completion propensity: a logistic regression of whether a session ends in an order.

Trained with Spark MLlib on earlier sessions and applied to later ones; training is
a distributed optimisation over the session facts, never a driver-side fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.timestamps import iso_day_of_week

CATEGORICAL = ["platform", "device", "area", "hour", "day_of_week", "condition"]
SPLIT_DATE = dt.datetime(2026, 5, 1)


def propensity_features(enriched: DataFrame) -> DataFrame:
    """Model inputs: the session's app, device, area, start hour and weekday, and the
    start day's weather. Nulls are kept as their own category."""
    start = F.col("session_start")
    return enriched.select(
        "session_id",
        "session_start",
        F.col("completed").cast("double").alias("label"),
        *[
            F.coalesce(c.cast("string"), F.lit("(none)")).alias(name)
            for name, c in [
                ("platform", F.col("platform")),
                ("device", F.col("device")),
                ("area", F.col("area")),
                ("hour", F.hour(start)),
                ("day_of_week", iso_day_of_week(F.to_date(start))),
                ("condition", F.col("condition")),
            ]
        ],
        F.col("temperature_c").cast("double").alias("temperature_c"),
        F.col("temperature_c").isNull().cast("double").alias("temperature_missing"),
    )


def completion_propensity_model(
    features: DataFrame, split: dt.datetime = SPLIT_DATE, reg_param: float = 0.01, hashed_features: int = 1 << 16
) -> DataFrame:
    """(session_id, p_complete) for sessions starting on or after `split`, from a model
    trained on sessions starting before it.

    features: stored propensity_features, as training goes over them repeatedly. Texts are hashed
    into hashed_features columns, so no list of their values is needed; a missing temperature adds nothing
    beyond its own flag.
    """
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL, "temperature_c", "temperature_missing"], outputCol="features", numFeatures=hashed_features
    )
    hashed = hasher.transform(features)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    model = lr.fit(hashed.where(F.col("session_start") < F.lit(split)))
    return model.transform(hashed.where(F.col("session_start") >= F.lit(split))).select(
        "session_id", vector_to_array("probability")[1].alias("p_complete")
    )
