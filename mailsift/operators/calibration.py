"""Probabilities of spam for the scores of a classifier.

The calibration curve is the step function of the score that never falls and comes closest
(in squared error) to the labels. It is stored as points (``margin``, ``p_spam``), the corners
of its steps: a score has the probability of the greatest point not above it.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURVE_SCHEMA = "margin double, p_spam double"


def score_margin() -> Column:
    """log_spam - log_ham to six decimals; null unless it is a finite number."""
    margin = F.round(F.col("log_spam") - F.col("log_ham"), 6) + 0.0  # adding zero turns -0.0 into 0.0
    return F.when(~F.isnan(margin) & (F.abs(margin) != float("inf")), margin)


def fit_curve(scores: DataFrame) -> DataFrame:
    """The calibration curve of scored messages with ``label``, ``log_spam`` and ``log_ham``.

    Messages are first summed up per margin, so a campaign in a third of the mail is one row.
    The fit merges neighbouring margins inside each partition before the rest meets in one
    place. What is left there are corners of a convex line through whole numbers, of which n
    messages allow about n ** (2/3). Without any margin the curve has no points.
    """
    margins = scores.select(F.col("label").cast("double").alias("label"), score_margin().alias("margin")).where("margin is not null")
    summed = margins.groupBy("margin").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")).persist()
    spark = scores.sparkSession
    if summed.isEmpty():
        return spark.createDataFrame([], CURVE_SCHEMA)
    model = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight").fit(summed)
    points = zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist())
    return spark.createDataFrame(list(points), CURVE_SCHEMA)


def read_off(scores: DataFrame, curve: DataFrame) -> DataFrame:
    """Add ``margin`` and ``p_spam`` to scored rows; a margin below the whole curve takes its lowest value.

    As the curve never falls, the value at the greatest point not above a margin is the highest
    value of all points up to there. It is found for the distinct margins only, in ranges of one
    unit, which hold a million margins at most.
    """
    scores = scores.withColumn("margin", score_margin())
    lowest = curve.agg(F.min("p_spam")).first()[0]
    wanted = scores.select("margin", F.lit(None).cast("double").alias("p_spam")).where("margin is not null").distinct()
    points = wanted.unionByName(curve).withColumn("unit", F.floor("margin"))
    below = Window.orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)  # a row per unit of margin
    units = points.groupBy("unit").agg(F.max("p_spam").alias("highest")).select("unit", F.max("highest").over(below).alias("from_below"))
    up_to = Window.partitionBy("unit").orderBy("margin")
    values = points.select("unit", "margin", F.max("p_spam").over(up_to).alias("within")).distinct().join(units, "unit")
    found = values.select("margin", F.coalesce(F.greatest("from_below", "within"), F.lit(lowest).cast("double")).alias("p_spam"))
    return scores.join(found, "margin", "left")
