"""Outcome counts and accuracy of predictions, spam (1) being the positive class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_messages(messages: DataFrame) -> DataFrame:
    """Messages read per label: (label, n_messages), one row per label present."""
    return messages.groupBy("label").agg(F.count("*").alias("n_messages"))


def _outcomes():
    label, pred = F.col("label"), F.col("prediction")
    return (
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """One row: tp, fn, fp, tn, with their standard meanings."""
    return predictions.agg(*_outcomes())


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: n, n_correct and the fraction correct (null for no rows)."""
    return predictions.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n")))


def evaluation_summary(predictions: DataFrame) -> DataFrame:
    """One row: tp, fn, fp, tn over scored rows, n_unscored, and accuracy."""
    out = predictions.agg(*_outcomes(), F.count_if(F.col("prediction").isNull()).alias("n_unscored"))
    scored = F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")
    return out.withColumn("accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), scored))


def accuracy_by(predictions: DataFrame, *group: str) -> DataFrame:
    """n, n_correct and accuracy per group."""
    return predictions.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n")))
