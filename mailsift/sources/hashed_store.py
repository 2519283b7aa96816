"""Hashed models in the common machine-learning library layout.

A model folder holds ``data/`` (Parquet, one row: labels array<double>,
pi array<double>, theta array<array<double>>, modelType string) and
``metadata/`` (one JSON line with the class name, the layout version, the
feature count and the class count). Saving refuses an existing target.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.hashed_model import DEFAULT_NUM_FEATURES, HashedModel
from mailsift.sources.storage import path_exists

MODEL_CLASS = "org.apache.spark.mllib.classification.NaiveBayesModel"
LAYOUT_VERSION = "2.0"


MODEL_ROW_SCHEMA = "labels array<double>, pi array<double>, theta array<array<double>>, modelType string"


def model_row(model: HashedModel) -> DataFrame:
    """The one-row library layout of a fitted model: labels ascending, bucket 0 first.

    Built from the model's collected arrays, which are bounded by labels x
    num_features cells and already held for scoring.
    """
    priors, theta = model.arrays()
    labels = sorted(priors)
    row = ([float(label) for label in labels], [priors[label] for label in labels], [theta[label] for label in labels], "multinomial")
    return model.table.sparkSession.createDataFrame([row], MODEL_ROW_SCHEMA)


def save_hashed_model(model: HashedModel, path: str) -> None:
    """Write the model folder; fails, leaving it unchanged, if the target exists."""
    spark = model.table.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"model target already exists: {path}")
    row = model_row(model)
    row.write.mode("errorifexists").parquet(f"{path}/data")
    n_classes = len(model.arrays()[0])
    meta = json.dumps({
        "class": MODEL_CLASS,
        "version": LAYOUT_VERSION,
        "numFeatures": model.num_features,
        "numClasses": int(n_classes),
    })
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{path}/metadata")


def load_hashed_model(model_row_df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> HashedModel:
    """(label, bucket, log_prior, log_theta) rows from the one-row library layout."""
    per_label = model_row_df.select(
        F.posexplode(F.arrays_zip("labels", "pi", "theta")).alias("_i", "_m")
    )
    cells = per_label.select(
        F.col("_m.labels").cast("int").alias("label"),
        F.col("_m.pi").alias("log_prior"),
        F.posexplode("_m.theta").alias("bucket", "log_theta"),
    )
    table = cells.select(F.col("label"), F.col("bucket").cast("int").alias("bucket"), "log_prior", "log_theta")
    return HashedModel(table, num_features)


def load_hashed_model_dir(spark: SparkSession, path: str) -> HashedModel:
    """Read a model folder, taking the feature count from its metadata."""
    meta = spark.read.text(f"{path}/metadata").first()
    num_features = json.loads(meta[0]).get("numFeatures", DEFAULT_NUM_FEATURES) if meta else DEFAULT_NUM_FEATURES
    return load_hashed_model(spark.read.parquet(f"{path}/data"), int(num_features))
