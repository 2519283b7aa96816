"""Table writers: subject exports, verdicts by day, and keyed merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import utc_day


CLASS_FOLDERS = {"ham": 0, "spam": 1}


def write_subjects(subjects: DataFrame, path: str) -> None:
    """One text line per subject, in the sub-folders ``ham`` and ``spam``, replacing earlier output.

    Both are always written, so a class without subjects leaves an empty folder.
    Each task writes its own files; there is no single-writer step.
    """
    for name, label in CLASS_FOLDERS.items():
        subjects.where(F.col("label") == label).select("subject").write.mode("overwrite").text(f"{path}/{name}")


def read_subjects(spark: SparkSession, path: str) -> DataFrame:
    """The subjects written by :func:`write_subjects`, with their ``class``."""
    ham, spam = (spark.read.text(f"{path}/{name}").select(F.col("value").alias("subject"), F.lit(name).alias("class")) for name in CLASS_FOLDERS)
    return ham.unionByName(spam)


def write_predictions_by_day(predictions: DataFrame, path: str) -> None:
    """Write verdicts partitioned by the UTC day of arrival.

    Dynamic partition overwrite replaces only the days present in this
    input, so a rerun of the same input changes nothing and other days stay.
    """
    (
        predictions.withColumn("day", utc_day("arrived_at"))
        .drop("arrived_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def merge_by_key(current: DataFrame, updates: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Upsert ``updates`` into ``current`` by key.

    Returns (merged, changes): merged holds every key once, taking the
    update's values where the key is in ``updates``; changes holds the
    update rows that are new or differ from the current row (null-safe
    comparison), with ``change`` 'insert' or 'update'. One full outer join on
    the key does both.
    """
    value_cols = [c for c in updates.columns if c not in key]
    cur = current.select(*key, *[F.col(c).alias(f"_cur_{c}") for c in value_cols], F.lit(True).alias("_in_cur"))
    upd = updates.select(*key, *value_cols, F.lit(True).alias("_in_upd"))
    joined = cur.join(upd, list(key), "full_outer")
    in_upd = F.col("_in_upd").isNotNull()
    merged = joined.select(
        *key, *[F.when(in_upd, F.col(c)).otherwise(F.col(f"_cur_{c}")).alias(c) for c in value_cols]
    )
    same = None
    for c in value_cols:
        eq = F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
        same = eq if same is None else same & eq
    change = F.when(F.col("_in_cur").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    changes = joined.where(in_upd).withColumn("change", change).where(F.col("change").isNotNull()).select(
        *key, *value_cols, "change"
    )
    return merged, changes
