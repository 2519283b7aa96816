"""Seeded shuffles and train/test splits.

``shuffle_rows`` gives an exact permutation 1..n ordered by a seeded digest
of each row's key. A global ``row_number`` would send every row through one
task, so the digest's top 16 bits pick one of 65,536 rank buckets; rows are
numbered within their bucket and each bucket's offset comes from a table of
per-bucket counts, whose size is bounded by the bucket count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.sampling import digest_prefix, seeded_digest, unit_draw

RANK_BUCKET_BITS = 16


def shuffle_rows(df: DataFrame, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Add ``rank``: a seeded permutation of 1..n that ignores label and input order.

    Adds ``n`` (the row count) too. The input is read twice (bucket counts,
    then numbering); callers persist it first when its lineage is expensive.
    """
    digest = seeded_digest(seed, key)
    keyed = df.withColumn("_digest", digest).withColumn(
        "_bucket", F.shiftright(digest_prefix(F.col("_digest")), 32 - RANK_BUCKET_BITS).cast("int")
    )
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_cnt"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("n"),
    )
    within = Window.partitionBy("_bucket").orderBy("_digest", *key)
    numbered = keyed.withColumn("_pos", F.row_number().over(within))
    ranked = numbered.join(F.broadcast(offsets), "_bucket")
    return ranked.withColumn("rank", (F.col("_offset") + F.col("_pos")).cast("long")).drop(
        "_digest", "_bucket", "_pos", "_offset"
    )


def split_by_percent(df: DataFrame, key: Sequence[str], percent: int = 100, seed: int = 42) -> DataFrame:
    """Add ``in_train``: exactly the first floor(n * percent / 100) rows of the seeded shuffle."""
    if percent >= 100:
        return df.withColumn("in_train", F.lit(True))
    ranked = shuffle_rows(df, key, seed)
    cut = F.floor(F.col("n") * F.lit(int(percent)) / F.lit(100))
    return ranked.withColumn("in_train", F.col("rank") <= cut).drop("rank", "n")


def split_by_weights(df: DataFrame, key: Sequence[str], weights: Sequence[float] = (0.6, 0.4), seed: int = 42) -> DataFrame:
    """Add ``in_train``: each row trains with probability weights[0] / sum(weights), on its own."""
    share = float(weights[0]) / float(sum(weights))
    return df.withColumn("in_train", unit_draw(seeded_digest(seed, key)) < F.lit(share))


def assign_folds(df: DataFrame, key: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1 from the seeded shuffle: fold sizes differ by at most one."""
    ranked = shuffle_rows(df, key, seed)
    return ranked.withColumn("fold", F.pmod(F.col("rank") - 1, F.lit(k)).cast("int")).drop("rank", "n")
