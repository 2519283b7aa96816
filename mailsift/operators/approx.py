"""Approximate sizes and frequent words for very large corpora."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import text as T


def approx_vocabulary_sizes(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of spam_types, ham_types and vocab_size in one pass.

    Each sketch has a fixed size set by ``rsd``, so the aggregation ships one
    small sketch per task instead of every distinct word.
    """
    term = T.trim_control("token")
    return tokens.agg(
        F.approx_count_distinct(F.when(F.col("label") == 1, term), rsd).cast("double").alias("spam_types"),
        F.approx_count_distinct(F.when(F.col("label") == 0, term), rsd).cast("double").alias("ham_types"),
        F.approx_count_distinct("token", rsd).cast("double").alias("vocab_size"),
    )


def approx_distinct_subjects(subjects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct subjects per label."""
    return subjects.groupBy("label").agg(
        F.approx_count_distinct("subject", rsd).cast("double").alias("approx_subjects")
    )


def frequent_terms(tokens: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Trimmed words occurring in at least ``support`` of all word occurrences.

    Each task keeps a frequent-items sketch of fixed size, so the aggregation ships one small
    sketch per task instead of every distinct word. A sketch that tracks n words is wrong by at
    most 3.5 / n of all occurrences m, here a quarter of ``error``. Words are reported when their
    estimate reaches ``support - error / 2`` of m, so every word with at least ``support * m``
    is reported and none with fewer than ``(support - error) * m``. Without words there are no rows.
    """
    least = support - error / 2
    # At most 1 / (least - error / 4) words can have an estimate that large.
    reported, tracked = math.ceil(1 / (least - error / 4)), math.ceil(4 * 3.5 / error)
    found = tokens.select(T.trim_control("token").alias("token")).agg(
        F.expr(f"approx_top_k(token, {reported}, {max(tracked, reported)})").alias("top"), F.count("*").alias("m")
    )
    each = found.select("m", F.inline("top")).where(F.col("count") >= least * F.col("m"))
    return each.select(F.col("item").alias("token"), F.col("count").alias("approx_count"))
