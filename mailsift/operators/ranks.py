"""Exact percentiles of large groups, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(values: DataFrame, group: str, value: str, percents: Sequence[int], open_bits: Sequence[int] = (32, 16, 0)) -> DataFrame:
    """For each group and percentage, the smallest value that at least so many per cent of the group's values don't exceed.

    ``value`` is a bigint; nulls don't count. Returns ``group``, ``percent`` and ``value``; a group
    without values has no rows.

    The range that must hold the value is narrowed step by step. Each step counts the values in
    the parts of the current range and picks one part, so what reaches one task are counts of
    parts, however large the group. ``open_bits`` says how many bits of the value each step leaves
    open, the last none: with the default, a range has at most 65,536 parts after the first step.
    """
    values = values.select(group, value).where(F.col(value).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    size = values.groupBy(group).agg(F.count("*").alias("_n"))
    wanted = size.select(group, F.explode(F.array(*map(F.lit, percents))).alias("percent"), "_n")
    wanted = wanted.select(group, "percent", F.expr("(_n * percent + 99) div 100").alias("_rank"), F.lit(0).cast("long").alias("_range"))
    near = values.withColumn("_range", F.lit(0).cast("long"))  # all values lie in the first range
    for bits in open_bits:
        part = F.shiftright(F.col(value), bits)
        near = near.withColumn("_part", part)
        counts = near.groupBy(group, "_range", "_part").agg(F.count("*").alias("_n"))
        up_to = F.sum("_n").over(Window.partitionBy(group, "_range").orderBy("_part"))
        found = wanted.join(counts.withColumn("_up_to", up_to), [group, "_range"]).where("_rank <= _up_to and _rank > _up_to - _n")
        wanted = found.select(group, "percent", F.expr("_rank - (_up_to - _n)").alias("_rank"), F.col("_part").alias("_range"))
        near = values.withColumn("_range", part).join(wanted.select(group, "_range").distinct(), [group, "_range"], "left_semi")
    return wanted.select(group, "percent", F.col("_range").alias(value))
