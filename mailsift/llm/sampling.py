"""Bounded parts of large tables, found without sorting or gathering the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_of(df: DataFrame, key: Column | str, about: int) -> DataFrame:
    """About ``about`` rows, picked by a hash of ``key``, or all rows of a smaller table."""
    total = df.count()
    if total <= about:
        return df
    return df.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < (1 << 30) * about // total)


def most_frequent(words: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Rows whose count reaches the lowest level that at most ``limit`` rows reach.

    Levels are eighths of a doubling, so their sizes are a few hundred numbers.
    """
    level = F.floor(8 * F.log2(count_col))
    sizes = {r.level: r.n for r in words.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect() if r.level is not None}
    lowest, found = None, 0
    for at in sorted(sizes, reverse=True):
        found += sizes[at]
        if found > limit:
            break
        lowest = at
    return words.filter(F.lit(False) if lowest is None else level >= lowest)
