"""Seeded pseudo-random draws that depend only on a seed and a row's key.

The draw for a row is the MD5 digest of ``"<seed>:<key1>:<key2>..."``. It does
not depend on partitioning, task order or retries, so splits and shuffles are
reproducible, and any engine with MD5 can recompute them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(1 << 32)


def seeded_digest(seed: int, key: Sequence[str]) -> Column:
    """Hex MD5 of the seed and the key columns joined by ':'."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in key]
    return F.md5(F.concat_ws(":", *parts))


def digest_prefix(digest: Column) -> Column:
    """The first 32 bits of a hex digest as a non-negative bigint."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_draw(digest: Column) -> Column:
    """A value in [0, 1) from the first 32 bits of the digest."""
    return digest_prefix(digest) / F.lit(_TWO_32)
