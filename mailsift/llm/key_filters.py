"""Sets of hashed keys as filters of fixed size, small enough for every task whatever the number of keys.

A filter passes all keys of its set and a few others, so what passes must be checked again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27
# Keys are counted by their first 28 and last 6 bits, which include those that a filter looks at.
COUNTED_BITS = 34
# Counts are added up in so many parts of the range of keys.
PARTS = 1 << 10
# Keys that a task holds before it writes them out.
HELD_KEYS = 1 << 20
COUNTS_DDL = "part int, steps binary, counts binary"


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each 64-bit ``key``, in 64-bit words."""
    words = FILTER_BITS // 64
    marks = keys.groupBy(F.shiftrightunsigned("key", 65 - words.bit_length()).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(words, np.uint64)
    bits[marks["word"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return bits


def in_filter(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bits[keys >> np.uint64(65 - len(bits).bit_length())] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _summed(keys: np.ndarray, n: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with its count or ``most`` if that is less."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.minimum(np.add.reduceat(n[order], starts), most)


def to_bytes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, as the higher ones are nearly all zero and compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def key_counts(found: Iterable[tuple[np.ndarray, np.ndarray]], least: int) -> Iterator[pa.RecordBatch]:
    """Counts of 64-bit keys as rows of ``COUNTS_DDL`` for ``frequent_keys``; ``found`` has keys and how often each occurs."""
    width = COUNTED_BITS - PARTS.bit_length() + 1

    def packed() -> pa.RecordBatch:
        keys, n = _summed(*map(np.concatenate, zip(*held)), least)
        ends = np.searchsorted(keys, np.arange(PARTS + 1) << width)
        parts = [(part, keys[a:b] - (part << width), n[a:b]) for part, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]
        columns = [pa.array([x[0] for x in parts], pa.int32()), pa.array([to_bytes(np.diff(x[1], prepend=0)) for x in parts], pa.binary()), pa.array([to_bytes(x[2]) for x in parts], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["part", "steps", "counts"])

    held, size = [], 0
    for keys, n in found:
        if len(keys):
            held.append(((keys >> np.uint64(70 - COUNTED_BITS) << np.uint64(6) | keys & np.uint64(63)).astype(np.int64), n))
            size += len(keys)
        if size >= HELD_KEYS:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def frequent_keys(counts: DataFrame, least: int) -> DataFrame:
    """The ``key`` of all that occur ``least`` times or more, for a filter: only the bits counted are set.

    Rare keys that share these bits are counted together, so a few of them may be among the result.
    """
    width = COUNTED_BITS - PARTS.bit_length() + 1

    def add_up(part: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(from_bytes(x)) for x in part["steps"]])
        keys, n = _summed(keys, np.concatenate([from_bytes(x) for x in part["counts"]]), least)
        keys = (keys[n >= least] + (part["part"][0].as_py() << width)).astype(np.uint64)
        return pa.table({"key": (keys >> np.uint64(6) << np.uint64(70 - COUNTED_BITS) | keys & np.uint64(63)).view(np.int64)})

    return counts.groupBy("part").applyInArrow(add_up, "key bigint")
