"""Exact nearest neighbours of many vectors by a block matrix join.

Queries and candidates are cut into blocks, and each pair of blocks is one matrix product.
The product is taken on 8-bit codes. A code's rounding error is known, so every product
comes with a bound: most candidates provably miss a query's best ones. The few that may be
among them are computed anew from the original numbers, and the best of all blocks are merged.
A task keeps the best of each query over all blocks of candidates that it goes through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.storage import stored

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 512
# Candidates whose products with a block of queries are taken at once, so that they fit a core's cache.
CANDIDATE_SPAN = 1024
# Pairs whose inner products are computed at once.
EXACT_PAIRS = 1 << 15
# Products of 8-bit codes summed over so many dimensions are still exact in single precision.
EXACT_DIMENSIONS = 1024

BLOCK_SCHEMA = "block bigint, dims int, ids binary, vectors binary"


def _number_type(vectors: DataFrame) -> str:
    """How the numbers of ``vector`` are stored in a block."""
    return "<f4" if vectors.schema["vector"].dataType.elementType.typeName() == "float" else "<f8"


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` (``id`` and ``vector``) in blocks of at most ``size`` vectors of the same length.

    A row holds a block's 64-bit ``ids`` and its ``vectors``, row after row, in the table's precision.
    """
    kind = _number_type(vectors)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        waiting: dict[int, list[tuple[bytes, bytes]]] = {}

        def block(dims: int) -> pa.RecordBatch:
            nonlocal number
            ids, data = zip(*waiting.pop(dims))
            number += 1
            return pa.RecordBatch.from_pylist([{"block": number, "dims": dims, "ids": b"".join(ids), "vectors": b"".join(data)}], pa.schema({"block": pa.int64(), "dims": pa.int32(), "ids": pa.binary(), "vectors": pa.binary()}))

        for batch in batches:
            ids, column = batch.column(0).to_numpy(), batch.column(1)
            lengths, numbers = column.value_lengths().to_numpy(), column.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            for i, (start, end) in enumerate(zip((ends - lengths).tolist(), ends.tolist())):
                own = waiting.setdefault(end - start, [])
                own.append((ids[i].tobytes(), numbers[start:end].astype(kind).tobytes()))
                if len(own) == size:
                    yield block(end - start)
        for dims in [*waiting]:
            yield block(dims)

    return vectors.mapInArrow(cut, BLOCK_SCHEMA)


class Codes:
    """Vectors as 8-bit codes: ``vector = peak * (code / 127 + error)``."""

    def __init__(self, vectors: np.ndarray):
        self.peak = np.abs(vectors).max(axis=1)
        scaled = vectors / self.peak[:, None]
        self.codes = np.rint(127 * scaled).astype(np.int8)
        rounded = self.codes / 127
        self.error = np.linalg.norm(scaled - rounded, axis=1)
        self.length, self.rounded_length = np.linalg.norm(scaled, axis=1), np.linalg.norm(rounded, axis=1)


def product_bounds(queries: Codes, candidates: Codes) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest that each inner product can be, in units of the query's peak."""
    scale, product = candidates.peak / 127**2, 0
    for at in range(0, queries.codes.shape[1], EXACT_DIMENSIONS):
        span = slice(at, at + EXACT_DIMENSIONS)
        product += scale * (queries.codes[:, span].astype(np.float32) @ candidates.codes[:, span].astype(np.float32).T)
    # The errors of both codes, and some more for rounding in this arithmetic.
    slack = np.c_[queries.error + 1e-9 * queries.length, queries.rounded_length] @ (np.c_[candidates.length, candidates.error].T * candidates.peak)
    return product - slack, product + slack


def best_of(row: np.ndarray, score: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each row, ties going to smaller ids."""
    order = np.lexsort((ids, -score, row))
    row, score, ids = row[order], score[order], ids[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < top
    return row[keep], score[keep], ids[keep]


def block_arrays(batch: pa.RecordBatch, row: int, ids: str, vectors: str, dims: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors of a block."""
    own, data = (batch.column(c)[row].as_buffer() for c in (ids, vectors))
    return np.frombuffer(own, np.int64), np.frombuffer(data, kind).reshape(-1, dims).astype(np.float64)


class BlockSearch:
    """The best candidates so far of each query of a block."""

    def __init__(self, block: int, ids: np.ndarray, vectors: np.ndarray, top: int):
        self.block, self.ids, self.vectors, self.top = block, ids.copy(), vectors, top
        self.codes = Codes(vectors)
        self.best = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        # What a candidate must reach, in units of the query's peak.
        self.bar = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for at in range(0, len(ids), CANDIDATE_SPAN):
            self.add_span(ids[at : at + CANDIDATE_SPAN], vectors[at : at + CANDIDATE_SPAN])

    def add_span(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        least, greatest = product_bounds(self.codes, Codes(vectors))
        bar = self.bar
        if len(ids) > self.top and np.isinf(bar).any():
            least[self.ids[:, None] == ids] = -np.inf
            bar = np.maximum(bar, np.partition(least, -self.top, axis=1)[:, -self.top])
        row, other = np.nonzero(greatest >= bar[:, None])
        others = self.ids[row] != ids[other]
        row, other = row[others], other[others]
        if not len(row):
            return
        for at in range(0, len(row), EXACT_PAIRS):
            r, o = row[at : at + EXACT_PAIRS], other[at : at + EXACT_PAIRS]
            found = r, (self.vectors[r] * vectors[o]).sum(axis=1), ids[o]
            self.best = best_of(*(np.r_[x, y] for x, y in zip(self.best, found)), self.top)
        row, score, _ = self.best
        found = np.bincount(row, minlength=len(self.ids))
        full = found == self.top
        self.bar[full] = score[np.cumsum(found)[full] - 1] / self.codes.peak[full]

    def result(self) -> pa.RecordBatch:
        row, score, ids = self.best
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(row), self.block)), pa.array(row), pa.array(self.ids[row]), pa.array(ids), pa.array(score)], names=["block", "row", "query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``top`` rows with the largest inner product for each row that ``is_query`` marks. Exact.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision of the original numbers. Ties go to the smaller id. With fewer candidates there
    are fewer rows.

    A row is no candidate for queries of its own id. Rows without an id take no part, nor do
    vectors that are null, empty or all zero, or hold a null, an infinity or a NaN. Vectors of
    different lengths are never compared. Repeated rows are found repeatedly, and each repeated
    query gets its own ranks. An empty table gives no rows. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query")).filter("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(finite & F.exists("vector", lambda x: x != 0))
    kind = _number_type(rows)
    # A partition makes one block of candidates, or a few if lengths differ.
    spread = rows.select("id", "vector").repartition(rows.count() // CANDIDATE_BLOCK + 1)
    candidates = stored(blocks(spread, CANDIDATE_BLOCK), "candidate-blocks").select(F.col("dims").alias("c_dims"), F.col("ids").alias("c_ids"), F.col("vectors").alias("c_vectors"))
    queries = stored(blocks(rows.filter("query").select("id", "vector"), QUERY_BLOCK), "query-blocks")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The blocks of candidates that a block of queries meets in a task come one after the other.
        search = None
        for batch in batches:
            for pair in range(batch.num_rows):
                block, dims, c_dims = (batch.column(c)[pair].as_py() for c in ("block", "dims", "c_dims"))
                if dims != c_dims:
                    continue
                if search is None or search.block != block:
                    if search:
                        yield search.result()
                    search = BlockSearch(block, *block_arrays(batch, pair, "ids", "vectors", dims, kind), top)
                search.add(*block_arrays(batch, pair, "c_ids", "c_vectors", dims, kind))
        if search:
            yield search.result()

    # Each task reads its part of both tables from storage. Blocks are large and each is needed many
    # times, so copies of them must neither be shuffled nor gathered for a broadcast.
    tiles = queries.hint("shuffle_replicate_nl").crossJoin(candidates)
    best = tiles.mapInArrow(multiply, "block bigint, row bigint, query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("block", "row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
