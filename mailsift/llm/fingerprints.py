"""SimHash fingerprints of documents and an exact search for similar ones.

A document's terms are its pairs of neighbouring words, weighted by their length, as long
words say more than short ones. Each term's hash votes with its weight on 128 signed bits;
the signs are the fingerprint. The share of equal bits tells the angle between two
documents' weighted term vectors.

Near copies with some changed words differ in many bits, too many for a selective key that
all of them share. They are counted by comparing each query with every distinct fingerprint,
in chunks, which is exact and takes about a nanosecond a pair.

Search in a small radius: cut the bits into more blocks than may differ. Two fingerprints in
the radius then agree in some block entirely. There is a table per block, in which that block
comes first, as the key; a lookup in every table finds all fingerprints in the radius.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored

BITS = 128
# Bits in which near copies may differ. Of measured pairs of different texts whose sets of
# five-word runs are at least 80% alike, 98% or more differ in at most so many.
RADIUS = 24
# Documents of a range of ids, about, and ranges at most. A range is read as a stream, not held in memory.
RANGE_DOCUMENTS = 16_384
MAX_RANGES = 10_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprint(text: bytes | None) -> bytes:
    """The 16 bytes of a UTF-8 text's fingerprint; all zero for a text without words."""
    words = (text or b"").lower().split()
    votes = np.zeros(BITS, np.float64)
    for at in range(0, max(len(words) - 1, min(len(words), 1)), 8192):
        some = words[at : at + 8193]
        hashes = np.array(list(map(xxhash.xxh64_intdigest, some)), np.uint64)
        sizes = np.fromiter(map(len, some), np.float32, len(some))
        if len(some) > 1:
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
            sizes = sizes[:-1] + sizes[1:]
        weights = np.minimum(sizes, 64)
        lanes = np.stack([_mixed(hashes), _mixed(hashes ^ np.uint64(0xD6E8FEB86659FD93))], axis=1)
        bits = np.unpackbits(lanes.astype("<u8").view(np.uint8), axis=1)
        votes += 2 * (weights @ bits.astype(np.float32)) - weights.sum()
    return np.packbits(votes > 0).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine of two documents' term vectors, from their fingerprints; 0 if negative."""
    differ = (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count()
    return 1.0 if not differ else max(0.0, float(np.cos(np.pi * differ / BITS)))


def with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited copy that ends like the next document.

    The next document is that of the next lower id; the last one's is the first. In the
    edited copy, the last third of the characters (rounded down) is replaced by as many from
    the start of the next document, or by all of it if it is shorter.

    Returns ``doc_id``, ``n_chars`` (code points), ``edited_sha256`` (of the copy in UTF-8),
    ``fingerprint``, ``edited_fingerprint`` (32 hexadecimal digits), and ``near_edited`` and
    ``near_next``: likeness of the fingerprint to the copy's and to the next document's.

    A null text is an empty one. Null ids come last. Documents of the same id follow each
    other in the order of a hash of their texts; all are kept. An empty table gives no rows.

    Documents are dealt into ranges of ids. The first document of each range is also sent to
    the range before, so that every range holds the neighbours of all its documents.
    """
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63)))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), key.alias("key"), F.col(text_col).cast("string").alias("text"))
    keys = rows.select("key")
    ranges = min(MAX_RANGES, keys.count() // RANGE_DOCUMENTS + 1)
    splits = sorted(set(keys.select(F.col("key").cast("double").alias("key")).approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []

    def numbered(df: DataFrame) -> DataFrame:
        """The range of each key: 0 for the highest ids."""
        if not splits:
            return df.withColumn("range", F.lit(0))
        cut = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="point", outputCol="range")
        return cut.transform(df.withColumn("point", F.col("key").cast("double"))).withColumn("range", (len(splits) - F.col("range")).cast("int")).drop("point")

    firsts = sorted(numbered(keys).groupBy("range").agg(F.max("key")).collect())  # a row per range
    if not firsts:
        firsts = [(0, 0)]
    leads = rows.sparkSession.createDataFrame([(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)], "key bigint, lead int")
    own = F.struct("range", F.lit(False).alias("copy"))
    copies = F.when(F.col("lead").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("lead").alias("range"), F.lit(True).alias("copy"))))
    dealt = numbered(rows).join(F.broadcast(leads), "key", "left").withColumn("to", F.explode(copies)).select("doc_id", "text", "key", "to.*", F.xxhash64("text").alias("tie"))
    dealt = dealt.repartitionById(len(splits) + 1, F.col("range")).sortWithinPartitions("copy", F.desc("key"), "tie").select("doc_id", "text", "copy")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document whose next one is still to come
        done = False
        for batch in batches:
            found = []
            for doc, text, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if done:
                    break
                text = text or ""
                mark = fingerprint(text.encode())
                if held:
                    old, own_text, own_mark = held
                    cut = len(own_text) // 3
                    edited = (own_text[: len(own_text) - cut] + text[:cut]).encode()
                    edited_mark = fingerprint(edited)
                    found.append((old, len(own_text), hashlib.sha256(edited).hexdigest(), own_mark.hex(), edited_mark.hex(), likeness(own_mark, edited_mark), likeness(own_mark, mark)))
                held, done = (doc, text, mark), copy
            columns = [*zip(*found)] or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    return dealt.mapInArrow(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _half(name: str, first: int) -> Column:
    """64 bits of a fingerprint, from its hexadecimal digit ``first`` (1 or 17) on."""
    return F.conv(F.substring(name, first, 16), 16, -10).cast("bigint")


def search(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All of ``fingerprints`` at most ``radius`` bits from one of ``queries``, with the distance.

    Both have a ``fingerprint`` column (32 hexadecimal digits). Each distinct value is looked up
    once and returned once: ``query``, ``fingerprint``, ``distance``.
    """
    blocks = radius + 1
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"radius must be 0 to {BITS // 4 - 1}")
    edges = [i * BITS // 4 // blocks for i in range(blocks + 1)]  # in hexadecimal digits

    def tables(df: DataFrame, name: str) -> DataFrame:
        parts = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges, edges[1:])]
        return df.select("fingerprint").filter("fingerprint is not null").distinct().select(F.col("fingerprint").alias(name), F.posexplode(F.array(*parts)).alias("block", "bits"))

    pairs = tables(queries, "query").join(tables(fingerprints, "found"), ["block", "bits"])
    distance = sum(F.bit_count(_half("query", i).bitwiseXOR(_half("found", i))) for i in (1, 17))
    # A pair that agrees in several blocks is taken from the first of them.
    earlier = [F.when(F.col("block") > i, F.substring("query", a + 1, b - a) == F.substring("found", a + 1, b - a)).otherwise(False) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    once = ~F.greatest(F.lit(False), *earlier)
    return pairs.withColumn("distance", distance).filter((F.col("distance") <= radius) & once).select("query", F.col("found").alias("fingerprint"), "distance")


def count_similar(queries: DataFrame, sizes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many documents have a fingerprint at most ``radius`` bits from each distinct query.

    ``queries`` has a ``fingerprint`` column, ``sizes`` each distinct ``fingerprint`` and its
    number of documents ``n``. Returns ``fingerprint`` and ``similar`` for queries that have any.

    The distinct fingerprints are dealt into chunks, and every chunk gets all queries. A task
    holds one chunk and reads the queries as a stream. Only counts leave it, so a large group of
    near copies doesn't turn into a row per pair.
    """
    chunks = min(MAX_RANGES, sizes.count() // RANGE_DOCUMENTS + 1)
    halves = [_half("fingerprint", 1).alias("first"), _half("fingerprint", 17).alias("second")]
    held = sizes.select(*halves, "n", F.pmod(F.xxhash64("fingerprint"), F.lit(chunks)).cast("int").alias("chunk"))
    asked = queries.select("fingerprint").distinct().select(*halves, F.lit(0).cast("bigint").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    # Queries have n = 0 and come after the chunk.
    dealt = held.union(asked).repartitionById(chunks, F.col("chunk")).sortWithinPartitions(F.desc("n")).select("first", "second", "n")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, chunk = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))], None
        for batch in batches:
            first, second, n = (c.to_numpy() for c in batch.columns)
            first, second, size = first.view(np.uint64), second.view(np.uint64), np.count_nonzero(n)
            if size:
                parts.append((first[:size], second[:size], n[:size]))
            if size == len(n):
                continue
            chunk = chunk or [np.concatenate(c) for c in zip(*parts)]
            found = []
            for a, b in zip(first[size:], second[size:]):
                differ = np.bitwise_count(chunk[0] ^ a)
                at = np.flatnonzero(differ <= radius)
                if similar := int(chunk[2][at[differ[at] + np.bitwise_count(chunk[1][at] ^ b) <= radius]].sum()):
                    found.append((f"{a:016x}{b:016x}", similar))
            columns = [*zip(*found)] or [[]] * 2
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64())], names=["fingerprint", "similar"])

    return dealt.mapInArrow(count, "fingerprint string, similar bigint").groupBy("fingerprint").agg(F.sum("similar").alias("similar"))


def similar_documents(docs: DataFrame, query_every: int = 50) -> DataFrame:
    """:func:`with_edits`, and ``n_similar`` for each document whose id is divisible by ``query_every``.

    That is how many other documents have a fingerprint within RADIUS bits of its own. It is
    null for the rest, which are searched but not searched for.
    """
    marked = stored(with_edits(docs), "document-fingerprints")
    asked = F.col("doc_id") % query_every == 0
    sizes = marked.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    near = count_similar(marked.filter(asked), sizes)
    return marked.join(near, "fingerprint", "left").select(*marked.columns, F.when(asked, F.col("similar") - 1).alias("n_similar"))
