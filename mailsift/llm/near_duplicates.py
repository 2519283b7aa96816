"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; each bit is the majority vote of the hashes of the
document's word shingles. Two fingerprints are linked when few bits differ.

Finding links without comparing all pairs: cut the 64 bits into a ring of ``m``
segments. If two fingerprints differ in at most ``t`` bits, then from some segment
on, every chain of ``l`` consecutive segments holds at most ``l * t / m`` of the
differences (the pigeonring principle). Chains shorter than ``m / t`` thus agree
entirely: their bits are the join key. Longer chains prune candidates before the
full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import connected_components
from mailsift.llm.storage import stored

HASH_SEED = 42
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
# A key shared by more distinct fingerprints than this is searched by common neighbours.
CROWD = 1024


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):  # a very long text is voted on in slices
        spans = zip(starts[at : min(at + (1 << 16), count)].tolist(), ends[at + size - 1 : at + size - 1 + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint as a signed bigint) and ``text_key`` of every row of ``docs``."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64)), batch.column(2)], names=["doc_id", "bits", "text_key"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), F.xxhash64(text_col).alias("text_key"))
    return rows.mapInArrow(vote, "doc_id bigint, bits bigint, text_key bigint")


def chain_budgets(max_distance: int) -> list[int]:
    """Differences allowed in the first 1, 2, ... segments of a chain."""
    return [length * max_distance // SEGMENTS for length in range(1, SEGMENTS + 1)]


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node reachable over the links a-b."""
    root = np.arange(size)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _links_within(key: np.ndarray, bits: np.ndarray, node: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows of equal key (rows are sorted by it), thinned to a spanning forest."""
    budgets = chain_budgets(max_distance)
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    for step in range(1, CROWD):
        at = np.flatnonzero(key[step:] == key[:-step])
        if not len(at):
            break
        differ = bits[at] ^ bits[at + step]
        for length in range(1, SEGMENTS + 1):  # a budget that the next, longer chain shares needs no check
            if length == SEGMENTS or budgets[length] > budgets[length - 1]:
                chain = np.uint64((1 << length * SEGMENT_BITS) - 1)
                keep = np.bitwise_count(differ & chain) <= budgets[length - 1]
                at, differ = at[keep], differ[keep]
        a, b = np.concatenate([a, at]), np.concatenate([b, at + step])
        if len(a) > 1 << 20:
            root = _roots(len(key), a, b)
            b = np.flatnonzero(root != np.arange(len(key)))
            a = root[b]
    root = _roots(len(key), a, b)
    b = np.flatnonzero(root != np.arange(len(key)))
    return node[root[b]], node[b]


def _search_keys(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links between rows of the same key; rows come sorted by key.

    Yields node ``a`` linked to node ``b``, or ``bits`` and ``a`` of each member of a crowded key.
    """
    key, bits, node = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    crowd = None  # the crowded key being passed on

    def found(a, b, crowded) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(crowded, pa.int64())], names=["a", "b", "bits"])

    def settle(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal key, bits, node, crowd
        begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[begins, len(key)])
        full = np.repeat((sizes > CROWD) | (key[begins] == crowd if crowd is not None else False), sizes)
        open_group = np.zeros(len(key), bool)
        if len(key) and not last and not full[-1]:
            open_group[begins[-1] :] = True
        if full.any():
            crowd = int(key[full][-1])
            yield found(node[full], [None] * int(full.sum()), bits[full].view(np.int64))
        done = ~full & ~open_group
        a, b = _links_within(key[done], bits[done], node[done], max_distance)
        if len(a):
            yield found(a, b, [None] * len(a))
        key, bits, node = key[open_group], bits[open_group], node[open_group]

    for batch in batches:
        columns = [x.to_numpy(zero_copy_only=False) for x in batch.columns]
        key, bits, node = np.concatenate([key, columns[0]]), np.concatenate([bits, columns[1].view(np.uint64)]), np.concatenate([node, columns[2]])
        yield from settle(last=False)
    yield from settle(last=True)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints at most ``max_distance`` (1 or 2) bits apart.

    ``distinct`` has a ``bits`` (distinct) and a ``node`` (bigint, not null) column. The
    links span each group of near fingerprints rather than list all its pairs.

    A key shared by over CROWD fingerprints isn't compared pair by pair. Its members are
    grouped by common neighbour instead: two fingerprints are 2 or fewer bits apart just
    when some value is within 1 bit of both. At most 65 fingerprints surround a value, so
    this is exact and linear in the number of fingerprints.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    equal = sum(budget == 0 for budget in chain_budgets(max_distance)[: SEGMENTS - 1])
    width = min(equal, 56 // SEGMENT_BITS) * SEGMENT_BITS
    turned = [F.expr(f"shiftrightunsigned(bits, {i * SEGMENT_BITS}) | shiftleft(bits, {64 - i * SEGMENT_BITS})") if i else F.col("bits") for i in range(SEGMENTS)]
    keyed = distinct.select("node", F.posexplode(F.array(*turned)).alias("turn", "turned")).select(
        F.xxhash64("turn", F.col("turned").bitwiseAND((1 << width) - 1)).alias("key"), "turned", "node"
    )
    spread = keyed.repartition("key").sortWithinPartitions("key")
    found = stored(spread.mapInArrow(lambda batches: _search_keys(batches, max_distance), "a bigint, b bigint, bits bigint"), "near-fingerprints")

    crowded = found.filter("bits is not null").select(F.col("a").alias("node")).distinct().join(distinct, "node")
    around = [F.col("bits"), *(F.col("bits").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64))]
    balls = crowded.select("node", "bits", F.explode(F.array(*around)).alias("centre")).groupBy("centre").agg(F.min("node").alias("first"), F.collect_list("node").alias("nodes"), F.max(F.when(F.col("bits") == F.col("centre"), F.col("node"))).alias("own"))
    hub = F.col("first") if max_distance == 2 else F.col("own")
    return found.filter("bits is null").select("a", "b").union(balls.filter(hub.isNotNull()).select(hub.alias("a"), F.explode("nodes").alias("b")).filter("a <> b"))


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row, and of each fingerprint its group (``root``) and first document."""
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("one"))
    first = stored(first, "distinct-fingerprints")
    found = connected_components(fingerprint_links(first.select("bits", F.col("bits").alias("node")), max_distance))
    roots = first.join(found.withColumnRenamed("node", "bits"), "bits", "left")
    return marked, roots.withColumn("root", F.coalesce("component", "bits")).drop("component")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest document id of the group.

    Words are separated by ASCII white space and A-Z count as a-z. A null or empty text,
    or one of white space only, has fingerprint zero and is linked like any other. Fewer
    words than a shingle make one shingle. Repeated rows stay repeated. A row with a null
    id is kept; its group is named by the other members, or null if there are none. An
    empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    marked, roots = _grouped(docs, shingle_words, max_distance, id_col, text_col)
    names = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = roots.select("bits", "root").join(names, "root").drop("root")
    return marked.join(groups, "bits", "left").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: that of the smallest ``doc_id``.

    Of rows with the same id, one text stays, and of repeated rows, one row. All columns stay.
    """
    _, roots = _grouped(docs, shingle_words, max_distance, "doc_id", "text")
    kept = roots.groupBy("root").agg(F.min("one").alias("one")).select(F.col("one.doc_id").alias("__id"), F.col("one.text_key").alias("__kept"))
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    same = (F.col("__key") == F.col("__kept")) & F.col("doc_id").cast("bigint").eqNullSafe(F.col("__id"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["__key", "doc_id"]).drop("__key")
