"""Benchmark decontamination with a positional inverted index of the training documents.

The index is cut into blocks of documents. For each block it stores a list of positions
per word. A phrase is found by intersecting the lists of its words, each shifted by the
word's offset in the phrase, from the rarest word on: most phrases end after a lookup or
two. Shifts that may vary by a few positions give proximity matches in the same pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.key_filters import key_filter
from mailsift.llm.storage import stored

WINDOW_WORDS = 10
# How far each word of a proximity match may be from its place in the phrase.
PROXIMITY = 2
# Words of a block of the index, about; a block ends with a whole document.
BLOCK_WORDS = 1 << 21
# Benchmark words searched for at once; a larger benchmark is searched for in parts.
SEARCHED_WORDS = 1 << 20

# Bytes as they count in words: lower case, and a space for every ASCII character but letters and digits.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

INDEX_SCHEMA = "block bigint, word binary, positions array<int>, doc_ids array<bigint>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WordIds(dict):
    """Numbers words in the order in which they come; those that surely aren't asked for get -1."""

    def __init__(self, asked: np.ndarray):
        self.asked, self.words = asked, []
        self.shift = 65 - len(asked).bit_length()

    def __missing__(self, word: bytes) -> int:
        number = -1
        key = xxhash.xxh64_intdigest(word, 42)
        if int(self.asked[key >> self.shift]) >> (key & 63) & 1:
            number = len(self.words)
            self.words.append(word)
        self[word] = number
        return number


def build_index(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored postings of all documents, for the words of ``items``.

    Words are matched with those of the items through a filter of fixed size, so that every
    benchmark gets the same kind of index. Some other words may be in it too.

    A row has a ``block``, a ``word`` and the ``positions`` of the word in the block, rising.
    Documents follow each other in a block, PROXIMITY + 1 positions apart, so no match spans two.
    One more row per block has a null word: ``doc_ids`` lists its documents, ``positions``
    where each begins and, last, where the block ends.
    """
    gap = PROXIMITY + 1

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {w for text in batch.column(0).to_pylist() for w in words_of(text)}
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh64_intdigest(w, 42) for w in words], pa.uint64()).view(pa.int64())], names=["key"])

    asked = docs.sparkSession.sparkContext.broadcast(key_filter(items.select("text").mapInArrow(hashed, "key bigint")))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        blocks = count(TaskContext.get().partitionId() << 32)
        ids = WordIds(asked.value)
        found, docs_in, starts, at = [], [], [], 0

        def block() -> Iterator[pa.RecordBatch]:
            number = next(blocks)
            term, place = (np.concatenate([x[i] for x in found]) for i in (0, 1))
            if len(ids.words) < 1 << 16:
                term = term.astype(np.uint16)  # sorted by radix
            order = np.argsort(term, kind="stable")
            term, place = term[order], place[order]
            begins = np.flatnonzero(np.r_[True, term[1:] != term[:-1]]) if len(term) else np.empty(0, np.int64)
            names = ids.words
            lists = pa.ListArray.from_arrays(pa.array(np.r_[begins, len(term)], pa.int32()), pa.array(place, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(begins), pa.int64()), pa.array([names[i] for i in term[begins].tolist()], pa.binary()), lists, pa.nulls(len(begins), pa.list_(pa.int64()))], names=["block", "word", "positions", "doc_ids"])
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.nulls(1, pa.binary()), pa.array([[*starts, at]], pa.list_(pa.int32())), pa.array([docs_in], pa.list_(pa.int64()))], names=["block", "word", "positions", "doc_ids"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = words_of(text.as_py())
                term = np.fromiter(map(ids.__getitem__, own), np.int32, len(own))
                known = np.flatnonzero(term >= 0)
                found.append((term[known], (known + at).astype(np.int32)))
                docs_in.append(doc)
                starts.append(at)
                at += len(own) + gap
                if at >= BLOCK_WORDS:
                    yield from block()
                    found, docs_in, starts, at = [], [], [], 0
                    ids = WordIds(asked.value)
        if docs_in:
            yield from block()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return stored(rows.mapInArrow(postings, INDEX_SCHEMA), "token-postings")


def occurrences(postings: dict[bytes, np.ndarray], phrase: list[bytes], slack: int = 0) -> np.ndarray:
    """Where ``phrase`` starts, if each of its words may be up to ``slack`` positions from its place.

    With slack, a place is that of the phrase's rarest word, which surely lies in the document.
    """
    lists = sorted(((postings.get(w), i) for i, w in enumerate(phrase)), key=lambda x: 0 if x[0] is None else len(x[0]))
    if lists[0][0] is None:
        return np.empty(0, np.int64)
    starts = lists[0][0].astype(np.int64) - lists[0][1]
    for places, offset in lists[1:]:
        at = np.searchsorted(places, starts + offset - slack)
        near = at < len(places)
        near[near] = places[at[near]] <= starts[near] + offset + slack
        starts = starts[near]
        if not len(starts):
            break
    return starts + lists[0][1] if slack else starts


def windows_of(words: list[bytes], size: int = WINDOW_WORDS) -> list[list[bytes]]:
    """All runs of ``size`` words; of fewer words, the whole; of none, nothing."""
    return [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []


def find_items(index: DataFrame, items: list[tuple[str | None, bytes]]) -> DataFrame:
    """Documents that hold windows of the given (id, text) items.

    Returns, per document with a match: ``block``, ``ordinal`` (its place there), ``items`` and
    ``near_items`` (ids with exact and with proximity matches) and ``hits`` (the positions of
    its words inside exact matches).
    """
    wanted = [(item, windows_of(words_of(text))) for item, text in items]
    terms = {w for _, windows in wanted for window in windows for w in window}

    def search(table: pa.Table) -> pa.Table:
        rows = {"ordinal": [], "items": [], "near_items": [], "hits": []}
        postings, begins = {}, np.empty(0, np.int64)
        for batch in table.to_batches():
            for i, word in enumerate(batch.column("word").to_pylist()):
                if word is None:
                    begins = batch.column("positions")[i].values.to_numpy()
                elif word in terms:
                    postings[word] = batch.column("positions")[i].values.to_numpy()
        exact, near, hits = defaultdict(set), defaultdict(set), defaultdict(set)
        for item, windows in wanted:
            for window in windows:
                close = occurrences(postings, window, PROXIMITY)
                if not len(close):
                    continue
                for doc in np.unique(np.searchsorted(begins, close, side="right") - 1).tolist():
                    near[doc].add(item)
                starts = occurrences(postings, window)
                for start, doc in zip(starts.tolist(), (np.searchsorted(begins, starts, side="right") - 1).tolist()):
                    exact[doc].add(item)
                    hits[doc].update(range(start, start + len(window)))
        for doc in sorted(near):
            rows["ordinal"].append(doc)
            rows["items"].append([x for x in exact[doc] if x is not None])
            rows["near_items"].append([x for x in near[doc] if x is not None])
            rows["hits"].append(sorted(hits[doc]))
        block = table.column("block")[0].as_py()
        strings = pa.list_(pa.string())
        return pa.table([pa.array([block] * len(near), pa.int64()), pa.array(rows["ordinal"], pa.int32()), pa.array(rows["items"], strings), pa.array(rows["near_items"], strings), pa.array(rows["hits"], pa.list_(pa.int32()))], names=["block", *rows])

    return index.groupBy("block").applyInArrow(search, "block bigint, ordinal int, items array<string>, near_items array<string>, hits array<int>")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """How much of each document is text of the benchmark.

    ``benchmark`` has ``item_id`` and ``text``. An item is found by windows of 10 consecutive
    words, or by all its words if it has fewer. Words are runs of letters, digits and
    non-ASCII characters; A-Z count as a-z.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    found window), ``n_items``, ``items_sha256`` (of the sorted item ids, comma-joined),
    ``contaminated`` (``n_hit`` above 0) and ``n_near_items`` (items of which a window
    occurs with words up to two places off).

    A null text has no words, on either side. An item with a null id marks words but isn't
    listed. Repeated items count once, repeated rows of ``docs`` stay repeated, and a null
    document id is kept. Other columns are ignored.
    """
    asked = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).filter("text is not null").distinct()
    total = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // (4 * SEARCHED_WORDS) + 1  # a word and its space take four bytes or so at least
    part = lambda k: [(r[0], bytes(r[1])) for r in asked.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect()]
    index = build_index(docs, asked, id_col)
    found = find_items(index, part(0))
    for k in range(1, parts):
        found = found.union(find_items(index, part(k)))
    merged = found.groupBy("block", "ordinal").agg(*(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("items", "near_items", "hits")))
    listed = index.filter("word is null").select("block", F.expr("inline(transform(doc_ids, (d, i) -> struct(i as ordinal, d as doc_id, positions[i + 1] - positions[i] as size)))"))
    none = F.array().cast("array<string>")
    rows = listed.join(merged, ["block", "ordinal"], "left").withColumns({"items": F.coalesce("items", none), "near_items": F.coalesce("near_items", none), "hits": F.coalesce("hits", F.array().cast("array<int>"))})
    return rows.select(
        "doc_id",
        (F.col("size") - (PROXIMITY + 1)).cast("bigint").alias("n_words"),
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
