"""Ranked lexical search turned round: the documents pass through an index of the queries.

A query set is small beside the documents, so its terms are indexed (term to items) and sent
to every task. Each document's term counts run through that index once and are offered to
the bounded list of best documents that a task keeps per item. The lists are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.decontamination import words_of
from mailsift.llm.storage import stored

# Pairs of an item and a term in one index; more items are searched for in parts.
INDEXED_TERMS = 1 << 18
# Scores (documents x items) that a task works on at once.
SCORED_CELLS = 1 << 21


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct ``terms`` of each ``item_id``; those without terms are left out."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(words_of(text))) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], names=["item_id", "terms"])

    rows = items.select("item_id", F.col("text").cast("binary").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    each = rows.mapInArrow(terms, f"item_id {kind}, terms array<binary>").filter("size(terms) > 0")
    return each.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def _parts(terms: DataFrame) -> int:
    """Into how many parts the items are dealt by hash, so that each part's index stays within its bound."""
    parts = 1
    while True:
        sizes = terms.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(parts))).agg(F.sum(F.size("terms")).alias("size"), F.count("*").alias("items"))
        if sizes.filter((F.col("size") > INDEXED_TERMS) & (F.col("items") > 1)).isEmpty():
            return parts
        parts *= 2


def term_counts(docs: DataFrame, ids: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``size`` (all its terms) and the known ``terms`` with their ``counts``, of every document with a term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                own = [(ids[w], n) for w, n in Counter(words).items() if w in ids]
                sizes.append(len(words))
                terms.append([t for t, _ in own])
                counts.append([n for _, n in own])
            whole = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, whole), pa.array(counts, whole)], names=["doc_id", "size", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(counted, "doc_id bigint, size bigint, terms array<int>, counts array<int>").filter("size > 0")


class BestDocuments:
    """The ``top`` best documents of each item so far; equal scores go by document id."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.item, self.score, self.doc = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.ones(items, np.int64)  # a lower score can't enter an item's list

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a table of scores, documents by items."""
        if len(docs) > self.top:
            self.least = np.maximum(self.least, np.partition(scores, -self.top, axis=0)[-self.top])
        row, item = np.nonzero(scores >= self.least)
        item, score, doc = np.r_[self.item, item], np.r_[self.score, scores[row, item]], np.r_[self.doc, docs[row]]
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.top - 1
        self.least[item[last]] = np.maximum(self.least[item[last]], score[last])
        keep = rank < self.top
        self.item, self.score, self.doc = item[keep], score[keep], doc[keep]


def best_documents(counted: DataFrame, items: list[list[int]], weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Each task's best documents for each item: ``item`` (its place in ``items``), ``doc_id`` and ``score``."""
    index: list[list[int]] = [[] for _ in weights]
    for item, terms in enumerate(items):
        for term in terms:
            index[term].append(item)
    postings = [np.array(x, np.int64) for x in index]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(items), top)
        step = max(1, SCORED_CELLS // len(items))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                # A document's length beside the average, in per cent: 10 for a tiny one, 100 for an average one.
                length = np.array([10 + 90 * n * n_docs // n_terms for n in batch.column("size").to_pylist()], np.int64)
                row = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
                term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
                order = np.argsort(term, kind="stable")
                scores = np.zeros((batch.num_rows, len(items)), np.int64)
                for same in np.split(order, np.flatnonzero(np.diff(term[order])) + 1):
                    if len(same):
                        scores[np.ix_(row[same], postings[term[same[0]]])] += gain[same, None]
                best.offer(batch.column("doc_id").to_numpy(), scores)
        if len(best.item):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.item, best.doc, best.score)], names=["item", "doc_id", "score"])

    return counted.filter("doc_id is not null").mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents that match each item best.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs
    of letters, digits and non-ASCII characters; A-Z count as a-z. Rare terms weigh more, repeats
    of a term add ever less, and long documents need more of them. All arithmetic is on integers.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for scores above 0; equal
    scores rank by document id. Fewer matching documents give fewer rows.

    A null or empty text has no terms. Items of the same id are one item with the terms of all;
    a null id is an id of its own. Repeated documents are found repeatedly. Documents with a null
    id count in the statistics but are never listed. Empty tables give no rows. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    terms = stored(item_terms(items), "item-terms")
    item_type = terms.schema["item_id"].dataType.simpleString()
    parts = _parts(terms)
    found = spark.createDataFrame([], f"item_id {item_type}, doc_id bigint, score bigint")
    for part in range(parts):
        asked = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        if not asked:
            continue
        ids = {t: i for i, t in enumerate(sorted({bytes(t) for row in asked for t in row.terms}))}
        counted = stored(term_counts(docs, ids), "query-term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("size")).first()
        if not n_docs:
            break
        holding = {r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(ids))], np.int64)
        best = best_documents(counted, [[ids[bytes(t)] for t in row.terms] for row in asked], weights, n_docs, n_terms, top)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)], f"item bigint, item_id {item_type}")
        found = found.union(best.join(names, "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
