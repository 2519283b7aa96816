"""Phrase mining by relations of occurrences.

A relation lists where each phrase of one length occurs, sorted by place, and is stored.
Merging it with itself on adjacent places gives the phrases that are a word longer: two
neighbours share all but their outer words. The phrases are counted in groups, and only
occurrences of frequent ones are kept and extended to the next length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.key_filters import COUNTS_DDL, frequent_keys, from_bytes, in_filter, key_counts, key_filter, to_bytes
from mailsift.llm.storage import SMALL_ROW_GROUPS, stored

LONGEST = 5
# Words of a row of a relation, about.
ROW_WORDS = 1 << 16
# Words that a task holds before it writes out what it has of every language.
HELD_WORDS = 1 << 20

# A-Z count as a-z, a tab as a space, and marks and line ends that close a piece as a line feed.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\x0a\x0b\x0c\x0d" else 32 if b == 9 else b for b in range(256))

# A row has ``n`` occurrences of phrases of a language. They are compressed, so that tasks, which
# get many rows at once, hold no more than one of them at its full size.
RELATION_DDL = "lang binary, n int, occurrences binary"


def mixed(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """A hash of each pair of hashes."""
    keys = first * np.uint64(0x9E3779B97F4A7C15) + second
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ keys >> np.uint64(32)


def relation_row(lang: bytes, phrases: Iterable[bytes], keys: np.ndarray, places: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Places rise, so the differences between them are stored. See ``Occurrences`` for the rest."""
    parts = b"\n".join(phrases), keys.tobytes(), to_bytes(np.diff(places, prepend=0)), to_bytes(groups)
    parts = pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in parts], names=["phrases", "keys", "steps", "groups"])
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, parts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(parts)
    columns = [pa.array([lang], pa.binary()), pa.array([len(groups)], pa.int32()), pa.array([packed.getvalue().to_pybytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "n", "occurrences"])


class Occurrences:
    """A row of a relation, unpacked.

    ``groups`` says which of the row's ``phrases`` occurs at each of ``places``. A phrase has a
    hash in ``keys``. Those of single words follow from the words and aren't stored.
    """

    def __init__(self, lang: bytes, packed: pa.Buffer):
        lines, keys, steps, groups = (column[0] for column in pa.ipc.open_stream(packed).read_next_batch().columns)
        self.lang, self.lines, self.places, self.groups = lang, lines.as_py(), np.cumsum(from_bytes(steps)), from_bytes(groups)
        self.keys = np.frombuffer(keys.as_py(), np.uint64)
        if not len(self.keys):
            self.keys = mixed(hash_array(np.array(self.phrases, object), categorize=False), np.uint64(crc32(lang)))

    @property
    def phrases(self) -> list[bytes]:
        return self.lines.split(b"\n")

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.groups, minlength=len(self.keys))


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    return (Occurrences(lang.as_py(), packed.as_buffer()) for batch in batches for lang, packed in zip(batch["lang"], batch["occurrences"]))


def word_relation(docs: DataFrame) -> DataFrame:
    """Where each single word occurs. Pieces lie one place apart, so no phrase spans two."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: dict[bytes, tuple[defaultdict[bytes, int], list[int], list[int]]] = {}

        def row(lang: bytes) -> pa.RecordBatch:
            ids, groups, lengths = open_rows.pop(lang)
            places = np.arange(len(groups)) + np.repeat(np.arange(len(lengths)), lengths)
            return relation_row(lang, ids, np.empty(0, np.uint64), places, np.array(groups))

        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for piece in (text.as_py() or b"").translate(PIECE_BYTES).split(b"\n"):
                    own = piece.split()
                    if not own:
                        continue
                    if lang not in open_rows:
                        open_rows[lang] = defaultdict(count().__next__), [], []
                    ids, groups, lengths = open_rows[lang]
                    groups += map(ids.__getitem__, own)
                    lengths.append(len(own))
                    held += len(own)
                    if len(groups) >= ROW_WORDS:
                        held -= len(groups)
                        yield row(lang)
                if held >= HELD_WORDS:
                    yield from map(row, [*open_rows])
                    held = 0
        yield from map(row, [*open_rows])

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).cast("binary"), F.col("text").cast("binary"))
    return rows.mapInArrow(words, RELATION_DDL)


def frequent_word_keys(relation: DataFrame, least: int) -> DataFrame:
    """The ``key`` of every word that occurs ``least`` times or more, and perhaps of a few others."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return key_counts(((x.keys, x.counts) for x in unpacked(batches)), least)

    return frequent_keys(relation.mapInArrow(counted, COUNTS_DDL), least)


def frequent_phrases(relation: DataFrame, bits: Broadcast, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase that occurs ``least`` times or more.

    ``bits`` is a filter of their keys, so that most rare phrases need not be counted by their words.
    """

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in unpacked(batches):
            kept = in_filter(x.keys, bits.value)
            phrases = pa.array(compress(x.phrases, kept), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(x.lang, pa.binary()), len(phrases)), phrases, pa.array(x.counts[kept], pa.int32())], names=["lang", "phrase", "n"])

    each = relation.mapInArrow(passing, "lang binary, phrase binary, n int")
    return each.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


class LongerPhrases:
    """The phrases a word longer than those of a relation's row, from occurrences that pass a filter.

    ``left`` and ``right`` are the neighbouring phrases that make up each of them; ``groups``
    says which occurs at each of ``places``.
    """

    def __init__(self, row: Occurrences, bits: np.ndarray):
        kept = in_filter(row.keys, bits)[row.groups]
        places, groups = row.places[kept], row.groups[kept]
        at = np.flatnonzero(places[1:] == places[:-1] + 1)
        pairs, self.groups = np.unique(groups[at] << 32 | groups[at + 1], return_inverse=True)
        self.places, self.left, self.right = places[at], pairs >> 32, pairs & 0xFFFFFFFF
        self.keys = mixed(row.keys[self.left], row.keys[self.right])


def frequent_longer_keys(relation: DataFrame, bits: Broadcast, least: int) -> DataFrame:
    """The ``key`` of every phrase, a word longer than those of ``relation``, that occurs ``least`` times or more, and perhaps of a few others."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (LongerPhrases(x, bits.value) for x in unpacked(batches))
        return key_counts(((x.keys, np.bincount(x.groups, minlength=len(x.keys))) for x in rows), least)

    return frequent_keys(relation.mapInArrow(counted, COUNTS_DDL), least)


def extended(relation: DataFrame, bits: Broadcast, longer_bits: Broadcast) -> DataFrame:
    """The relation of phrases a word longer, without those that are surely rare.

    Occurrences are matched with the frequent phrases through a filter of fixed size that every
    task gets. It may let a rare phrase pass, which costs a little work: phrases are counted
    again by their words.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in unpacked(batches):
            longer = LongerPhrases(x, bits.value)
            frequent = in_filter(longer.keys, longer_bits.value)
            if not frequent.any():
                continue
            phrases = x.phrases
            names = [phrases[left] + b" " + phrases[right].rpartition(b" ")[2] for left, right in zip(longer.left[frequent].tolist(), longer.right[frequent].tolist())]
            kept = frequent[longer.groups]
            yield relation_row(x.lang, names, longer.keys[frequent], longer.places[kept], (np.cumsum(frequent) - 1)[longer.groups[kept]])

    return relation.mapInArrow(extend, RELATION_DDL)


def mine_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of one to five words, and the number of words of each language.

    Returns stored tables with ``lang``, ``phrase``, ``n`` and ``size`` (its words), and with
    ``lang`` and ``total``. Phrases and languages are UTF-8 bytes.
    """
    share = docs.sparkSession.sparkContext.broadcast
    relation = stored(word_relation(docs), "phrase-occurrences", **SMALL_ROW_GROUPS)
    totals = relation.groupBy("lang").agg(F.sum("n").alias("total"))
    bits = share(key_filter(frequent_word_keys(relation, least)))
    found = stored(frequent_phrases(relation, bits, least), "frequent-phrases").withColumn("size", F.lit(1))
    for size in range(2, LONGEST + 1):
        longer_bits = share(key_filter(frequent_longer_keys(relation, bits, least)))
        relation = stored(extended(relation, bits, longer_bits), "phrase-occurrences", **SMALL_ROW_GROUPS)
        bits.destroy()  # a filter takes memory and disk on every machine
        found = found.union(stored(frequent_phrases(relation, longer_bits, least), "frequent-phrases").withColumn("size", F.lit(size)))
        bits = longer_bits
    bits.destroy()
    return found, stored(totals, "language-words")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words keep company most.

    ``docs`` has ``lang`` and ``text``. Stops, commas, colons, semicolons, exclamation and question marks and line
    ends cut a text into pieces; words are separated by spaces and tabs, and A-Z count as a-z.
    Phrases have two to five words within a piece and occur ``least`` times or more, overlaps
    included. A phrase is cut in two where its parts go together least. With ``a``, ``l`` and
    ``r`` the occurrences of the phrase and of both parts, and ``n`` the words of its language,
    the score is 1000 * a * n / (l * r), rounded down. Phrases that never occur outside a longer
    one are left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; equal
    scores rank by occurrences, then by phrase.

    A null language is ``und``; a null or empty text has no words. Repeated rows count
    repeatedly. Without frequent phrases there are no rows. Other columns are ignored.
    """
    found, totals = mine_phrases(docs, least)
    text = found.select(F.col("lang").cast("string"), F.col("phrase").cast("string"), "n", "size")
    # A phrase inside a longer one that occurs as often also lies in one that is just a word longer and does.
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    covered = text.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").distinct()
    candidates = text.filter("size > 1").join(covered, ["lang", "phrase", "n"], "left_anti")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - size)")})
    part = lambda name, count: text.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    cuts = cuts.join(totals.select(F.col("lang").cast("string"), F.col("total").alias("n")), "lang")
    score = F.expr("(1000bd * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score").withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
