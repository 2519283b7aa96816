"""Packing of tokenized documents into training sequences of fixed length.

Documents are dealt at random into groups, and each group is packed on its own by
first-fit decreasing: longest piece first, each into the first sequence with room.
A tournament tree over the sequences' free room finds that sequence in log(n) steps.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
# Documents of a group, on average. A task holds the last, partial sequence of each of them.
GROUP_DOCUMENTS = 16_384
# Distinct words whose ids a worker remembers.
CACHED_WORDS = 1_000_000


# What the tokenizer treats on its own within an ASCII word: endings after an apostrophe, letters, single digits, other signs.
PARTS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+", re.IGNORECASE)


class WordTokenizer:
    """Token ids of whole texts, for a tokenizer that ignores case and treats each word on its own.

    Words are separated by white space. The tokenizer splits them into parts, letters apart from
    signs, and marks the last token of each part by ``</w>``.

    Each distinct word, and each distinct part of an ASCII word, is tokenized once; its ids are
    kept as little-endian 32-bit integers.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Stands between words that aren't ASCII; words that hold it go alone.
        self.mark = "\x00"
        (self.mark_id,) = self._encode(self.mark)

    def _encode(self, text: str) -> list[int]:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return encoded.ids

    def _keep(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(ends) != len(words):
            raise ValueError("the tokenizer joins or drops words")
        data = ids.tobytes()
        self.ids.update((w, data[4 * i : 4 * j]) for w, i, j in zip(words, starts.tolist(), ends.tolist()))

    def _learn(self, words: list[bytes]) -> None:
        split = {w: PARTS.findall(w) for w in words if w.isascii() and b"<|" not in w}
        parts = [p for p in {p for own in split.values() for p in own} if p not in self.ids]
        for at in range(0, len(parts), 4096):
            some = parts[at : at + 4096]
            ids = np.array(self._encode(b" ".join(some).decode()), "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            self._keep(some, ids, np.r_[0, ends[:-1]], ends)
        self.ids.update((w, b"".join([self.ids[p] for p in own])) for w, own in split.items() if len(own) > 1)
        plain = [w for w in words if w not in split and b"\x00" not in w and b"<|" not in w]
        for at in range(0, len(plain), 4096):
            some = plain[at : at + 4096]
            ids = np.array(self._encode(f" {self.mark} ".join(w.decode() for w in some)), "<u4")
            ends = np.r_[np.flatnonzero(ids == self.mark_id), len(ids)]
            self._keep(some, ids, np.r_[0, ends[:-1] + 1], ends)
        for w in words:
            if w not in self.ids:
                self.ids[w] = np.array(self._encode(w.decode()), "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian 32-bit integers."""
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        # The tokenizer ignores case, but for the names of special tokens such as <|endoftext|>.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        found = [list(map(self.ids.get, words)) for words in split]
        gaps: list[list[int]] = []
        for ids in found:
            own, at = [], -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                own.append(at)
            gaps.append(own)
        self._learn(list({words[i] for words, own in zip(split, gaps) for i in own}))
        for words, ids, own in zip(split, found, gaps):
            for i in own:
                ids[i] = self.ids[words[i]]
        return list(map(b"".join, found))


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps its words from task to task."""
    return WordTokenizer(path)


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there. Lengths must be 1 to ``capacity``; ties keep their order."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # node i has children 2i and 2i + 1 and the larger room of both
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-np.array(lengths, np.int64), kind="stable").tolist():
        size, node = lengths[i], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(docs: DataFrame, tokenizer_path: str, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens.

    A document is its token ids and an end id. Its full sequences stand alone; what is
    left, under 2048 tokens, is packed with others of the same random group.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (CRC-32 of its little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence, without gaps from 0).

    A null or empty text is the end id alone. Each row is a document, so repeated rows
    and null ids are packed like others. An empty table gives no rows. Other columns are
    ignored. ``tokenizer_path`` is a word-wise tokenizer file that every executor can
    open. Results depend on the rows, not on their order or partitioning.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    groups = rows.count() // GROUP_DOCUMENTS + 1
    end = np.array([END_ID], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        group, tokenizer = TaskContext.get().partitionId(), word_tokenizer(tokenizer_path)
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        table = lambda columns: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
        used, rest = 0, []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                whole = []
                for doc, ids in zip(part.column(0).to_pylist(), tokenizer.encode([x or b"" for x in part.column(1).to_pylist()])):
                    ids += end
                    total = len(ids) // 4
                    full = total - total % SEQUENCE_TOKENS
                    for start in range(0, full, SEQUENCE_TOKENS):
                        whole.append((doc, start, SEQUENCE_TOKENS, zlib.crc32(ids[4 * start : 4 * (start + SEQUENCE_TOKENS)]), total))
                    if full < total:
                        rest.append((doc, full, total - full, zlib.crc32(ids[4 * full :]), total))
                if whole:
                    yield table([*zip(*whole), (group << 32) + used + np.arange(len(whole)), np.zeros(len(whole), np.int64)])
                    used += len(whole)
        if rest:
            rest.sort(key=lambda piece: (piece[0] is None, piece))
            bins, offsets = first_fit_decreasing([piece[2] for piece in rest], SEQUENCE_TOKENS)
            yield table([*zip(*rest), (group << 32) + used + bins, offsets])

    dealt = rows.repartition(groups, F.xxhash64("doc_id", F.lit(seed)))
    return dealt.mapInArrow(packed, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")
