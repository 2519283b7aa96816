"""Language-model scores of documents from a lattice of subwords.

A word can be cut into pieces of an existing vocabulary in many ways. Every word that occurs
more than once in training is also a piece of its own, with which other words may begin. The
model gives each piece a probability, and a word the sum over all its segmentations, computed
by a forward recursion in log space. A document's probability is the product over its words and an end.

The probabilities are learned from the training documents. The first occurrence of each word
counts for its pieces, as new words are made like it; all others count for the whole word.
Everything that depends on a word alone is computed once for each distinct word, not for each
occurrence. Distinct words are taken in sorted order: a word that begins others comes just
before them, so the recursion has passed it already, and no task needs a list of such words.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.sampling import most_frequent, part_of
from mailsift.llm.storage import stored
from mailsift.llm.subwords import WORD_START, load_subwords

# Stands for the end of a document among words and pieces; no word is empty.
END = ""
# Distinct words of a sorted range, about, and how many of them help to place its limits.
RANGE_WORDS = 50_000
SAMPLED_WORDS = 10
# The most frequent words, whose scores every task holds. The others are looked up by a join.
COMMON_WORDS = 200_000
# Distinct words that a task counts before it passes its counts on.
COUNTED_WORDS = 1_000_000


class Lattice:
    """Segmentations of words into pieces.

    Words are taken in sorted order, over several calls too, to share common beginnings. ``begins``
    has the scores of words that may begin longer ones; such a word must come before those.
    """

    def __init__(self, scores: dict[str, float], byte_score: float):
        # Every ending of a piece is a key; None marks those that aren't pieces.
        self.endings: dict[str, float | None] = {piece[i:]: None for piece in scores for i in range(1, len(piece))} | scores
        self.byte_score = byte_score
        self.path = ""
        self.forward, self.best, self.starts = [0.0], [0.0], [0]

    def _edges(self, text: str, end: int) -> list[tuple[int, float]]:
        """Start and score of each piece of ``text`` that stops at ``end``."""
        found, start = [], end - 1
        while start >= 0 and (score := self.endings.get(text[start:end], False)) is not False:
            if score is not None:
                found.append((start, score))
            start -= 1
        # A character that no piece has is spelled in bytes.
        return found or [(end - 1, self.byte_score * len(text[end - 1].encode("utf-8", "replace")))]

    def _walk(self, words: Iterable[str]) -> Iterator[tuple[str, str, int]]:
        """Each word with its text and how many of its first characters the one before had too."""
        for word in sorted(words):
            text, shared = WORD_START + word, 0
            for a, b in zip(self.path, text[:-1]):  # the end is always taken anew
                if a != b:
                    break
                shared += 1
            yield word, text, shared
            self.path = text

    def log_probabilities(self, words: Iterable[str], begins: Mapping[str, float] = {}) -> dict[str, float]:
        """Natural log of the total probability of all segmentations of each distinct word."""
        found, forward = {}, self.forward
        for word, text, shared in self._walk(words):
            del forward[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                sums = [forward[start] + score for start, score in self._edges(text, end)]
                top = max(sums)
                forward.append(top + math.log(sum([math.exp(x - top) for x in sums])) if len(sums) > 1 else top)
            if word in begins:
                forward[-1] = float(np.logaddexp(forward[-1], begins[word]))
            found[word] = forward[-1]
        return found

    def best_pieces(self, words: Iterable[str], begins: Mapping[str, float] = {}) -> Iterator[tuple[str, list[str]]]:
        """The pieces of each distinct word's most probable segmentation; characters spelled in bytes are left out."""
        best, starts = self.best, self.starts
        for word, text, shared in self._walk(words):
            del best[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                top, start = max([(best[start] + score, start) for start, score in self._edges(text, end)])
                best.append(top)
                starts.append(start)
            if word in begins and begins[word] > best[-1]:
                best[-1], starts[-1] = begins[word], 0
            pieces, end = [], len(text)
            while end:
                pieces.append((starts[end], text[starts[end] : end]))
                end = starts[end]
            yield word, [p for start, p in pieces if self.endings.get(p) is not None or start == 0 and len(p) > 1]


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split() + [b""]


def count_words(rows: DataFrame) -> DataFrame:
    """How often each distinct word, and the end, occurs: ``word``, ``trained`` (in training documents) and ``total``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, other = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            words = [*trained, *(w for w in other if w not in trained)]
            known = np.fromiter((trained.get(w, 0) for w in words), np.int64, len(words))
            rest = np.fromiter((other.get(w, 0) for w in words), np.int64, len(words))
            trained.clear()
            other.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(known), pa.array(known + rest)], names=["word", "trained", "total"])

        for batch in batches:
            for text, training in zip(batch.column("text"), batch.column("training").to_pylist()):
                (trained if training else other).update(_words(text.as_py()))
            if len(trained) + len(other) > COUNTED_WORDS:
                yield counted()
        yield counted()

    counts = rows.mapInArrow(count, "word string, trained bigint, total bigint")
    return counts.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))


def range_limits(words: DataFrame) -> list[str]:
    """Words that cut the sorted distinct words into ranges of about the same size."""
    ranges = words.count() // RANGE_WORDS + 1
    sample = sorted(r.word for r in part_of(words.select("word"), "word", ranges * SAMPLED_WORDS).collect())
    return sample[SAMPLED_WORDS::SAMPLED_WORDS]


def in_order(words: DataFrame, limits: list[str]) -> DataFrame:
    """The rows of ``words`` (distinct ``word`` and ``trained``) in sorted ranges; ``own`` is false for copies.

    A range also gets copies of the repeated training words before it that begin its first word.
    So each word is preceded in its range by all such words that it begins with.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, part, own = [], [], []
            for i, (word, trained) in enumerate(zip(batch.column("word").to_pylist(), batch.column("trained").to_pylist())):
                at = bisect_right(limits, word)
                row.append(i)
                part.append(at)
                own.append(True)
                while word != END and trained > 1 and at < len(limits) and limits[at].startswith(word):
                    at += 1
                    row.append(i)
                    part.append(at)
                    own.append(False)
            taken = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(part, pa.int32()), pa.array(own, pa.bool_())], names=[*batch.schema.names, "part", "own"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return words.mapInArrow(place, f"{columns}, part int, own boolean").repartition("part").sortWithinPartitions("part", "word")


def by_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of ``in_order``, cut where a range ends."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def learn_pieces(counts: DataFrame, limits: list[str], scores: dict[str, float], byte_score: float, tokens: int) -> tuple[dict[str, float], DataFrame, float, float, float]:
    """Log probabilities of the vocabulary's pieces, uses of words as pieces, and three scores.

    Each word adds one to the pieces of its best segmentation under the given scores. Its other
    occurrences are those of the whole word and count in the total. Words as pieces stay in a
    table (``word`` and ``begun``), so only a row per piece of the vocabulary reaches the driver.
    The three scores are those of a byte and of the end, and the log of the total count.
    """
    trained = counts.filter("trained > 0")
    (occurrences,) = trained.filter(F.col("word") != END).agg(F.coalesce(F.sum(F.col("trained") - 1), F.lit(0))).first()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, used = Lattice(scores, byte_score), Counter()

        def passed() -> pa.RecordBatch:
            arrays = [pa.array([*used], pa.string()), pa.array([p in scores or p == END for p in used], pa.bool_()), pa.array([*used.values()], pa.int64())]
            used.clear()
            return pa.RecordBatch.from_arrays(arrays, names=["piece", "given", "n"])

        for batch in by_range(batches):
            own, copies = {}, set()
            for word, n, first in zip(*(batch.column(c).to_pylist() for c in ("word", "trained", "own"))):
                own[word] = n
                if not first:
                    copies.add(word)
            used[END] += own.pop(END, 0)
            begins = {w: math.log(n / tokens) for w, n in own.items() if n > 1 and WORD_START + w not in scores}
            for word, parts in lattice.best_pieces(own, begins):
                if word not in copies:
                    used.update(parts)
                    if word in begins:
                        used[WORD_START + word] += 0
            if len(used) > COUNTED_WORDS:
                yield passed()
        yield passed()

    uses = in_order(trained.select("word", "trained"), limits).mapInArrow(pieces, "piece string, given boolean, n bigint")
    uses = stored(uses.groupBy("piece", "given").agg(F.sum("n").alias("n")), "piece-uses")
    found = {r.piece: r.n for r in uses.filter("given").collect()}
    begun = uses.filter("not given")
    words, of_words = begun.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Half an occurrence is added for every piece, the end and each of 256 bytes.
    total = math.log(occurrences + sum(found.values()) + of_words + 0.5 * (len(scores) + words + 257))
    log = lambda n: math.log(n + 0.5) - total
    return {piece: log(found.get(piece, 0)) for piece in scores}, begun.select(F.expr("substring(piece, 2)").alias("word"), F.col("n").alias("begun")), log(0), log(found.get(END, 0)), total


def lm_scores(docs: DataFrame, training: Column, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``training`` holds.

    Words are separated by ASCII white space and A-Z count as a-z. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``
    (of all training texts), ``score`` (of the subword model) and ``base_score`` (of a
    unigram model of whole words: (c + 0.5) / (N + 0.5 (V + 1)) for each token).

    A null text is an empty one: the end alone. A null ``training`` counts as false. Null ids
    and repeated rows are kept; an empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(count_words(rows), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    subwords, byte_score = load_subwords(vocabulary_path)
    limits = range_limits(counts)
    pieces, begun, byte_score, end_score, total = learn_pieces(counts, limits, subwords, byte_score, tokens)

    def word_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, byte_score)
        for batch in by_range(batches):
            words = batch.column("word").to_pylist()
            begins = {w: math.log(n + 0.5) - total for w, n in zip(words, batch.column("begun").to_pylist()) if n is not None}
            scores = lattice.log_probabilities(words, begins) | {END: end_score}
            lm, trained = np.fromiter(map(scores.__getitem__, words), float, len(words)), batch.column("trained").to_numpy()
            whole = (trained > 1) & np.fromiter((w != END for w in words), bool, len(words))
            lm[whole] = np.logaddexp(lm[whole], np.log(trained[whole] - 1) - total)
            lm /= math.log(10)
            base = np.log10((trained + 0.5) / (tokens + 0.5 * (distinct + 1)))
            names = ["word", "trained", "total"]
            scored = pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(lm), pa.array(base)], names=[*names, "lm", "base"])
            yield scored.filter(batch.column("own"))

    walked = in_order(counts.join(begun, "word", "left"), limits)
    scored = stored(walked.mapInArrow(word_scores, "word string, trained bigint, total bigint, lm double, base double"), "word-scores")
    common = most_frequent(scored, "total", COMMON_WORDS).collect()
    place = {r.word.encode(): i for i, r in enumerate(common)}
    known = np.array([r.trained > 0 for r in common] + [False])  # the last entry stands for all other words
    lm, base = np.array([r.lm for r in common] + [0.0]), np.array([r.base for r in common] + [0.0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, rare = [], []
            for text in batch.column("text"):
                words = _words(text.as_py())
                at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                sums.append((len(words), int(known[at].sum()), float(lm[at].sum()), float(base[at].sum())))
                rare.append([words[i] for i in np.flatnonzero(at < 0)])
            columns = [*zip(*sums)] or [[]] * 4
            arrays = [pa.array(np.arange(row, row + batch.num_rows)), batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))), pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "doc_id", "n_tokens", "known", "lm", "base", "rare"])
            row += batch.num_rows

    partial = stored(rows.select("doc_id", "text").mapInArrow(add_up, "row bigint, doc_id bigint, n_tokens bigint, known bigint, lm double, base double, rare array<string>"), "document-sums")
    looked_up = partial.select("row", F.explode("rare").alias("word")).join(scored.select("word", "trained", "lm", "base"), "word")
    rest = looked_up.groupBy("row").agg(F.count_if(F.col("trained") > 0).alias("known2"), F.sum("lm").alias("lm2"), F.sum("base").alias("base2"))
    both = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return partial.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", both("known", "known2").alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"), both("base", "base2").alias("base_score"), both("lm", "lm2").alias("score")
    )
