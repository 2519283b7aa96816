"""Toxicity scores from a weighted lexicon.

Texts and lexicon are folded alike, so that look-alike letters and digits standing for
letters don't hide a word. An Aho-Corasick automaton finds all lexicon words in one
pass; words inside an exception phrase don't count. The weights of the words found,
taken with the length of the text, give the score.

Lexicon weights and the final curve are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mailsift.llm.characters import INVISIBLE, LOOKALIKE_LETTERS
from mailsift.llm.sampling import part_of

# Common insults. A word that the labelled documents use differently loses its place.
INSULTS = (
    "bastard", "clown", "coward", "creep", "cretin", "degenerate", "disgusting", "dumb", "filth", "fool", "garbage",
    "idiot", "imbecile", "jerk", "loser", "lunatic", "moron", "pathetic", "pervert", "pig", "scum", "shameful", "stupid",
    "trash", "ugly", "vermin", "vile", "worthless",
)
INSULT_WEIGHT = 3.0
# Lengths of learned word beginnings, which cover inflected and compound forms.
MIN_STEM, MAX_STEM = 4, 10
EXCEPTIONS = ("trash can", "trash bin", "garbage can", "garbage collection", "garbage collector", "class clown", "clown fish", "guinea pig")


def _letters() -> dict[int, str | None]:
    """What each non-ASCII character folds to: accents and full-width forms go by rule."""
    table: dict[int, str | None] = {ord(c): None for c in INVISIBLE}
    for code in (*range(0xC0, 0x250), *range(0xFF10, 0xFF5B)):
        base = unicodedata.normalize("NFKD", chr(code))[0]
        if base.isascii():
            table[code] = base
    return table | {ord(odd): plain for odd, plain in LOOKALIKE_LETTERS.items()}


FOLDED = _letters()
# Then, byte by byte: lower case, digits as the letters they stand for, and i for l, as 1 stands for either.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b"0134578" + b"l", b"abcdefghijkimnopqrstuvwxyz" + b"oieastb" + b"i")


def fold(text: str) -> str:
    """``text`` as one character per UTF-8 byte, after folding."""
    if not text.isascii():
        text = text.translate(FOLDED)
    return text.encode("utf-8", "replace").translate(PLAIN).decode("latin-1")


WORD = re.compile("[a-z\x80-\xff]+")


def _is_letter(c: str) -> bool:
    return "a" <= c <= "z" or c >= "\x80"


@dataclass
class ToxicityModel:
    """The lexicon, exception phrases and the curve from weight and density to a probability.

    ``weights`` has whole words, ``stems`` has beginnings of words, all folded.
    """

    weights: dict[str, float]
    stems: dict[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = EXCEPTIONS
    curve: tuple[float, float, float] = (-2.5, 2.0, 1.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def hits(self, folded: str) -> dict[int, float]:
        """Start and weight of each word of a folded text that the lexicon has; of several entries, the highest."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for word in {*self.weights, *self.stems, *map(fold, self.exceptions)}:
                self._automaton.add_word(word, word)
            self._automaton.make_automaton()
        if not len(self._automaton):
            return {}
        found: dict[int, float] = {}
        excused = []
        for last, word in self._automaton.iter(folded):
            start, end = last + 1 - len(word), last + 1
            if start and _is_letter(folded[start - 1]):
                continue
            weight = self.stems.get(word, 0.0)
            end += folded[end : end + 1] == "s" and word[-1] != "s"  # a plural is the same word
            if end == len(folded) or not _is_letter(folded[end]):
                if " " in word:
                    excused.append((start, end))
                weight = max(weight, self.weights.get(word, 0.0))
            if weight > found.get(start, 0.0):
                found[start] = weight
        return {at: weight for at, weight in found.items() if not any(a <= at < b for a, b in excused)}

    def features(self, text: str | None) -> tuple[float, float]:
        """Total weight, and weight for each hundred words, both damped."""
        folded = fold(text or "")
        total = sum(self.hits(folded).values())
        return math.log1p(total), math.log1p(100 * total / (1 + folded.count(" "))) if total else 0.0

    def score(self, text: str | None) -> float:
        total, density = self.features(text)
        return float(1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * total + self.curve[2] * density))))


def _stems(word: str) -> list[str]:
    """The word's beginnings that can be lexicon entries, itself included if it isn't long."""
    return [word[:size] for size in range(MIN_STEM, min(len(word), MAX_STEM) + 1)]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stem: how many clean documents have it, and each neighbour that it has in toxic ones."""
    clean: Counter[str] = Counter()
    toxic: set[tuple[str, str]] = set()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = WORD.findall(fold(text or ""))
            if label:
                toxic.update({stem: (stem, before) for word, before in zip(words, ["", *words]) for stem in _stems(word)}.values())
            else:
                clean.update({stem for word in set(words) for stem in _stems(word)})
    rows = [(w, n, None) for w, n in clean.items()] + [(w, 0, before) for w, before in toxic]
    columns = [*zip(*rows)] or [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], names=["stem", "clean", "before"])


def _fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with slopes held at 0 or above, by gradient steps on the standardised scale."""
    x = np.c_[np.ones(len(features)), features]
    w = np.array([-2.5, 2.0, 1.0])
    for _ in range(2000):
        p = 1 / (1 + np.exp(-x @ w))
        w -= 0.5 * (x.T @ (p - toxic) / len(x) + np.array([0, 1e-4, 1e-4]) * w)
        w[1:] = np.maximum(w[1:], 0)
    return float(w[0]), float(w[1]), float(w[2])


def train_toxicity(docs: DataFrame, labels: DataFrame, insults: Sequence[str] = INSULTS, exceptions: Sequence[str] = EXCEPTIONS, max_documents: int = 20_000) -> ToxicityModel:
    """Learn a model from the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are
    ignored. About ``max_documents`` of them are used at most, picked by a hash of the id.

    A word beginning joins the lexicon when documents with it are toxic far more often than
    chance explains, unless a shorter one says as much. Copies of a document don't add
    evidence: toxic uses count once for each neighbour. A given insult is dropped when clean
    documents use it nearly as much.
    """
    picked = labels.filter("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    picked = part_of(picked, "id", max_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select("text", "toxic").persist()
    try:
        sizes = {bool(r[0]): r[1] for r in sample.groupBy("toxic").count().collect()}
        n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
        counted = sample.mapInArrow(_count_stems, "stem string, clean bigint, before string").groupBy("stem")
        counted = counted.agg(F.sum("clean").alias("clean"), F.count_distinct("before").alias("toxic"))
        odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
        # The chance that only toxic documents happen to draw the stem, over all stems that could.
        surprise = F.col("toxic") * math.log((n_toxic + n_clean + 1) / (n_toxic + 1)) - math.log(1e6) if n_toxic else F.lit(-1.0)
        known = {fold(w): INSULT_WEIGHT for w in insults}
        found = counted.select("stem", odds.alias("weight"), ((surprise > 4) & (odds > 3)).alias("sure"), "toxic", "clean").filter(F.col("sure") | F.col("stem").isin([*known]) & (F.col("clean") > 0))
        rows = sorted(found.collect(), key=lambda r: len(r.stem))  # bounded by the sample
        # A stem that nearly always goes on in the same way is left to the longer one: "trash", not "tras".
        longer = Counter()
        for row in rows:
            longer[row.stem[:-1]] = max(longer[row.stem[:-1]], row.toxic)
        stems: dict[str, float] = {}
        for stem, weight, sure, toxic, _ in rows:
            if sure and longer[stem] < 0.9 * toxic and not any(stems.get(shorter, 0) > weight - 1 for shorter in _stems(stem)):
                stems[stem] = weight
            elif not sure and weight < 1:
                known.pop(stem, None)
        model = ToxicityModel(known, stems, tuple(exceptions))
        if n_toxic and n_clean:

            def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    found = np.array([model.features(t) for t in batch.column("text").to_pylist()], float).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("toxic")], names=["total", "density", "toxic"])

            rows = np.array(sample.mapInArrow(measure, "total double, density double, toxic int").collect(), float)
            model.curve = _fit_curve(rows[:, :2], rows[:, 2])
    finally:
        sample.unpersist()
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``score_col``, which replaces a column of that name.

    Whole texts are scored. A null text scores as an empty one. Rows keep their order of
    repetition and all other columns; an empty table stays empty.
    """
    rows = docs.drop(score_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(x.as_py()) for x in batch.column(text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_col])

    return rows.mapInArrow(scored, StructType([*rows.schema.fields, StructField(score_col, DoubleType())]))


def in_fold(id_col: str, fold_number: int, folds: int = 5) -> Column:
    """Whether a row belongs to a held-out fold: by the CRC-32 of its id as text. A null id is in none."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold_number, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that never saw the labels of the held-out fifth.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more likely toxic) and
    ``predicted`` (1 from a score of 0.5 on).
    """
    model = train_toxicity(docs, labels.filter(~in_fold("doc_id", 0)))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", in_fold("doc_id", 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
