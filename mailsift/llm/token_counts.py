"""Token counts under a unigram subword vocabulary, without tokenizing each text.

A word's best segmentation is the one of the highest total score. The distinct words of
a block of texts form a trie. A depth-first walk extends the best score and its number
of tokens by one character at a time, so words share the work on a common beginning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.subwords import WORD_START, load_subwords

# Distinct words whose counts a task remembers.
CACHED_WORDS = 1_000_000


class TokenCounter:
    """Number of tokens in a word's best segmentation; of equals, the one with the longest last pieces."""

    def __init__(self, scores: dict[str, float], byte_score: float):
        # Every ending of a piece is a key, so that a search for pieces that end at a
        # character stops as soon as no longer one can follow. None: no piece itself.
        self.endings: dict[str, float | None] = {piece[i:]: None for piece in scores for i in range(1, len(piece))} | scores
        self.byte_score = byte_score

    def count(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens of each distinct word, each with its leading word mark."""
        endings, counts = self.endings, {}
        path, best, tokens = "", [0.0], [0]  # of the trie node in hand: its text, and results for each beginning
        for word in sorted(words):
            text = WORD_START + word
            shared = 0
            for a, b in zip(path, text):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                top, n = -1e300, 0
                start = end - 1
                while start >= 0 and (score := endings.get(text[start:end], False)) is not False:
                    if score is not None and best[start] + score >= top:
                        top, n = best[start] + score, tokens[start] + 1
                    start -= 1
                if not n:  # a character that no piece has is spelled in bytes
                    size = len(text[end - 1].encode("utf-8", "replace"))
                    top, n = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                best.append(top)
                tokens.append(n)
            path = text
            counts[word] = tokens[-1]
        return counts


def token_counts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text.

    Words are separated by white space. A null, empty or blank text has no words and no
    tokens. Null ids and repeated rows are kept; an empty table gives no rows; other columns
    are ignored. ``vocabulary_path`` is read here; executors don't open it.
    """
    vocabulary = load_subwords(vocabulary_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = TokenCounter(*vocabulary), {}
        for batch in batches:
            n_words, n_tokens = [], []
            for at in range(0, batch.num_rows, 1024):
                split = [(text or "").split() for text in batch.column(1).slice(at, 1024).to_pylist()]
                if len(known) > CACHED_WORDS:
                    known.clear()
                known |= counter.count(set().union(*split).difference(known))
                n_words += map(len, split)
                n_tokens += (sum(map(known.__getitem__, words)) for words in split)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint")
