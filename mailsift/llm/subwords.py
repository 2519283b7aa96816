"""Subword vocabularies with unigram scores."""

from __future__ import annotations

import math

import sentencepiece

# Marks the start of a word in pieces.
WORD_START = "▁"


def load_subwords(path: str) -> tuple[dict[str, float], float]:
    """Natural-log probability of each piece of a SentencePiece vocabulary file, and of each byte.

    The file's scores give the order of the pieces; probabilities follow Zipf's law over
    it, so they suit files whose scores are merge ranks. Characters that no piece has are
    spelled in bytes. All 256 bytes share the rank after the last piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    ids = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    weights = [1 / (rank + 10) for rank in range(len(ids) + 1)]
    total = math.log(sum(weights) + 255 * weights[-1])
    return {model.id_to_piece(i): math.log(weight) - total for i, weight in zip(ids, weights)}, math.log(weights[-1]) - total
