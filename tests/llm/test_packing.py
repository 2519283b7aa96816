"""Packing: every token in exactly one place, checked against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from mailsift.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_has_one_place(spark):
    rng = random.Random(1)
    odd = ["Don't stop", "we'LL've 'sss ..'s x'dx a1b22c '' \x1f\x7f", "(it's)", "l'été's", "ΑΣ ΣΑΣ.", "é ́e", "a\x00b \x00", "x <|endoftext|> y<|", "12 345", "a b c", "İ", "\U0001f600!"]
    texts = [None, "", "  ", *odd, "word, " * 5000, *(" ".join(rng.choices(odd, k=rng.randint(1, 300))) for _ in range(60))]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id bigint, text string, length int"), PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for doc, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == len(ids) and {p.doc_tokens for p in own} == {len(ids)}
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2048


def test_null_ids_and_repeated_rows_are_packed(spark):
    rows = [(None, "a b"), (None, None), (1, "a b"), (1, "a b")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert len(packing.pack(df, PATH).collect()) == 4
    assert packing.pack(df.limit(0), PATH).count() == 0


def test_first_fit_decreasing_matches_a_plain_search():
    rng = random.Random(7)
    for n in (0, 1, 2, 3, 50, 257):
        lengths = [rng.randint(1, 100) for _ in range(n)]
        room: list[int] = []
        want = {}
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            at = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
            if at == len(room):
                room.append(100)
            want[i] = (at, 100 - room[at])
            room[at] -= lengths[i]
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        assert [*zip(bins.tolist(), offsets.tolist())] == [want[i] for i in range(n)]
