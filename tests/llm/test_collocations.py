"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np

from mailsift.config import storage_root
from mailsift.llm import collocations, key_filters


def slow(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *p), a in counts.items():
        if len(p) > 1 and a >= least:
            cuts = [(1000 * a * totals[lang] // (counts[lang, *p[:k]] * counts[lang, *p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found[lang, *p] = (a, counts[lang, *p[:k]], counts[lang, *p[k:]], totals[lang], score)
    inside = lambda p, q: p[0] == q[0] and any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q) - len(p) + 2))
    kept = {p: x for p, x in found.items() if not any(len(q) > len(p) and y[0] >= x[0] and inside(p, q) for q, y in found.items())}
    result = []
    for lang in sorted(totals):
        own = sorted(((p, x) for p, x in kept.items() if p[0] == lang), key=lambda e: (-e[1][4], -e[1][0], " ".join(e[0][1:]).encode()))
        result += [(lang, i + 1, " ".join(p[1:]), *x) for i, (p, x) in enumerate(own[:top])]
    return result


def corpus():
    rng = random.Random(5)
    words = ["new", "York", "of", "the", "Éire", "a", "\xa0", "x-ray", "der"]
    text = lambda n: "".join(w + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\r\n"]) for w in rng.choices(words, k=n))
    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.randint(0, 80))) for _ in range(60)]
    return rows + [("en", None), ("fr", ""), ("fr", " ,. "), ("en", "the the the the the the the"), ("de", text(5000)), rows[0], rows[0]]


def test_equals_a_plain_count(spark, monkeypatch):
    rows = corpus()
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    for _ in range(2):
        assert list(map(tuple, collocations.collocations(table, least=8, top=40).orderBy("lang", "rank").collect())) == slow(rows, 8, 40)
        monkeypatch.setattr(collocations, "ROW_WORDS", 30)
        monkeypatch.setattr(collocations, "HELD_WORDS", 200)
        monkeypatch.setattr(key_filters, "FILTER_BITS", 128)  # lets most rare phrases pass


def test_large_counts_stay_exact(spark):
    # The product of an occurrence count and a word total passes 64 bits in large corpora.
    exact = spark.sql("select (1000bd * cast(90000000000 as decimal(17, 0)) * cast(9000000000000 as decimal(17, 0))) div (cast(91000000007 as decimal(19, 0)) * cast(1000003 as decimal(19, 0))) as score")
    assert exact.first().score == 1000 * 90000000000 * 9000000000000 // (91000000007 * 1000003)


def test_no_frequent_phrases(spark):
    table = spark.createDataFrame([("en", "just a few words")], "lang string, text string")
    assert collocations.collocations(table).count() == 0
    assert collocations.collocations(table.limit(0), least=1).count() == 0


def test_stored_occurrences_are_smaller_than_the_text(spark):
    rng = random.Random(6)
    text = " ".join(f"{rng.getrandbits(40):010x}" for _ in range(30000))
    folder = Path(storage_root(spark).removeprefix("file:")) / "mailsift/phrase-occurrences"
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = size()
    collocations.mine_phrases(spark.createDataFrame([("en", text)], "lang string, text string"))
    assert 0 < size() - before < len(text)


def test_tasks_hold_less_of_occurrences_than_the_text(spark):
    # Tasks get many rows at once, as they lie here.
    rng = random.Random(7)
    text = " ".join(rng.choices(["rain", "wind", "snow", "hail"], k=50000))
    assert collocations.word_relation(spark.createDataFrame([("en", text)], "lang string, text string")).toArrow().nbytes < len(text)


def test_frequent_keys_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(key_filters, "HELD_KEYS", 500)
    keys = np.random.default_rng(3).integers(0, 1 << 64, 900, np.uint64)
    chunks = [(keys[i % 3 :: i % 4 + 1], np.full(len(keys[i % 3 :: i % 4 + 1]), i + 1)) for i in range(8)]
    n = Counter()
    for chunk, counts in chunks:
        n.update(dict(zip(chunk.tolist(), counts.tolist())))
    rows = [r for batch in key_filters.key_counts(chunks, 20) for r in batch.to_pylist()]
    found = key_filters.frequent_keys(spark.createDataFrame([(r["part"], r["steps"], r["counts"]) for r in rows], key_filters.COUNTS_DDL), 20)
    counted = lambda key: key >> 36 << 36 | key & 63
    assert sorted(r.key % (1 << 64) for r in found.collect()) == sorted(counted(k) for k, total in n.items() if total >= 20)
