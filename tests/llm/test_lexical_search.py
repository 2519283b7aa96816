"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from mailsift.llm import lexical_search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(docs, items, top):
    counted = [(d, Counter(terms(t))) for d, t in docs]
    counted = [(d, c) for d, c in counted if c]
    n_docs, total = len(counted), sum(c.total() for _, c in counted)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, own in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counted) + 1))) for t in own}
        scores = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * n_docs // total
            score = sum(w * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(found, key=str)


def tables():
    rng = random.Random(6)
    words = ["Apple", "pear", "Ünter", "9", "plum", "x_y", "fig", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(150)]
    docs += [(200, None), (201, ""), (None, text(9)), (3, docs[3][1]), (202, docs[3][1]), (203, text(20000)), (204, "pear"), (205, "PEAR!")]
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(2, text(4)), (1, "pear"), (None, "plum fig"), (20, None), (21, "..."), (22, "unheard"), (23, "pear pear")]
    return docs, items


def test_equals_scoring_every_document(spark, monkeypatch):
    docs, items = tables()
    doc_table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, item_id int").repartition(5)
    item_table = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, score int")
    ranked = lambda: sorted(map(tuple, lexical_search.ranked_documents(doc_table, item_table, top=4).collect()), key=str)
    assert ranked() == slow(docs, items, 4)
    monkeypatch.setattr(lexical_search, "INDEXED_TERMS", 25)  # the items in parts
    monkeypatch.setattr(lexical_search, "SCORED_CELLS", 50)
    assert ranked() == slow(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "some words")], "item_id string, text string")
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.ranked_documents(docs, items).collect()] == [("q", 1, 1)]
