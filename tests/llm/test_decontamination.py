"""Benchmark passages against a search for every window in every text."""

import hashlib
import random
import re

from mailsift.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= {*range(at, at + len(window))}
                    found |= {item} - {None}
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def tables(spark):
    rng = random.Random(4)
    vocabulary = ["a", "b", "c", "Élan", "9", "the", "of"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [("q1", text(12)), ("q2", text(40)), ("q10", "the, of!"), ("q3", None), ("q4", "--"), (None, text(11)), ("q1", text(15))]
    docs = [(i, text(rng.randint(0, 60))) for i in range(30)]
    docs += [(50 + i, f"{text(5)} -- {t.upper() if t.isascii() else t}... {text(3)}") for i, (_, t) in enumerate(items) if t]
    docs += [(70, None), (71, ""), (None, items[1][1]), (0, docs[0][1]), (72, "the"), (73, "of " + text(2000))]
    return docs, items, spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, item_id int"), spark.createDataFrame(items, "item_id string, text string")


def test_matches_a_search_for_every_window(spark, monkeypatch):
    docs, items, doc_table, item_table = tables(spark)
    want = sorted([(d, *slow(t, items)) for d, t in docs], key=str)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, decontamination.contamination(doc_table, item_table).select(columns).collect()), key=str) == want
    monkeypatch.setattr(decontamination, "SEARCHED_WORDS", 20)  # the benchmark in parts
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 100)
    assert sorted(map(tuple, decontamination.contamination(doc_table, item_table).select(columns).collect()), key=str) == want


def test_proximity_matches(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = [(1, passage), (2, passage.replace("five six", "six five")), (3, passage.replace("five", "five extra")), (4, "ten one two")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = decontamination.contamination(table, spark.createDataFrame([("q", passage)], "item_id string, text string"))
    assert {r.doc_id: (r.n_items, r.n_near_items) for r in found.collect()} == {1: (1, 1), 2: (0, 1), 3: (0, 1), 4: (0, 0)}


def test_proximity_matches_equal_a_plain_search(spark):
    """Also at the start and end of documents, where a match must not reach into the neighbour."""
    rng = random.Random(6)
    passage = [f"w{i}" for i in range(10)]

    def near(own):
        # As the index does: from the rarest word's places, every other word within two of its own place.
        order = sorted(range(10), key=lambda i: (totals[passage[i]], i))
        return any(all(any(own[p : p + 1] == [passage[i]] for p in range(max(0, at - order[0] + i - 2), at - order[0] + i + 3)) for i in order) for at, w in enumerate(own) if w == passage[order[0]])

    docs = []
    for i in range(60):
        own = passage[:]
        for _ in range(rng.randint(0, 2)):
            a = rng.randrange(9)
            own[a], own[a + 1] = own[a + 1], own[a]
        if rng.random() < 0.3:
            own[rng.randrange(10)] = "other"
        docs.append((i, " ".join(["before"] * rng.choice([0, 0, 3]) + own + ["after"] * rng.choice([0, 0, 3]))))
    totals = {w: sum(t.split().count(w) for _, t in docs) for w in passage}
    table = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)
    found = decontamination.contamination(table, spark.createDataFrame([("q", " ".join(passage))], "item_id string, text string"))
    assert {r.doc_id: r.n_near_items for r in found.collect()} == {i: int(near(t.split())) for i, t in docs}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "some words")], "item_id string, text string")
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    assert [r.contaminated for r in decontamination.contamination(docs, items.limit(0)).collect()] == [False]
