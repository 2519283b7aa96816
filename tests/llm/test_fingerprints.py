"""Document fingerprints: edited copies, neighbours across ranges, and the search against all pairs."""

import hashlib
import random

from mailsift.llm import fingerprints


def test_neighbours_copies_and_search(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_DOCUMENTS", 7)
    rng = random.Random(8)
    texts = [" ".join(f"é{rng.randint(0, 5000)}" for _ in range(rng.randint(50, 300))) for _ in range(40)]
    texts += [None, "", "one", texts[3], texts[3] + " x"]
    ids = rng.sample(range(-50, 10**12), len(texts) - 6) + [50, 100, 150, 200, 250, None]
    table = spark.createDataFrame([(i, t, 1.0) for i, t in zip(ids, texts)], "doc_id bigint, text string, near_next double")
    got = {r.doc_id: r for r in fingerprints.similar_documents(table).collect()}
    assert got.keys() == set(ids)
    order = sorted(zip(ids, texts), key=lambda x: (x[0] is not None, x[0] or 0), reverse=True)
    for (doc, text), (after, following) in zip(order, order[1:] + order[:1]):
        text, following, row = text or "", following or "", got[doc]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == fingerprints.fingerprint(text.encode()).hex()
        assert row.edited_fingerprint == fingerprints.fingerprint(edited.encode()).hex()
        assert row.near_next == fingerprints.likeness(bytes.fromhex(row.fingerprint), bytes.fromhex(got[after].fingerprint))
        if len(text) > 300 and text != following:
            assert row.near_edited > row.near_next
        near = sum((int(row.fingerprint, 16) ^ int(r.fingerprint, 16)).bit_count() <= fingerprints.RADIUS for r in got.values()) - 1
        assert row.n_similar == (near if doc is not None and doc % 50 == 0 else None)


def test_near_copies_with_changed_words_are_found(spark):
    rng = random.Random(4)
    rows = []
    for group in range(1, 21):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(300)]
        rows.append((50 * group, " ".join(words)))
        for copy in (1, 2):
            changed = list(words)
            for at in rng.sample(range(300), 5):
                changed[at] = "changed"
            rows.append((50 * group + copy, " ".join(changed)))
    found = fingerprints.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.n_similar for r in found if r.doc_id % 50 == 0} == {50 * group: 2 for group in range(1, 21)}


def test_search_finds_all_in_the_radius(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(128) for _ in range(20)}
    for v in list(values):
        for n in range(1, 9):
            values.add(v ^ sum(1 << b for b in rng.sample(range(128), n)))
    table = spark.createDataFrame([(f"{v:032x}",) for v in values] + [(None,)], "fingerprint string")
    for radius in (0, 3, 6):
        found = fingerprints.search(table, table, radius).collect()
        want = {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= radius}
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_small_tables(spark):
    schema = "doc_id bigint, text string"
    assert fingerprints.similar_documents(spark.createDataFrame([], schema)).count() == 0
    (alone,) = fingerprints.similar_documents(spark.createDataFrame([(5, "abcdef")], schema)).collect()
    assert alone.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and alone.near_next == 1
    twice = fingerprints.similar_documents(spark.createDataFrame([(5, "a b c"), (5, "d e f"), (5, "a b c")], schema)).collect()
    assert len(twice) == 3
