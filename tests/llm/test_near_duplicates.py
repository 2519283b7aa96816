"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from mailsift.llm import components, near_duplicates

SCHEMA = "doc_id bigint, text string, component_id string"


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(bits: list[int], ids: list[int | None], distance: int) -> list[int | None]:
    group = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= distance:
                group = [group[j] if g == group[i] else g for g in group]
    named = {g: min((x for x, h in zip(ids, group) if h == g and x is not None), default=None) for g in set(group)}
    return [named[g] for g in group]


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One two", "one TWO", "word " * 3000]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(3, 400))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):  # near copies: one word changed in a long text
            words = [*words]
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("  ".join(words))
    ids = [*range(100, 100 + len(texts) - 1), None]
    rows = [(i, t, "clashes") for i, t in zip(ids, texts)]
    got = near_duplicates.near_duplicates(spark.createDataFrame([*rows, rows[5]], SCHEMA)).collect()
    bits = [slow_fingerprint(t) for t in texts]
    want = [(i, f"{b:016x}", g) for i, b, g in zip(ids, bits, slow_groups(bits, ids, 2))]
    assert sorted(map(tuple, got), key=str) == sorted([*want, want[5]], key=str)


def test_links_of_random_fingerprints_match_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    bits = {rng.getrandbits(64) for _ in range(40)}
    for b in list(bits):
        for _ in range(rng.randint(0, 8)):
            b ^= 1 << rng.randrange(64)
            b ^= 1 << rng.randrange(64) if rng.random() < 0.5 else 0
            bits.add(b)
    bits = sorted(bits)
    signed = [int(x) for x in np.array(bits, np.uint64).view(np.int64)]
    distinct = spark.createDataFrame([(b, i) for i, b in enumerate(signed)], "bits bigint, node bigint")
    for crowd in (near_duplicates.CROWD, 3):  # 3: most keys are crowded and searched by common neighbours
        monkeypatch.setattr(near_duplicates, "CROWD", crowd)
        for distance in (1, 2):
            links = near_duplicates.fingerprint_links(distinct, distance)
            found = {r.node: r.component for r in components.connected_components(links).collect()}
            assert [found.get(i, i) for i in range(len(bits))] == slow_groups(bits, list(range(len(bits))), distance)


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(3, long, "x"), (1, long, "y"), (1, long, "y"), (7, "other text of its own", "z"), (1, "second text of this id", "q"), (None, None, None)]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[1], *rows[3:]}, key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.one_of_each_group(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 300)]
    links = spark.createDataFrame([*chain, *star, (9, 9), (201, 5), (None, 1)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(200, 300)}
