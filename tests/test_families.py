"""Families of alike subjects against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from mailsift.operators.families import linked_groups, subject_families
from mailsift.plans import adaptation, count_jobs


def plain_families(counts: dict[str, int], percent: int = 70) -> set[tuple[str, str, int]]:
    words = {s: {w.strip() for w in s.split(" ")} - {""} for s in counts}
    family = {s: s for s in counts if words[s]}

    def top(s: str) -> str:
        while family[s] != s:
            s = family[s]
        return s

    for a, b in itertools.combinations(family, 2):
        if len(words[a] & words[b]) * 100 >= len(words[a] | words[b]) * percent:
            low, high = sorted((top(a), top(b)))
            family[high] = low
    sizes = Counter(map(top, family))
    return {(s, top(s), counts[s]) for s in family if sizes[top(s)] > 1}


@pytest.mark.parametrize("seed, n_words, longest", [(1, 9, 6), (2, 14, 12), (3, 40, 25)])
def test_families_match_comparing_all_pairs(spark, seed, n_words, longest):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(n_words)]
    counts = {"": 1, "  ": 2, "a a b": 3, "b a": 1}
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.randint(1, longest))
        counts[" ".join(base)] = rng.randint(1, 3)
        for _ in range(rng.randint(0, 2)):  # a variant with some words left out, changed or added
            variant = [w if rng.random() < 0.85 else rng.choice(vocabulary) for w in base if rng.random() < 0.95] + rng.choices(vocabulary, k=rng.randint(0, 1))
            counts[" ".join(variant)] = 1
    for i in range(40):  # a template with one word of its own in each subject, and one that is too short to be alike
        counts[f"your order n{i} has been shipped"] = 1
        counts[f"order n{i} shipped"] = 1
    got = subject_families(spark.createDataFrame(list(counts.items()), "subject string, n_messages bigint")).collect()
    assert {tuple(r) for r in got} == plain_families(counts) and len(got) == len({r.subject for r in got})


def test_long_chains_end_in_one_group(spark):
    nodes = [f"{i:03}" for i in range(60)]
    random.Random(5).shuffle(nodes)
    links = list(zip(nodes, nodes[1:])) + [("x", "y"), ("y", "x"), ("z", "z")]
    got = {tuple(r) for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {(n, "000") for n in nodes if n != "000"} | {("y", "x")}


@pytest.mark.parametrize("table_set", ("sf0.001", "sf0.01", "odd"))
def test_incoming_families(spark, data_dir, table_set):
    tables_dir = f"{data_dir}/{table_set}"
    mail = spark.read.parquet(f"{tables_dir}/incoming_mail.parquet")
    subjects = Counter(r.subject for r in count_jobs.incoming_subjects(mail).collect() if r.subject is not None)
    assert {tuple(r) for r in adaptation.incoming_subject_families(spark, tables_dir).collect()} == plain_families(subjects)
