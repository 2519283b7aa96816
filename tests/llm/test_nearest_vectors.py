"""Nearest neighbours against the inner products of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from mailsift.llm import nearest_vectors


def slow(rows, top):
    sound = [(i, v) for i, v in rows if i is not None and v and any(v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, q in sound:
        if query % 5 == 0:
            near = sorted((-math.fsum(a * b for a, b in zip(q, v)), i) for i, v in sound if i != query and len(v) == len(q))
            found += [(query, rank + 1, i, round(-score, 9)) for rank, (score, i) in enumerate(near[:top])]
    return sorted(found)


def vectors():
    rng = np.random.default_rng(7)
    rows = [(i, rng.integers(-64, 65, 12).astype(float).tolist()) for i in range(300)]  # whole numbers, so that ties are exact
    rows += [(300 + i, (rng.normal(size=12) * 10.0 ** rng.integers(-6, 3)).astype(np.float32).tolist()) for i in range(200)]
    rows += [(600 + i, rows[7][1]) for i in range(40)]  # copies
    odd = [None, [], [0.0] * 12, [1.0, None] + [1.0] * 10, [math.nan] * 12, [math.inf] + [1.0] * 11, [1.0, 2.0], [3.0, -2.0]]
    return rows + [(700 + 5 * i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]


def ranked(table, top):
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 5 == 0, top)
    return sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in found.collect())


def test_equals_all_pairs(spark, monkeypatch):
    rows = vectors()
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, query_id int")
    assert ranked(table, 6) == slow(rows, 6)
    monkeypatch.setattr(nearest_vectors, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 16)
    monkeypatch.setattr(nearest_vectors, "EXACT_PAIRS", 30)
    assert ranked(table.withColumn("embedding", F.col("embedding").cast("array<double>")), 6) == slow(rows, 6)


def test_bounds_hold_the_products():
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(30, 1500)), rng.normal(size=(40, 1500)) * 10.0 ** rng.integers(-9, 9, (40, 1))
    queries = nearest_vectors.Codes(a)
    least, greatest = nearest_vectors.product_bounds(queries, nearest_vectors.Codes(b))
    exact = (a @ b.T) / queries.peak[:, None]
    assert (least <= exact).all() and (exact <= greatest).all()


def test_few_rows(spark):
    table = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [1.0, 1.0])], "vec_id bigint, embedding array<double>")
    assert ranked(table, 3) == [(5, 1, 6, 3.0), (5, 1, 6, 3.0)]
    assert ranked(table.limit(1), 3) == ranked(table.limit(0), 3) == []


def test_blocks_are_not_copied_for_the_join(spark, capsys):
    # A block of queries meets every block of candidates; copies of it would fill the driver or the disks.
    rows = spark.createDataFrame([r for r in vectors() if r[1]], "vec_id bigint, embedding array<double>")
    nearest_vectors.nearest_vectors(rows, F.col("vec_id") % 5 == 0, 6).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and "Generate" not in plan and plan.count("Exchange") == 1


def test_the_best_are_kept_over_many_blocks(monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CANDIDATE_SPAN", 16)
    rng = np.random.default_rng(9)
    ids, data = np.arange(400), rng.integers(-9, 10, (400, 8)).astype(float)
    search = nearest_vectors.BlockSearch(0, ids[:30], data[:30], 7)
    for at in range(0, 400, 50):
        search.add(ids[at : at + 50], data[at : at + 50])
    expected = [(q, i) for q in range(30) for i in sorted(set(range(400)) - {q}, key=lambda i: (-(data[q] @ data[i]), i))[:7]]
    found = search.result()
    assert list(zip(found["query_id"].to_pylist(), found["vec_id"].to_pylist())) == expected
