"""Seeded shuffles and splits: exact sizes, permutations, partitioning independence."""

from __future__ import annotations

import math

from mailsift.operators import splits


def _rows(spark, n):
    return spark.createDataFrame([(f"m{i:04d}", i % 3, i % 2) for i in range(n)], "msg_id string, line_no int, label int")


def test_shuffle_is_a_permutation_independent_of_partitioning(spark):
    df = _rows(spark, 500)
    a = {(r.msg_id, r.line_no): r.rank for r in splits.shuffle_rows(df, ["msg_id", "line_no"], 7).collect()}
    b = {(r.msg_id, r.line_no): r.rank for r in splits.shuffle_rows(df.repartition(13), ["msg_id", "line_no"], 7).collect()}
    assert sorted(a.values()) == list(range(1, 501))
    assert a == b
    c = {(r.msg_id, r.line_no): r.rank for r in splits.shuffle_rows(df, ["msg_id", "line_no"], 8).collect()}
    assert c != a


def test_shuffle_mixes_the_classes(spark):
    ranked = splits.shuffle_rows(_rows(spark, 400), ["msg_id", "line_no"], 42).collect()
    first_half = [r.label for r in ranked if r.rank <= 200]
    assert 60 < sum(first_half) < 140


def test_split_by_percent_is_exact(spark):
    for n, pct, want in ((5, 70, 3), (493, 70, 345), (10, 100, 10), (7, 0, 0)):
        split = splits.split_by_percent(_rows(spark, n), ["msg_id", "line_no"], pct, 42).collect()
        assert len(split) == n and sum(r.in_train for r in split) == want


def test_split_by_weights_within_bounds(spark):
    n = 2000
    df = _rows(spark, n)
    got = splits.split_by_weights(df, ["msg_id"], (0.6, 0.4), 42)
    k = got.where("in_train").count()
    assert abs(k - 0.6 * n) <= 4 * math.sqrt(0.24 * n) + 1
    again = splits.split_by_weights(df.repartition(5), ["msg_id"], (0.6, 0.4), 42).where("in_train").count()
    assert again == k


def test_folds_differ_by_at_most_one(spark):
    folds = splits.assign_folds(_rows(spark, 103), ["msg_id", "line_no"], 5, 42).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1 and sum(sizes) == 103
