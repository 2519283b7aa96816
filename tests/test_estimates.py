"""Approximate sizes and frequent words stay within their stated error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailsift.operators.approx import frequent_terms
from mailsift.plans import catalog


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_vocabulary_size_estimates_within_five_percent(spark, data_dir, table_set):
    tables_dir = f"{data_dir}/{table_set}"
    approx = catalog.approx_vocabulary_sizes(spark, tables_dir).first()
    exact = catalog.vocabulary_sizes(spark, tables_dir).first()
    for name in ("spam_types", "ham_types", "vocab_size"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name], name


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_subject_estimates_within_five_percent(spark, data_dir, table_set):
    tables_dir = f"{data_dir}/{table_set}"
    approx = {r.label: r.approx_subjects for r in catalog.approx_distinct_subjects(spark, tables_dir).collect()}
    rows = catalog.keep_alphanumeric(spark, tables_dir).select("label", "subject").distinct().groupBy("label").count().collect()
    exact = {r.label: r["count"] for r in rows}
    assert set(approx) == set(exact)
    for label, n in exact.items():
        assert abs(approx[label] - n) <= 0.05 * n


def test_frequent_words_meet_the_bounds(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    tokens = catalog.tokenize_subjects(spark, tables_dir)
    m = tokens.count()
    exact = {r.token: r.n for r in catalog.count_terms(spark, tables_dir).selectExpr("token", "spam_count + ham_count AS n").collect()}
    reported = {r.token: r.approx_count for r in catalog.approx_top_terms(spark, tables_dir).collect()}
    assert all(t in reported for t, n in exact.items() if n >= 0.01 * m)
    assert all(exact[t] >= 0.005 * m for t in reported)
    assert all(abs(reported[t] - exact[t]) <= 0.005 * m for t in reported)


def test_frequent_words_among_very_many_rare_ones(spark):
    # 60,000 distinct words, far more than a sketch tracks, and a few frequent ones around the limits.
    shares = {"a": 0.3, "b": 0.05, "c": 0.0101, "d": 0.0049, " e\t": 0.02}
    m = 100_000
    words = spark.range(60_000).select(F.concat(F.lit("rare"), F.col("id")).alias("token"))
    for word, share in shares.items():
        words = words.union(spark.range(int(share * m)).select(F.lit(word)))
    m = words.count()
    exact = {word.strip(): int(share * 100_000) for word, share in shares.items()}
    found = {r.token: r.approx_count for r in frequent_terms(words.repartition(7)).collect()}
    assert {w for w, n in exact.items() if n >= 0.01 * m} <= set(found) <= {w for w, n in exact.items() if n >= 0.005 * m}
    assert all(abs(n - exact[w]) <= 0.005 * m for w, n in found.items())
    assert frequent_terms(words.limit(0)).count() == 0


def test_frequent_words_shuffle_a_sketch_not_the_words(spark, data_dir):
    plan = catalog.approx_top_terms(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange SinglePartition" in plan and "Exchange hashpartitioning" not in plan
