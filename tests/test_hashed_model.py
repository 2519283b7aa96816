"""The hashed classifier: five-message values, library check, storage round trip."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import FIVE, incoming, subject_messages
from mailsift.operators import hashed_model as hm
from mailsift.plans import hashed_jobs
from mailsift.sources import hashed_store


@pytest.fixture(scope="module")
def five_dedup(spark):
    return hashed_jobs.deduplicated_subjects(subject_messages(spark, FIVE)).persist()


def test_priors(five_dedup):
    model = hashed_jobs.fit_word_model(five_dedup)
    priors, theta = model.arrays()
    assert priors[0] == pytest.approx(math.log(4 / 7)) and priors[1] == pytest.approx(math.log(3 / 7))
    for label in (0, 1):
        assert sum(math.exp(t) for t in theta[label]) == pytest.approx(1.0, abs=1e-9)


@pytest.mark.parametrize(
    "unit, subject, log_spam, log_ham, verdict",
    [
        ("subject", "free money", -10.097243, -9.829074, "ham"),
        ("subject", "meeting today", -10.097243, -9.829074, "ham"),
        ("word", "free money", -8.401196, -9.942312, "spam"),
        ("word", "meeting today", -10.192956, -8.150552, "ham"),
    ],
)
def test_five_message_scores(spark, five_dedup, unit, subject, log_spam, log_ham, verdict):
    model = hashed_jobs.fit_subject_model(five_dedup) if unit == "subject" else hashed_jobs.fit_word_model(five_dedup)
    row = hashed_jobs.predict_with_hashes(incoming(spark, [f"Subject: {subject}"]), model).first()
    assert row.log_spam == pytest.approx(log_spam, abs=1e-6)
    assert row.log_ham == pytest.approx(log_ham, abs=1e-6)
    assert row.verdict == verdict


def test_matches_library_naive_bayes(spark, data_dir):
    """Differential check against pyspark.ml's multinomial naive Bayes on the same vectors."""
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors

    from mailsift.plans import catalog

    dedup = catalog.dedup_subjects(spark, f"{data_dir}/sf0.001").persist()
    features = hm.hash_tokens(dedup).collect()
    per_subject = {}
    for r in features:
        per_subject.setdefault((r.subject, r.label), {})[r.bucket] = float(r.tf)
    rows = [(float(label), Vectors.sparse(100, per_subject.get((s, label), {}))) for s, label in map(tuple, dedup.collect())]
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(spark.createDataFrame(rows, ["label", "features"]))
    ours = hm.HashedModel(hm.fit_multinomial(hm.hash_tokens(dedup), dedup))
    priors, theta = ours.arrays()
    assert [priors[0], priors[1]] == pytest.approx(list(ml.pi), abs=1e-9)
    for label in (0, 1):
        assert theta[label] == pytest.approx(list(ml.theta.toArray()[label]), abs=1e-9)


def test_one_class_model_predicts_it(spark):
    dedup = hashed_jobs.deduplicated_subjects(subject_messages(spark, [(1, "cheap pills")]))
    model = hashed_jobs.fit_word_model(dedup)
    row = hashed_jobs.predict_with_hashes(incoming(spark, ["Subject: lunch"]), model).first()
    assert row.prediction == 1 and row.log_ham == float("-inf")


def test_save_refuses_existing_target_and_round_trips(spark, five_dedup, scratch):
    model = hashed_jobs.fit_word_model(five_dedup)
    target = f"{scratch}/model"
    hashed_store.save_hashed_model(model, target)
    with pytest.raises(FileExistsError):
        hashed_store.save_hashed_model(model, target)
    loaded = hashed_store.load_hashed_model_dir(spark, target)
    assert loaded.num_features == 100
    a = sorted(map(tuple, model.table.collect()))
    b = sorted(map(tuple, loaded.table.collect()))
    assert [x[:2] for x in a] == [x[:2] for x in b]
    assert all(x[2] == pytest.approx(y[2]) and x[3] == pytest.approx(y[3]) for x, y in zip(a, b))
    row = spark.read.parquet(f"{target}/data").first()
    assert row.labels == [0.0, 1.0] and row.modelType == "multinomial" and len(row.theta[0]) == 100


def test_census_has_every_bucket(spark, five_dedup):
    census = hm.bucket_collision_census(five_dedup)
    rows = census.collect()
    assert [r.bucket for r in sorted(rows)] == list(range(100))
    assert sum(r.spam_tf + r.ham_tf for r in rows) == 16
    assert tuple(census.where(F.col("bucket") == 52).first()) == (52, 1, 2, 0)
    assert tuple(census.where(F.col("bucket") == 80).first()) == (80, 2, 1, 1)
