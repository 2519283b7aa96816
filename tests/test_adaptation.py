"""Drift, tuning, adaptation, release, calibration and word rules against plain versions on made-up mail."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from helpers import java_string_hash, messages, subject_messages
from oracle import compare, duckdb_rows

from mailsift.operators import calibration
from mailsift.operators import count_model as cm
from mailsift.operators.subjects import training_subjects
from mailsift.operators.word_rules import spam_word_rules
from mailsift.plans import adaptation, adaptation_sql, count_jobs
from mailsift.sources.hashed_store import load_hashed_model_dir

WORDS = ["win", "money", "free", "claim", "lunch", "notes", "today", "meeting"]


def made_up_subjects(rng: random.Random, n: int) -> dict[str, int]:
    """Subjects of a few words each; spam leans to the first words, ham to the last."""
    rows = {}
    for _ in range(n):
        label = rng.randint(0, 1)
        rows[" ".join(rng.choices(WORDS[:6] if label else WORDS[2:], k=rng.randint(1, 5)))] = label
    return rows


@pytest.mark.parametrize("table_set", ("sf0.001", "sf0.01", "odd"))
@pytest.mark.parametrize("name", ("incoming_drift_by_day", "mine_spam_word_rules"))
def test_query_matches_reference_sql(spark, data_dir, table_set, name):
    tables_dir = f"{data_dir}/{table_set}"
    df = getattr(adaptation, name)(spark, tables_dir)
    problem = compare(df.columns, [tuple(r) for r in df.collect()], *duckdb_rows(tables_dir, getattr(adaptation_sql, f"{name.upper()}_SQL")))
    assert problem is None, problem


def test_equal_shares_do_not_drift(spark):
    known = spark.createDataFrame([("win money", 1)], "subject string, label int")
    days = spark.createDataFrame([(1, "money win"), (2, "other  words"), (3, None), (3, "  ")], "day int, subject string")
    got = {r.day: tuple(r)[1:] for r in adaptation.subject_drift(known, days).collect()}
    assert got[1] == (1, 2, 0, 0.0) and got[3] == (2, 0, 0, None)
    assert got[2][:3] == (1, 3, 3) and got[2][3] > 0


def fit_plainly(rows: list[tuple[list[int], float]], size: int, a: float):
    """Gap of log_spam and log_ham as a function of a word's buckets; rows are (buckets, weight of spam)."""
    n = [sum(w for _, w in rows), sum(1 - w for _, w in rows)]
    f = [Counter(), Counter()]
    for buckets, w in rows:
        for b in buckets:
            f[0][b] += w
            f[1][b] += 1 - w
    theta = lambda c, b: math.log((f[c][b] + a) / (sum(f[c].values()) + size * a))
    return lambda buckets: math.log((n[0] + a) / (n[1] + a)) + sum(theta(0, b) - theta(1, b) for b in buckets)


def test_settings_are_compared_as_plain_models_do(spark):
    rng = random.Random(3)
    rows = [(s, label, rng.random() < 0.6) for s, label in made_up_subjects(rng, 90).items()]
    sizes, smoothings = (5, 1000), (0.1, 10.0)
    table = spark.createDataFrame(rows, "subject string, label int, in_train boolean")
    got = adaptation.compare_settings(table, sizes, smoothings)
    want = []
    for size, a in itertools.product(sizes, smoothings):
        buckets = lambda s: [java_string_hash(w) % size for w in s.split(" ")]
        gap = fit_plainly([(buckets(s), label) for s, label, train in rows if train], size, a)
        seen = Counter((label, gap(buckets(s)) >= 1e-9) for s, label, train in rows if not train)
        counts = (seen[1, True], seen[1, False], seen[0, True], seen[0, False])
        want.append((size, a, *counts, (counts[0] + counts[3]) / sum(counts)))
    want.sort(key=lambda r: (-r[-1], r[0], r[1]))
    assert got == [(*r, i) for i, r in enumerate(want, 1)]


def test_settings_without_training_or_test_subjects(spark):
    schema = "subject string, label int, in_train boolean"
    untrained = adaptation.compare_settings(spark.createDataFrame([("win", 1, False)], schema), (5,), (1.0,))
    assert untrained == [(5, 1.0, None, None, None, None, None, 1)]
    untested = adaptation.compare_settings(spark.createDataFrame([("win", 1, True)], schema), (5,), (1.0,))
    assert untested == [(5, 1.0, 0, 0, 0, 0, None, 1)]
    one_class = adaptation.compare_settings(spark.createDataFrame([("win", 1, True), ("lunch", 0, False), ("  ", 1, False)], schema), (5,), (1.0,))
    assert one_class == [(5, 1.0, 1, 0, 1, 0, 0.5, 1)]


def test_adapted_model_matches_a_plain_loop(spark):
    rng = random.Random(8)
    known = made_up_subjects(rng, 20)
    new = [s for s in made_up_subjects(rng, 60) if s not in known]
    model = adaptation.adapt_word_model(
        spark.createDataFrame(list(known.items()), "subject string, label int"), spark.createDataFrame([(s,) for s in new], "subject string")
    )
    buckets = lambda s: [java_string_hash(w) % 100 for w in s.split(" ")]
    labelled = [(buckets(s), float(label)) for s, label in known.items()]
    gap = fit_plainly(labelled, 100, 1.0)
    for _ in range(10):
        gap = fit_plainly(labelled + [(buckets(s), 1 / (1 + math.exp(-gap(buckets(s))))) for s in new], 100, 1.0)
    priors, theta = model.arrays()
    for s in new:
        found = priors[1] - priors[0] + sum(theta[1][b] - theta[0][b] for b in buckets(s))
        assert found == pytest.approx(gap(buckets(s)), abs=1e-9)


def test_adapted_model_is_stored_and_classifies_each_delivery_once(spark, data_dir, monkeypatch):
    folders = []
    monkeypatch.setattr(adaptation, "new_run_folder", lambda spark, job, make=adaptation.new_run_folder: folders.append(make(spark, job)) or folders[-1])
    rows = adaptation.adapt_and_predict_hashed_words(spark, f"{data_dir}/odd").collect()
    deliveries = spark.read.parquet(f"{data_dir}/odd/incoming_mail.parquet").select("delivery_id").distinct().count()
    assert len(rows) == len({r.delivery_id for r in rows}) == deliveries
    assert all((r.subject is None) == (r.prediction is None) for r in rows)
    assert load_hashed_model_dir(spark, folders[0]).table.count() == 200


def test_the_latest_complete_model_is_in_service(spark, scratch):
    old, new = (cm.train_count_model(training_subjects(subject_messages(spark, rows))) for rows in ([(1, "win"), (0, "lunch")], [(1, "claim money"), (0, "notes")]))
    adaptation.put_in_service(old, scratch)
    broken = cm.CountModel(new.terms, new.header.selectExpr("*", "raise_error('cut off') AS x").drop("p_ham").withColumnRenamed("x", "p_ham"))
    with pytest.raises(Exception):
        adaptation.put_in_service(broken, scratch)
    assert {r.token for r in adaptation.model_in_service(spark, scratch).terms.collect()} == {"win", "lunch"}
    adaptation.put_in_service(new, scratch)
    current = adaptation.model_in_service(spark, scratch)
    assert {r.token for r in current.terms.collect()} == {"claim", "money", "notes"}
    assert current.header_values() == new.header_values()


def test_count_models_are_compared_on_the_same_messages(spark):
    train = subject_messages(spark, [(1, "win money"), (1, "claim money"), (0, "lunch notes"), (0, "lunch today")])
    good = cm.train_count_model(training_subjects(train))
    empty = cm.train_count_model(training_subjects(train.limit(0)))
    later = messages(spark, [("a", "Subject: money", 1), ("b", "Subject: lunch", 0), ("c", "Subject: lunch", 1), ("d", "no subject", 0), ("e", "Subject: money", 1)])
    got = {r.model: tuple(r)[1:] for r in adaptation.compare_count_models(later, {"built": good, "empty": empty}).collect()}
    assert got == {"built": (2, 1, 0, 1, 1, 0.75), "empty": (None, None, None, None, 5, None)}


@pytest.mark.parametrize("table_set", ("sf0.001", "odd"))
def test_the_more_accurate_model_is_published(spark, data_dir, table_set):
    tables_dir = f"{data_dir}/{table_set}"
    rows = {r.model: r for r in adaptation.publish_better_count_model(spark, tables_dir).collect()}
    later = adaptation.dated_messages(spark, tables_dir).where(f"modified_at >= '{adaptation.TEST_START:%Y-%m-%d}'").count()
    for r in rows.values():
        assert r.tp + r.fn + r.fp + r.tn + r.n_unscored == later
    assert rows["built"].in_service == (rows["built"].accuracy > rows["legacy"].accuracy) != rows["legacy"].in_service


def plain_curve(rows: list[tuple[float, int]]) -> dict[float, float]:
    """The closest rising step function: each value is the highest, over starts, of the lowest mean, over ends."""
    margins = sorted({m for m, _ in rows})
    mean = lambda i, j: (lambda own: sum(own) / len(own))([label for m, label in rows if margins[i] <= m <= margins[j]])
    return {m: max(min(mean(i, j) for j in range(k, len(margins))) for i in range(k + 1)) for k, m in enumerate(margins)}


@pytest.mark.parametrize("parts", (1, 7))
def test_calibration_is_the_closest_rising_curve(spark, parts):
    rng = random.Random(parts)
    rows = [(m, int(rng.random() < 1 / (1 + math.exp(-m / 3)))) for m in (round(rng.uniform(-6, 6), rng.choice([0, 1])) for _ in range(150))]
    want = plain_curve(rows)
    table = spark.createDataFrame([(label, m, 0.0) for m, label in rows] + [(1, None, None), (1, math.inf, 0.0)], "label int, log_spam double, log_ham double")
    curve = calibration.fit_curve(table.repartition(parts))
    asked = [-99.0, 99.0, *want, *(m + 0.05 for m in want)]
    scores = spark.createDataFrame([(m, 0.0) for m in asked] + [(None, None), (-math.inf, 0.0)], "log_spam double, log_ham double")
    got = calibration.read_off(scores, curve).collect()
    assert len(got) == len(asked) + 2
    for r in got:
        below = [m for m in want if r.margin is not None and m <= r.margin]
        assert r.p_spam == (None if r.margin is None else pytest.approx(want[max(below, default=min(want))], abs=1e-12))
    assert sum(want[m] for m, _ in rows) == pytest.approx(sum(label for _, label in rows))


def test_scores_stay_uncalibrated_without_labelled_margins(spark):
    curve = calibration.fit_curve(spark.createDataFrame([(1, None, None)], "label int, log_spam double, log_ham double"))
    got = calibration.read_off(spark.createDataFrame([(2.0, 1.0)], "log_spam double, log_ham double"), curve).collect()
    assert [(r.margin, r.p_spam) for r in got] == [(1.0, None)]


def test_calibrated_scores_keep_the_corpus_share_of_spam(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    rows = [r for r in adaptation.calibrate_incoming_scores(spark, tables_dir).collect() if r.margin is not None]
    rows.sort(key=lambda r: r.margin)
    assert all(0 <= a.p_spam <= b.p_spam <= 1 for a, b in zip(rows, rows[1:]))
    scored = count_jobs.classify_messages_with_counts(adaptation.dated_messages(spark, tables_dir), adaptation.catalog.legacy_count_model(spark, tables_dir)).persist()
    back = calibration.read_off(scored, calibration.fit_curve(scored)).where("margin is not null").selectExpr("avg(p_spam)", "avg(label)").first()
    assert back[0] == pytest.approx(back[1], abs=1e-9)


def test_word_rules_match_counting_every_set(spark):
    rng = random.Random(4)
    rows = [(s, label) for s, label in made_up_subjects(rng, 150).items()]
    rows += rows[:20] + [(rows[0][0], 1 - rows[0][1]), ("", 1), ("  ", 1), ("win\t money", 1)]
    held = [Counter(), Counter()]
    for s, label in set(rows):
        own = sorted({w.strip() for w in s.split(" ")} - {""})
        held[label].update(c for k in (1, 2, 3) for c in itertools.combinations(own, k))
    want = {(" ".join(c), len(c), n, held[0][c]) for c, n in held[1].items() if n >= 4 and n * 100 >= 70 * (n + held[0][c])}
    got = spam_word_rules(spark.createDataFrame(rows, "subject string, label int"), min_texts=4, min_percent=70).collect()
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(want) > 10
    assert {r.n_words for r in got} == {1, 2, 3}
