"""The count classifier on the five-message corpus, and its edge cases."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from helpers import FIVE, incoming, subject_messages
from mailsift.operators import count_model as cm
from mailsift.operators import subjects as sj
from mailsift.plans import count_jobs
from mailsift.sources import model_text

EXPECTED_TEXT = [
    "0.5833333", "0.41666666", "5", "7", "11",
    "for;0;1", "free;2;0", "lunch;0;2", "meeting;0;2", "money;2;1", "notes;0;1",
    "now;1;0", "prize;1;0", "re;0;1", "today;0;1", "win;1;0",
]


@pytest.fixture(scope="module")
def five_model(spark):
    subjects = sj.training_subjects(subject_messages(spark, FIVE))
    return cm.persist_model(cm.train_count_model(subjects))


def test_header(five_model):
    h = five_model.header_values()
    assert (h.spam_types, h.ham_types, h.vocab_size) == (5, 7, 11)
    assert h.p_ham == pytest.approx(7 / 12) and h.p_spam == pytest.approx(5 / 12)


def test_training_accuracy(spark, five_model):
    subjects = sj.training_subjects(subject_messages(spark, FIVE))
    scores = cm.score_subjects(subjects, five_model)
    assert all(r.prediction == r.label for r in scores.collect())


@pytest.mark.parametrize(
    "subject, spam_score, ham_score, verdict",
    [
        ("free money", 15 / 1024, 7 / 1944, "spam"),
        ("meeting today", 5 / 3072, 7 / 648, "ham"),
        ("money", 5 / 64, 7 / 108, "spam"),
        ("free zebra", 5 / 1024, 7 / 3888, "spam"),
        ("", 5 / 12, 7 / 12, "ham"),
    ],
)
def test_classification_scores(spark, five_model, subject, spam_score, ham_score, verdict):
    mail = incoming(spark, [f"From: x@example.test\nSubject: {subject}\n\nbody"])
    row = count_jobs.predict_with_counts(mail, five_model).first()
    assert row.log_spam == pytest.approx(math.log(spam_score), abs=1e-9)
    assert row.log_ham == pytest.approx(math.log(ham_score), abs=1e-9)
    assert row.verdict == verdict


def test_long_subject_stays_finite(spark, five_model):
    mail = incoming(spark, ["Subject: " + " ".join(["free"] * 200)])
    row = count_jobs.predict_with_counts(mail, five_model).first()
    assert math.isfinite(row.log_spam) and math.isfinite(row.log_ham) and row.verdict == "spam"


def test_missing_subject_and_null_content_keep_rows(spark, five_model):
    mail = incoming(spark, ["no subject line at all", None])
    rows = count_jobs.predict_with_counts(mail, five_model).collect()
    assert len(rows) == 2
    assert all(r.subject is None and r.prediction is None and r.log_spam is None for r in rows)


def test_redeliveries_give_one_row(spark, five_model):
    mail = incoming(spark, ["Subject: money"]).unionByName(incoming(spark, ["Subject: money"]))
    assert count_jobs.predict_with_counts(mail, five_model).count() == 1


def test_text_layout_round_trip(spark, five_model, scratch):
    target = f"{scratch}/model"
    model_text.save_count_model_text(five_model, target)
    lines = model_text.read_numbered_lines(spark, target).orderBy("line_no").collect()
    assert [r.line for r in lines] == EXPECTED_TEXT
    assert [r.line_no for r in lines] == list(range(len(EXPECTED_TEXT)))
    loaded = model_text.load_count_model_text(spark, target)
    assert sorted(map(tuple, loaded.terms.collect())) == sorted(map(tuple, five_model.terms.where("token != ''").collect()))
    h = loaded.header_values()
    assert (h.spam_types, h.ham_types, h.vocab_size) == (5, 7, 11)
    model_text.save_count_model_text(five_model, target)
    assert model_text.read_numbered_lines(spark, target).count() == len(EXPECTED_TEXT)


def test_repeated_and_malformed_lines(spark):
    lines = spark.createDataFrame(
        list(enumerate(["0.5", "0.5", "2", "x", "3", "a;1;2", "b;0;1", "a;5;6", "broken", "c;1", "a;5;6"])),
        "line_no bigint, line string",
    )
    terms = {r.token: (r.spam_count, r.ham_count) for r in model_text.load_count_model_terms(lines).collect()}
    assert terms == {"a": (5, 6), "b": (0, 1)}
    stats = model_text.load_count_model_stats(lines).first()
    assert stats.ham_types is None and stats.spam_types == 2
    problems = {(r.line_no, r.reason) for r in model_text.validate_count_model_text(lines).collect()}
    assert problems == {(3, "bad_header"), (5, "conflict"), (8, "malformed"), (9, "malformed")}


def test_tab_token_is_one_count_key_two_vocabulary_entries(spark):
    subjects = spark.createDataFrame([("m", 0, "a\t a", 1)], "msg_id string, line_no int, subject string, label int")
    tokens = sj.tokenize(subjects)
    assert [tuple(r) for r in cm.count_terms(tokens).collect()] == [("a", 2, 0)]
    assert cm.build_vocabulary(tokens).count() == 2


def test_one_class_only_predicts_it(spark):
    subjects = sj.training_subjects(subject_messages(spark, [(1, "cheap pills"), (1, "cheap watches")]))
    model = cm.train_count_model(subjects)
    mail = incoming(spark, ["Subject: lunch today", "Subject: cheap"])
    assert {r.prediction for r in count_jobs.predict_with_counts(mail, model).collect()} == {1}


def test_confusion_counts_with_standard_names(spark):
    from mailsift.operators.metrics import accuracy, confusion_matrix

    preds = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)], "label int, prediction int")
    assert tuple(confusion_matrix(preds).first()) == (1, 1, 1, 2)
    row = accuracy(preds).first()
    assert (row.n, row.n_correct) == (5, 3) and row.accuracy == pytest.approx(0.6)
    assert accuracy(preds.where(F.lit(False))).first().accuracy is None


def test_build_with_a_training_share(spark, data_dir, scratch):
    from mailsift.plans import catalog

    messages = catalog.labeled_messages(spark, f"{data_dir}/sf0.001")
    full = count_jobs.build_count_model(messages).report.first()
    part = count_jobs.build_count_model(messages, model_path=f"{scratch}/m70", percent=70, seed=42).report.first()
    assert part.n_train == (full.n_train * 70) // 100
    assert part.vocab_size == full.vocab_size
    assert part.tp + part.fn + part.fp + part.tn == part.n_train
    stored = model_text.load_count_model_tables(spark, f"{scratch}/m70").header_values()
    assert (stored.spam_types, stored.ham_types) == (part.spam_types, part.ham_types)


def test_classify_ties_are_ham_and_nulls_stay_null(spark):
    scores = spark.createDataFrame([(1, -1.0, -2.0), (2, -2.0, -2.0), (3, -3.0, -1.0), (4, None, None)],
                                   "k int, log_spam double, log_ham double")
    got = {r.k: (r.prediction, r.verdict) for r in cm.classify(scores).collect()}
    assert got == {1: (1, "spam"), 2: (0, "ham"), 3: (0, "ham"), 4: (None, None)}


def test_tokenize_without_empty_words(spark):
    subjects = spark.createDataFrame([("m", 0, " a  b\t ", 1)], "msg_id string, line_no int, subject string, label int")
    assert [r.token for r in sj.tokenize(subjects).orderBy("pos").collect()] == ["", "a", "", "b\t"]
    assert [(r.pos, r.token) for r in sj.tokenize(subjects, keep_empty=False).orderBy("pos").collect()] == [(0, "a"), (1, "b")]


def test_union_classes_and_message_counts(spark):
    from mailsift.operators.metrics import count_messages
    from mailsift.sources.corpus import union_classes

    spam = spark.createDataFrame([("s1", "x"), ("s2", "x")], "msg_id string, raw string")
    ham = spark.createDataFrame([("h1", "x"), ("h1", "x")], "msg_id string, raw string")
    both = union_classes(spam, ham)
    assert both.count() == 4
    assert sorted(map(tuple, count_messages(both).collect())) == [(0, 2), (1, 2)]


def test_save_and_load_in_both_formats(spark, five_model, scratch):
    for fmt in ("parquet", "text"):
        model_text.save_count_model(five_model, f"{scratch}/{fmt}", format=fmt)
        loaded = model_text.load_count_model(spark, f"{scratch}/{fmt}", format=fmt)
        got = sorted(map(tuple, loaded.terms.where("token != ''").collect()))
        assert got == sorted(map(tuple, five_model.terms.where("token != ''").collect()))
        assert loaded.header_values().vocab_size == 11


def test_line_numbers_are_exact_across_file_splits(spark, scratch):
    folder = f"{scratch}/lines"
    import os

    os.makedirs(folder)
    expected = []
    for f in range(2):
        with open(f"{folder}/part-{f}.txt", "w", encoding="utf-8") as fh:
            for i in range(3000):
                text = f"w{f}_{i};{i % 7};{i % 5}"
                fh.write(text + ("\r\n" if i % 3 == 0 else "\n"))
                expected.append(text)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        lines = model_text.read_numbered_lines(spark, folder)
        got = sorted((r.line_no, r.line) for r in lines.collect())
        splits = lines.rdd.getNumPartitions()
    finally:
        spark.conf.set(key, before)
    assert splits > 4
    assert got == list(enumerate(expected))


def test_text_model_joins_its_parallel_parts_in_order(spark, scratch):
    words = [f"{c}{i}" for i in range(700) for c in ("a", "Z", "é", "日", "\U0001f600", "~")]
    terms = spark.createDataFrame([(w, i, 2 * i) for i, w in enumerate(words)] + [("", 5, 5)], "token string, spam_count long, ham_count long")
    header = cm.CountHeader(0.25, 0.75, 1, 2, 3)
    body = [f"{w};{i};{2 * i}" for w, i in sorted((w, i) for i, w in enumerate(words))]
    expected = "".join(f"{line}\n" for line in ["0.25", "0.75", "1", "2", "3", *body])
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all partitions apart
    try:
        for _ in range(2):  # the second run replaces the file
            model_text.save_count_model_text(cm.CountModel(terms, None), f"{scratch}/model.txt", header)
            with open(f"{scratch}/model.txt", encoding="utf-8") as file:
                assert file.read() == expected
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert not [name for name in os.listdir(scratch) if "parts" in name]
