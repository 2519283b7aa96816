"""Reports on a tiny made-up corpus, with results worked out by hand.

Count model of the corpus: win 2 spam 1 ham, money 1 1, prize 1 0, lunch 0 1, notes 0 2. So
there are 3 spam and 4 ham words and 5 in all: priors 3/7 and 4/7, denominators 8 and 9.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from mailsift.plans import catalog

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 7, 1, tzinfo=UTC)
HAM, SPAM = "/c/ham", "/c/spam"


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("example"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    subjects = [(2, "a", "Subject: win money"), (2, "b", "Subject: win prize"), (2, "f", "Subject: |||")]
    subjects += [(1, "c", "Subject: lunch notes"), (1, "d", "Subject: money notes"), (1, "e", "From: x"), (1, "g", "Subject: win"), (1, "_tmp", "Subject: win"), (1, "empty", "")]
    files = [(i, d, name, False, "me", DAY, len(text), bytearray(f"{text}\n\nbody".encode() if text else b"")) for i, (d, name, text) in enumerate(subjects)]
    write("mail_files", [*files, (99, 1, "inner", True, "me", DAY, None, None)], "file_id bigint, dir_id bigint, name string, is_dir boolean, owner string, modified_at timestamp, length bigint, content binary")
    write("corpus_dirs", [(1, HAM, "ham"), (2, SPAM, "spam")], "dir_id bigint, path string, mail_class string")
    mail = [
        (1, " A@x ", DAY + dt.timedelta(hours=23, minutes=59, seconds=59), "Subject: win win"),
        (2, "a@x", DAY + dt.timedelta(hours=24), "Subject: notes"),
        (3, None, DAY + dt.timedelta(hours=34), "no such line"),
        (1, " A@x ", DAY + dt.timedelta(hours=23, minutes=59, seconds=59), "Subject: win win"),
        (4, None, DAY + dt.timedelta(hours=23), "Subject: win"),  # late: after mail of the next day
    ]
    write("incoming_mail", [(i, box, t, bytearray(text.encode())) for i, box, t, text in mail], "delivery_id bigint, mailbox string, arrived_at timestamp, content binary")
    lines = ["0.5", "0.5", "3", "3", "5", "win;2;0", "money;1;1", "old;9;9"]
    write("legacy_count_model_lines", list(enumerate(lines)), "line_no bigint, line string")
    write("legacy_hashed_model", [([0.0, 1.0], [-0.7, -0.7], [[-4.6] * 100] * 2, "multinomial")], "labels array<double>, pi array<double>, theta array<array<double>>, modelType string")
    return folder


def rows(df) -> set:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_words_looked_up_in_the_stored_model(spark, example):
    assert rows(catalog.lookup_term_counts(spark, example)) == {(1, 0, "win", 2, 0), (1, 1, "win", 2, 0), (2, 0, "notes", 0, 0), (4, 0, "win", 2, 0)}


def test_differences_between_the_models(spark, example):
    want = {("win", "changed", 2, 1, 2, 0), ("prize", "only_built", 1, 0, None, None), ("lunch", "only_built", 0, 1, None, None), ("notes", "only_built", 0, 2, None, None), ("old", "only_legacy", None, None, 9, 9)}
    assert rows(catalog.diff_count_models(spark, example)) == want


def test_training_errors_and_accuracy_by_folder(spark, example):
    (wrong,) = catalog.training_errors(spark, example).collect()
    assert (wrong.msg_id, wrong.label, wrong.subject, wrong.prediction) == (f"{HAM}/g", 0, "win", 1)
    assert math.isclose(wrong.log_spam, math.log(3 / 7 * 3 / 8)) and math.isclose(wrong.log_ham, math.log(4 / 7 * 2 / 9))
    assert rows(catalog.training_accuracy_by_folder(spark, example)) == {(HAM, 3, 2, 2 / 3), (SPAM, 2, 2, 1.0)}


def test_words_that_favour_spam(spark, example):
    top = catalog.top_spam_terms(spark, example).orderBy("rank").collect()
    assert [r.token for r in top] == ["prize", "win", "money", "lunch", "notes"]
    assert math.isclose(top[0].log_ratio, math.log(2 / 8) - math.log(1 / 9))


def test_stored_models_on_the_corpus(spark, example):
    assert rows(catalog.evaluate_legacy_count_model(spark, example)) == {(2, 1, 1, 2, 1, 4 / 6)}
    assert rows(catalog.evaluate_legacy_hashed_model(spark, example)) == {(0, 3, 0, 3, 1, 0.5)}  # all scores tie: ham
    assert rows(catalog.compare_classifier_verdicts(spark, example)) == {(1, 0, 2), (0, 0, 1), (None, None, 1)}


def test_spam_rates(spark, example):
    assert rows(catalog.spam_rate_by_day(spark, example)) == {(dt.date(2026, 7, 1), 2, 2, 0, 0, 1.0), (dt.date(2026, 7, 2), 2, 0, 1, 1, 0.0)}
    assert rows(catalog.spam_rate_by_mailbox(spark, example)) == {("a@x", 2, 1, 0.5), (None, 2, 1, 1.0)}


def test_messages_that_cannot_train(spark, example):
    assert rows(catalog.quarantine_unparseable_messages(spark, example)) == {(f"{HAM}/e", 0, "no_marked_subject"), (f"{HAM}/e", 0, "no_leading_subject"), (f"{SPAM}/f", 1, "no_training_subject")}


def test_hourly_stream_counts_late_and_repeated_mail_in_its_own_hour(spark, example):
    got = {(r.window_start.day, r.window_start.hour): tuple(r)[2:] for r in catalog.windowed_spam_counts_stream(spark, example).collect()}
    assert got == {(1, 23): (2, 2, 0, 0), (2, 0): (1, 0, 1, 0), (2, 10): (1, 0, 0, 1)}


def test_fold_report_has_the_mean(spark, example):
    report = catalog.kfold_fold_accuracy(spark, example).collect()
    assert {r.fold for r in report} == {0, 1, 2, 3, 4} and sum(r.n for r in report) == 5
    assert all(math.isclose(r.mean_accuracy, sum(x.accuracy for x in report) / 5) for r in report)


def test_corpus_reports(spark, example):
    assert rows(catalog.corpus_file_counts(spark, example)) == {(HAM, "ham", 7, 4), (SPAM, "spam", 3, 3)}
    assert rows(catalog.corpus_owner_report(spark, example)) == {("me", 10, 7, 3, 4, 3 / 7)}
    assert rows(catalog.duplicate_message_members(spark, example)) == set()
