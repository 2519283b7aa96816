"""Reading class folders, the listing rules, and the table writers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from mailsift.plans import catalog
from mailsift.sources import corpus, sinks


def _write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_class_folders_skip_hidden_empty_and_subfolders(spark, scratch):
    ham, spam = f"{scratch}/ham", f"{scratch}/spam"
    os.makedirs(f"{ham}/nested")
    os.makedirs(spam)
    # Made-up mail files, plus sync-state, temporary, empty and nested entries.
    _write(f"{ham}/1.eml", b"Subject: lunch\n\nhi")
    _write(f"{ham}/2.eml", b"Subject: caf\xe9\r\n\r\nlatin-1 bytes")
    _write(f"{ham}/.sync", b"Subject: hidden")
    _write(f"{ham}/_tmp", b"Subject: temp")
    _write(f"{ham}/empty.eml", b"")
    _write(f"{ham}/nested/3.eml", b"Subject: nested")
    _write(f"{spam}/9.eml", b"Subject: win money")
    rows = {os.path.basename(r.msg_id): (r.raw, r.label) for r in corpus.scan_corpus_folders(spark, [ham], [spam]).collect()}
    qualified = {os.path.basename(r.msg_id) for r in corpus.scan_corpus_folders(spark, [f"file://{ham}/"], [spam]).collect()}
    assert qualified == set(rows)
    assert rows == {
        "1.eml": ("Subject: lunch\n\nhi", 0),
        "2.eml": ("Subject: caf�\r\n\r\nlatin-1 bytes", 0),
        "9.eml": ("Subject: win money", 1),
    }


def test_listing_kinds_from_tables(spark):
    dirs = spark.createDataFrame([(1, "/c/ham", "ham"), (2, "/c/spam", "spam")], "dir_id bigint, path string, mail_class string")
    files = spark.createDataFrame(
        [
            (1, 1, "a", False, bytearray(b"Subject: x")),
            (2, 1, "sub", True, None),
            (3, 1, ".x", False, bytearray(b"Subject: y")),
            (4, 1, "e", False, bytearray(b"")),
            (5, 2, "b", False, bytearray(b"Subject: x")),
            (6, 2, "n", False, None),
        ],
        "file_id bigint, dir_id bigint, name string, is_dir boolean, content binary",
    ).withColumn("modified_at", F.current_timestamp()).withColumn("owner", F.lit("someone"))
    kinds = {r.file_id: r.kind for r in corpus.corpus_entries(files, dirs).collect()}
    assert kinds == {1: "message", 2: "subfolder", 3: "hidden", 4: "empty", 5: "message", 6: "empty"}
    msgs = {(r.msg_id, r.label) for r in corpus.scan_labeled_mail(files, dirs).collect()}
    assert msgs == {("/c/ham/a", 0), ("/c/spam/b", 1)}
    only_spam = corpus.scan_labeled_mail(files, dirs, ham_paths=[], spam_paths=["/c/spam"]).collect()
    assert [(r.msg_id, r.label) for r in only_spam] == [("/c/spam/b", 1)]


def test_write_subjects_replaces_earlier_output(spark, scratch):
    target = f"{scratch}/subjects"
    first = spark.createDataFrame([("a", 0), ("b", 1), ("", 0)], "subject string, label int")
    sinks.write_subjects(first, target)
    sinks.write_subjects(first, target)
    got = sorted(map(tuple, sinks.read_subjects(spark, target).collect()))
    assert got == [("", "ham"), ("a", "ham"), ("b", "spam")]
    sinks.write_subjects(first.where("label = 1"), target)
    assert sorted(map(tuple, sinks.read_subjects(spark, target).collect())) == [("b", "spam")]


def test_predictions_by_day_overwrite_only_their_days(spark, scratch):
    target = f"{scratch}/by_day"
    schema = "delivery_id bigint, prediction int, verdict string, arrived_at timestamp"
    day1 = dt.datetime(2026, 7, 1, 23, 30)
    day2 = dt.datetime(2026, 7, 2, 0, 30)
    sinks.write_predictions_by_day(spark.createDataFrame([(1, 1, "spam", day1), (2, 0, "ham", day2)], schema), target)
    sinks.write_predictions_by_day(spark.createDataFrame([(3, 0, "ham", day2)], schema), target)
    sinks.write_predictions_by_day(spark.createDataFrame([(3, 0, "ham", day2)], schema), target)
    got = sorted((r.delivery_id, str(r.day)) for r in spark.read.parquet(target).collect())
    assert got == [(1, "2026-07-01"), (3, "2026-07-02")]


def test_merge_by_key_is_idempotent(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "c")], "k bigint, v string")
    merged, changes = sinks.merge_by_key(current, updates, ["k"])
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(map(tuple, changes.collect())) == [(2, "B", "update"), (3, "c", "insert")]
    again, none = sinks.merge_by_key(merged, updates, ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert none.count() == 0


def test_duplicate_report_and_members_agree(spark, data_dir):
    from mailsift.operators import audit

    msgs = catalog._messages_with_content(spark, f"{data_dir}/odd")
    groups = audit.duplicate_groups(msgs).collect()
    members = audit.duplicate_members(msgs).groupBy("group_id").count().collect()
    assert {g.msg_id: g.n_copies for g in groups} == {m.group_id: m["count"] for m in members}
    assert all(g.n_ham + g.n_spam == g.n_copies and g.msg_ids == sorted(g.msg_ids) for g in groups)
