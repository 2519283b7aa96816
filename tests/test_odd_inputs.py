"""Jobs on odd mail, odd model headers and sessions without settings. All mail here is made up."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
from pathlib import Path

import pytest
from helpers import incoming, subject_messages
from pyspark.sql import functions as F

from mailsift.functions.text import decode_utf8
from mailsift.operators import count_model as cm
from mailsift.operators import hashed_model as hm
from mailsift.operators.subjects import training_subjects
from mailsift.plans import count_jobs, hashed_jobs
from mailsift.sources import corpus, model_text, sinks

HEADER = ["0.6", "0.4", "3", "2", "5"]
TERMS = ["money;4;0", "lunch;0;2"]


def stray_bytes_replaced(data: bytes) -> str:
    """Each byte outside a well-formed sequence as U+FFFD, by trying to decode at every place."""
    out, at = "", 0
    while at < len(data):
        for size in (1, 2, 3, 4):
            try:
                out += data[at : at + size].decode()
                at += size
                break
            except UnicodeDecodeError:
                continue
        else:
            out += "�"
            at += 1
    return out


def test_every_stray_byte_is_replaced(spark):
    rng = random.Random(4)
    cases = [b"caf\xe9 a", b"\xe9\xa9", b"\xf0\x9f\x98", "é€😀".encode() + b"\xff", b"\xed\xa0\x80", b"\xc0\x80", b"", b"plain"]
    pool = [0x41, 0x80, 0x9F, 0xA0, 0xBF, 0xC2, 0xE0, 0xE9, 0xED, 0xF0, 0xF4, 0xFF]
    cases += [bytes(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(3000)]
    cases += [("é" * 40_000).encode() + b"\xe9"]
    rows = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(cases)], "i int, content binary")
    got = {r.i: r.t for r in rows.select("i", decode_utf8("content").alias("t")).collect()}
    assert [got[i] for i in range(len(cases))] == [stray_bytes_replaced(c) for c in cases]


def test_empty_mail_files_get_a_row_without_a_verdict(spark, scratch):
    Path(scratch, "in").mkdir()
    Path(scratch, "in", "empty").write_bytes(b"")
    Path(scratch, "in", "full").write_bytes(b"Subject: money money\n\nx")
    mail = corpus.scan_message_files(spark, f"{scratch}/in")
    lines = spark.createDataFrame(list(enumerate(HEADER + TERMS)), "line_no bigint, line string")
    scored = count_jobs.classify_messages_with_counts(mail, model_text.load_count_model_lines(lines)).collect()
    assert {os.path.basename(r.msg_id): r.verdict for r in scored} == {"empty": None, "full": "spam"}


def test_a_build_over_an_empty_class_folder_finishes(spark, scratch):
    for name in ("ham", "spam"):
        Path(scratch, name).mkdir()
    Path(scratch, "spam", "m1").write_bytes(b"Subject: win money\n\nx")
    Path(scratch, "spam", "inner").mkdir()
    Path(scratch, "spam", "inner", "m2").write_bytes(b"Subject: not read\n\nx")
    messages = corpus.scan_corpus_folders(spark, [f"{scratch}/ham"], [f"{scratch}/spam"])
    (report,) = count_jobs.build_count_model(messages, model_path=f"{scratch}/model").report.collect()
    assert (report.n_train, report.spam_types, report.ham_types, report.p_spam) == (1, 2, 0, 1.0)


@pytest.mark.parametrize("broken", range(5))
def test_a_broken_header_line_gives_no_verdict(spark, broken):
    lines = [*HEADER, *TERMS]
    lines[broken] = "?"
    model = model_text.load_count_model_lines(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string"))
    (row,) = count_jobs.predict_with_counts(incoming(spark, ["Subject: money\n\n"]), model).collect()
    assert row.prediction is None and row.verdict is None and row.subject == "money"
    weights = {r.token: (r.p_spam_term, r.p_ham_term) for r in cm.term_likelihoods(model).collect()}
    want = (None if broken in (2, 4) else 5 / 8, None if broken in (3, 4) else 1 / 7)
    assert weights["money"] == want


def test_class_folders_hold_the_subjects_in_either_overwrite_mode(spark, scratch):
    rows = spark.createDataFrame([("a b", 0), ("", 1), ("c", 1)], "subject string, label int")
    for mode in ("static", "dynamic"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            target = f"{scratch}/{mode}"
            sinks.write_subjects(rows, target)
            assert sorted(os.listdir(target)) == ["ham", "spam"]
            assert sorted(map(tuple, sinks.read_subjects(spark, target).collect())) == [("", "spam"), ("a b", "ham"), ("c", "spam")]
            sinks.write_subjects(rows.where("label = 1"), target)
            assert {r["class"] for r in sinks.read_subjects(spark, target).collect()} == {"spam"}
        finally:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_text_model_is_one_plain_file(spark, scratch):
    subjects = training_subjects(subject_messages(spark, [(1, "win money"), (0, "lunch")]))
    target = f"{scratch}/models/count.txt"
    for _ in range(2):  # the second replaces the first
        model_text.save_count_model_text(cm.train_count_model(subjects), target)
    with open(target, encoding="utf-8") as f:
        assert f.read().split("\n") == ["0.33333334", "0.6666667", "2", "1", "3", "lunch;0;1", "money;1;0", "win;1;0", ""]
    assert [n for n in os.listdir(f"{scratch}/models") if not n.startswith(".")] == ["count.txt"]


def test_very_frequent_words_are_split_among_tasks(spark):
    # Thresholds far below production's, so that a small join is shuffled and split.
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    texts = [f"Subject: claim claim claim reward w{i}\n\n" for i in range(4000)]
    model = cm.CountModel(
        spark.createDataFrame([("claim", 9, 1), ("w7", 0, 5)], "token string, spam_count bigint, ham_count bigint"),
        spark.createDataFrame([(0.5, 0.5, 10, 10, 20)], "p_ham double, p_spam double, spam_types bigint, ham_types bigint, vocab_size bigint"),
    )
    mail = incoming(spark, texts).repartition(8)
    plain = {r.delivery_id: round(r.log_spam, 9) for r in count_jobs.predict_with_counts(mail, model).collect()}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        scored = count_jobs.predict_with_counts(mail, model)
        assert {r.delivery_id: round(r.log_spam, 9) for r in scored.collect()} == plain
        assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_predictions_hash_their_groups(spark):
    mail = incoming(spark, ["Subject: a\n\n"])
    lines = spark.createDataFrame(list(enumerate(HEADER + TERMS)), "line_no bigint, line string")
    table = spark.createDataFrame([(label, b, -1.0, -1.0) for label in (0, 1) for b in range(100)], "label int, bucket int, log_prior double, log_theta double")
    for scored in (count_jobs.predict_with_counts(mail, model_text.load_count_model_lines(lines)), hashed_jobs.predict_with_hashes(mail, hm.HashedModel(table))):
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"SortAggregate\(key=\[delivery_id", plan)


def test_hashed_model_of_the_wrong_size_is_refused(spark):
    rows = [(label, b, -1.0, -1.0) for label in (0, 1) for b in range(10)]
    schema = "label int, bucket int, log_prior double, log_theta double"
    assert len(hm.HashedModel(spark.createDataFrame(rows, schema), 10).arrays()[1][1]) == 10
    for bad in (rows[1:], [*rows, rows[0]], [*rows[:-1], (1, 10, -1.0, -1.0)]):
        with pytest.raises(ValueError):
            hm.HashedModel(spark.createDataFrame(bad, schema), 10).arrays()


def test_no_corpus_plan_shuffles_file_contents(spark, data_dir):
    from mailsift.plans import catalog

    for query in (catalog.corpus_listing_audit, catalog.count_terms, catalog.dedup_subjects):
        plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "RoundRobin" not in plan


def test_writing_jobs_run_in_a_plain_local_session(scratch):
    code = """
from pyspark.sql import SparkSession
from mailsift.config import new_run_folder
from mailsift.plans import count_jobs
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
mail = spark.createDataFrame([("/a/1", "Subject: win", 1), ("/a/2", "Subject: lunch", 0)], "msg_id string, raw string, label int")
a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
assert a != b and a.rsplit("/", 3)[0] == b.rsplit("/", 3)[0]
print("TRAINED", count_jobs.build_count_model(mail, model_path=a).report.first().n_train)
"""
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "PYSPARK_SUBMIT"))}
    env["SPARK_CONF_DIR"] = scratch  # no defaults from this machine's settings
    env["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[1]), env.get("PYTHONPATH", "")])
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "TRAINED 2" in done.stdout, done.stderr[-2000:]
