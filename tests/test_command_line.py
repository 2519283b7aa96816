"""The command line runs the four jobs end to end on class folders."""

from __future__ import annotations

import contextlib
import io
import json
import os

from helpers import FIVE
from mailsift.__main__ import parser, run


def _folder(root, name, subjects):
    path = f"{root}/{name}"
    os.makedirs(path)
    for i, text in enumerate(subjects):
        # Made-up messages: one header line, the subject, a body line.
        with open(f"{path}/{i}.eml", "w", encoding="utf-8") as fh:
            fh.write(f"From: someone@example.test\nSubject: {text}\n\nbody\n")
    return path


def _run(spark, argv):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        run(parser().parse_args(argv), spark)
    return [json.loads(line) for line in out.getvalue().splitlines() if line.strip()]


def test_count_build_and_predict(spark, scratch):
    ham = _folder(scratch, "ham", [t for label, t in FIVE if label == 0])
    spam = _folder(scratch, "spam", [t for label, t in FIVE if label == 1])
    mail = _folder(scratch, "mail", ["free money", "meeting today", ""])
    report = _run(spark, ["count-build", "--ham", ham, "--spam", spam, "--model", f"{scratch}/model", "--text", f"{scratch}/model.txt"])
    assert len(report) == 1 and report[0]["train_accuracy"] == 1.0 and report[0]["vocab_size"] == 11
    verdicts = {os.path.basename(r["msg_id"]): r["verdict"] for r in _run(spark, ["count-predict", "--model-text", f"{scratch}/model.txt", "--input", mail])}
    assert verdicts == {"0.eml": "spam", "1.eml": "ham", "2.eml": "ham"}


def test_hashed_build_and_predict(spark, scratch):
    ham = _folder(scratch, "ham", [t for label, t in FIVE if label == 0])
    spam = _folder(scratch, "spam", [t for label, t in FIVE if label == 1])
    mail = _folder(scratch, "mail", ["free money", "meeting today"])
    report = _run(spark, ["hashed-build", "--ham", ham, "--spam", spam, "--model", f"{scratch}/hashed", "--unit", "word",
                          "--subjects", f"{scratch}/subjects"])
    counts = {os.path.basename(r["folder"]): r["n_files"] for r in report if "folder" in r}
    assert counts == {"ham": 3, "spam": 2}
    report = [r for r in report if "holdout_accuracy" in r]
    assert len(report) == 1
    assert os.path.isdir(f"{scratch}/subjects/ham") and os.path.isdir(f"{scratch}/hashed/data")
    rows = _run(spark, ["hashed-predict", "--model", f"{scratch}/hashed", "--input", mail])
    assert len(rows) == 2 and all(r["verdict"] in ("spam", "ham") for r in rows)


def test_predict_writes_verdicts_to_parquet(spark, scratch):
    ham = _folder(scratch, "ham", [t for label, t in FIVE if label == 0])
    spam = _folder(scratch, "spam", [t for label, t in FIVE if label == 1])
    mail = _folder(scratch, "mail", ["free money", "no subject here"])
    _run(spark, ["count-build", "--ham", ham, "--spam", spam, "--model", f"{scratch}/model", "--text", f"{scratch}/model.txt"])
    printed = _run(spark, ["count-predict", "--model-text", f"{scratch}/model.txt", "--input", mail, "--out", f"{scratch}/verdicts"])
    assert printed == []
    rows = spark.read.parquet(f"{scratch}/verdicts").collect()
    assert len(rows) == 2 and {r.verdict for r in rows} == {"spam"}
