"""Monitoring and upkeep queries against plain versions on made-up mail."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from helpers import subject_messages

from mailsift.operators import count_model as cm
from mailsift.operators import hashed_model as hm
from mailsift.operators import monitoring
from mailsift.operators.ranks import exact_percentiles
from mailsift.operators.subjects import training_subjects
from mailsift.plans import monitoring as jobs

START = dt.datetime(2026, 7, 1, 10, 30)
at = lambda hours: START + dt.timedelta(hours=hours)


def test_verdict_latency_by_hour(spark):
    mail = spark.createDataFrame([(i, at(0.01 * i)) for i in range(10)] + [(50, at(3)), (51, at(5))], "delivery_id bigint, arrived_at timestamp")
    lags = {i: float(i * i) for i in range(9)} | {51: -2.5}
    times = {r.delivery_id: r.arrived_at for r in mail.collect()}
    writes = [(i, times[i] + dt.timedelta(seconds=s)) for i, s in lags.items()]
    writes += [(3, times[3] + dt.timedelta(hours=9)), (9, None), (77, at(0))]  # a repeat, no time, an unknown delivery
    table = spark.createDataFrame(writes, "delivery_id bigint, written_at timestamp")
    got = {r.hour.hour: tuple(r)[1:] for r in monitoring.verdict_latency(mail, table).collect()}
    assert got == {10: (10, 9, 16.0, 64.0, 64.0), 13: (1, 0, None, None, None), 15: (1, 1, -2.5, -2.5, -2.5)}


def test_campaigns_match_a_walk_in_time_order(spark):
    rng = random.Random(2)
    rows = [(i, at(round(rng.uniform(0, 400), 3)), rng.choice(["a@x", "b@x", None]), rng.choice(["", "win", "win", "hello", None])) for i in range(120)]
    rows += [(900, at(1000), None, "edge"), (901, at(1024), None, "edge"), (902, at(1048.001), None, "edge")]  # exactly 24 hours, then just over
    want = set()
    for subject in {r[3] for r in rows} - {None}:
        runs = []
        for row in sorted((r for r in rows if r[3] == subject), key=lambda r: r[1]):
            if runs and row[1] - runs[-1][-1][1] <= dt.timedelta(hours=24):
                runs[-1].append(row)
            else:
                runs.append([row])
        want |= {(subject, run[0][1], run[-1][1], len(run), len({r[2] for r in run} - {None})) for run in runs if len(run) > 1}
    table = spark.createDataFrame(rows, "delivery_id bigint, arrived_at timestamp, mailbox string, subject string")
    got = monitoring.campaigns(table).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_roc_curve_counts_all_higher_margins(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), rng.choice([-3.5, -1.25, 0.0, 0.5, 2.0, 7.75]), 0.0) for _ in range(80)] + [(1, None, None), (1, float("-inf"), 0.0), (0, float("inf"), 0.0)]
    finite = [(label, s) for label, s, _ in rows if s is not None and math.isfinite(s)]
    all_of = Counter(label for label, _ in finite)
    want = {}
    for cut in {s for _, s in finite}:
        caught = Counter(label for label, s in finite if s >= cut)
        want[cut] = (caught[1], caught[0], caught[1] / all_of[1], caught[0] / all_of[0])
    got = monitoring.roc_curve(spark.createDataFrame(rows, "label int, log_spam double, log_ham double")).collect()
    assert {r.margin: tuple(r)[1:] for r in got} == want
    only_spam = monitoring.roc_curve(spark.createDataFrame([(1, 1.0, 0.0)], "label int, log_spam double, log_ham double")).collect()
    assert [tuple(r) for r in only_spam] == [(1.0, 1, 0, 1.0, None)]


@pytest.mark.parametrize(
    "raw, subject",
    [
        ("From: a\nSUBJECT:  Hi there \nX: y\n\nSubject: body", "Hi there"),
        ("Subject: one\r\n two\r\n\tthree\r\nTo: x\r\n four", "one two\tthree"),
        ("Subject: =?utf-8?B?w6nDqA==?= =?ISO-8859-1?q?=E9_x?= end", "éè" + "é x end"),
        ("Subject: a =?utf-8?Q?=E9=A9?= b", "a �� b"),
        ("Subject: =?koi8-r?B?w6k=?= =?utf-8?B?*?= =?utf-8?Q?=E?=", "=?koi8-r?B?w6k=?= =?utf-8?B?*?= =?utf-8?Q?=E?="),
        ("Subject:", ""),
        ("From: a\n\nSubject: in the body", None),
        ("X-Subject: no\nFrom: a", None),
        ("", None),
    ],
)
def test_header_subjects(spark, raw, subject):
    rows = spark.createDataFrame([("m", raw, 1)], "msg_id string, raw string, label int")
    assert [tuple(r) for r in monitoring.header_subjects(rows).collect()] == [("m", 1, subject)]


def test_backfilled_rows_are_added_once(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "delivery_id bigint, verdict string")
    for more in (rows.where("delivery_id = 1"), rows, rows):
        jobs.add_predictions(more, f"{scratch}/predictions")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/predictions").collect())) == [(1, "a"), (2, "b")]


def test_weekly_backtest_matches_a_model_for_each_week(spark):
    rng = random.Random(1)
    monday = dt.date(2026, 3, 2)
    words = ["win", "money", "lunch", "notes", "claim", "", "a\t"]
    rows = []
    for i in range(80):
        label = rng.randint(0, 1)
        subject = " ".join(rng.choices(words[:5] if label else words[2:], k=rng.randint(1, 4)))
        rows.append((f"m{i}", 0, label, subject, monday + dt.timedelta(weeks=rng.choice([0, 1, 3, 4]))))
    table = spark.createDataFrame(rows, "msg_id string, line_no int, label int, subject string, week date")
    got = {r.week_start: r for r in jobs.weekly_backtest(table).collect()}
    assert len(got) == 4 and got[monday].n_train == 0 and got[monday].accuracy is None
    for week in sorted(got)[1:]:
        model = cm.train_count_model(table.where(table.week < week))
        scored = cm.score_subjects(table.where(table.week == week), model).collect()
        pairs = Counter((r.label, int(r.log_spam > r.log_ham + 1e-9)) for r in scored)
        row = got[week]
        assert (row.tp, row.fn, row.fp, row.tn) == (pairs[1, 1], pairs[1, 0], pairs[0, 1], pairs[0, 0])
        assert row.n_train == sum(r[4] < week for r in rows)


def test_a_retracted_owner_leaves_the_model_of_the_others(spark, scratch):
    mine, feed = [(1, "win money"), (0, "lunch notes")], [(1, "claim  money"), (1, "claim money now"), (0, "lunch")]
    subjects = lambda rows: training_subjects(subject_messages(spark, rows))
    model = jobs.StoredCountModel(spark, f"{scratch}/model").build(subjects(mine + feed))
    for _ in range(2):
        model.retract("feed", subjects(feed))
    want = cm.train_count_model(subjects(mine))
    assert model.version == 1
    assert sorted(map(tuple, model.read("terms").collect())) == sorted(map(tuple, want.terms.collect()))
    assert tuple(model.read("header").first()) == tuple(want.header.first())
    model.retract("nobody", subjects(mine).limit(0))
    assert sorted(map(tuple, model.read("terms").collect())) == sorted(map(tuple, want.terms.collect()))


def test_logistic_weights_are_at_the_minimum(spark):
    rows = [("win money", 1), ("free money now", 1), ("lunch today", 0), ("meeting notes", 0), ("money for lunch", 0)]
    table = spark.createDataFrame(rows, "subject string, label int")
    weights = dict(jobs.fit_logistic(table).collect())
    seen = [(r.b, r.label) for r in table.select(hm.word_buckets("subject").alias("b"), "label").collect()]
    error = [1 / (1 + math.exp(-weights[-1] - sum(weights[b] for b in own))) - label for own, label in seen]
    slope = [sum(e * own.count(b) for e, (own, _) in zip(error, seen)) / len(rows) + 0.01 * weights[b] for b in range(100)]
    assert abs(sum(error)) < 1e-5 and max(map(abs, slope)) < 1e-5
    assert jobs.fit_logistic(table.where("label = 1")).collect() == [(-1, float("inf"))]


def test_percentiles_of_groups_match_sorting(spark):
    rng = random.Random(9)
    groups = {"wide": [rng.randint(-(2**62), 2**62) for _ in range(301)], "narrow": [rng.randint(-3, 3) for _ in range(500)], "one": [7], "same": [-5] * 40, "none": [None] * 3}
    rows = [(g, v) for g, values in groups.items() for v in values]
    table = spark.createDataFrame(rows, "g string, v bigint")
    got = {(r.g, r.percent): r.v for r in exact_percentiles(table, "g", "v", (1, 50, 95, 100)).collect()}
    assert got == {(g, p): sorted(v)[-(-len(v) * p // 100) - 1] for g, v in groups.items() if g != "none" for p in (1, 50, 95, 100)}


def test_no_task_gathers_the_lags_of_an_hour(spark, data_dir):
    plan = jobs.stream_verdict_latency(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan and "ObjectHashAggregate" not in plan


def test_backfill_shuffles_subjects_not_messages(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(jobs, "add_predictions", lambda predictions, table: (plans.append(predictions), predictions.write.parquet(table)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.backfill_missing_verdicts(spark, f"{data_dir}/sf0.001")
        plan = plans[0]._jdf.queryExecution().executedPlan()
        nodes, exchanged = [plan.initialPlan()], []
        while nodes:
            node = nodes.pop()
            if "Exchange" in node.nodeName():
                exchanged.append(node.output().toString())
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert exchanged and not any("content" in columns or "raw" in columns for columns in exchanged)
