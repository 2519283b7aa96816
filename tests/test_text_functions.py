"""Line splitting, subject rules, word splitting and the string hash."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import java_string_hash, messages
from mailsift.functions import text as T
from mailsift.operators import subjects as sj

# One line per message: input line, marked subject (None: no row), count
# tokens after cut + noise + split keeping empty words (None: row dropped),
# leading alphanumeric subject (None: no row).
EDGE_CASES = [
    ("Subject: Win money now!", "Win money now!", ["win", "money", "now"], "Win money now"),
    ("Subject:NoSpace", "NoSpace", ["nospace"], "SubjectNoSpace"),
    ("SUBJECT: Hi", None, None, "SUBJECT Hi"),
    ("X-Subject: hi", "t: hi", ["t", "hi"], "Xhi"),
    ("> Subject: quoted", "t: quoted", ["t", "quoted"], None),
    (" Subject: indented", ": indented", ["", "indented"], None),
    ("Subjective view", None, None, "Subjective view"),
    ("Subject: a|b", "a|b", ["a"], "ab"),
    ("Subject: ||a|b", "||a|b", ["a"], "ab"),
    ("Subject:", "", None, "Subject"),
    ("Subject: a - b", "a - b", ["a", "", "b"], "a  b"),
    ("Subject: hi !", "hi !", ["hi"], "hi "),
    ("Subject: ! !", "! !", [], " "),
    ("Subject: Café $5", "Café $5", ["café", "$5"], "Caf 5"),
    ("Subject: Re: Subject: x", "Re: Subject: x", ["re", "subject", "x"], "Re x"),
]


def _one(df, col="subject"):
    rows = df.collect()
    assert len(rows) <= 1
    return rows[0][col] if rows else None


def test_edge_cases_line_by_line(spark):
    msgs = messages(spark, [(f"m{i}", line, 1) for i, (line, *_rest) in enumerate(EDGE_CASES)])
    marked = {r.msg_id: r.subject for r in sj.extract_marked_subjects(msgs).collect()}
    training = sj.training_subjects(msgs)
    tokens = {}
    for r in sj.tokenize(training).collect():
        tokens.setdefault(r.msg_id, []).append((r.pos, r.token))
    kept = {r.msg_id for r in training.collect()}
    leading = {r.msg_id: r.subject for r in sj.hashed_subjects(msgs).collect()}
    for i, (line, want_marked, want_tokens, want_leading) in enumerate(EDGE_CASES):
        key = f"m{i}"
        assert marked.get(key) == want_marked, line
        if want_tokens is None:
            assert key not in kept, line
        else:
            assert key in kept, line
            assert [t for _, t in sorted(tokens.get(key, []))] == want_tokens, line
        assert leading.get(key) == want_leading, line


def test_line_ends_and_spaces_only_lines(spark):
    # Made-up messages: the same headers with LF, CRLF and bare CR line ends.
    base = ["From: a@example.test", "   ", "Subject: Hello there", "", "body"]
    msgs = messages(spark, [("lf", "\n".join(base), 0), ("crlf", "\r\n".join(base), 0), ("cr", "\r".join(base), 0)])
    marked = {(r.msg_id, r.line_no, r.subject) for r in sj.extract_marked_subjects(msgs).collect()}
    assert marked == {(m, 2, "Hello there") for m in ("lf", "crlf", "cr")}
    leading = {(r.msg_id, r.subject) for r in sj.extract_leading_subjects(msgs).collect()}
    assert leading == {(m, "Hello there") for m in ("lf", "crlf", "cr")}


def test_literal_whitespace_pattern_and_tabs(spark):
    msgs = messages(spark, [("m", "Subject: \tpay\\s+now\t ", 1)])
    assert _one(sj.extract_marked_subjects(msgs)) == "pay now"


def test_words_rules(spark):
    df = spark.createDataFrame([("",), ("   ",), ("a  b ",), (" a",), ("a\tb",)], "s string")
    got = [r.w for r in df.select(T.words("s").alias("w")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "a"], ["a\tb"]]


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytearray(b"Subject: caf\xe9 ok"),)], "c binary")
    row = df.select(T.decode_utf8("c").alias("s"), T.is_valid_utf8("c").alias("v")).first()
    assert row.s == "Subject: caf� ok" and row.v is False


def test_hash_laws(spark):
    words = ["money", "free", "win", "", "polygenelubricants", "Win money now", "FREE money free prize",
             "Lunch meeting today", "Re meeting notes", "Money for lunch"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.b for r in df.select("w", T.hash_bucket("w").alias("b")).collect()}
    assert got["money"] == 52 and got["free"] == 68 and got["win"] == 24 and got[""] == 0
    assert got["polygenelubricants"] == 52
    assert [got[w] for w in words[5:]] == [26, 66, 14, 23, 23]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_string_hash_matches_utf16_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.h for r in df.select(T.java_string_hash("t").alias("h")).collect()]
    assert got == [java_string_hash(t) for t in texts]


def test_first_subject_takes_lowest_line(spark):
    msgs = messages(spark, [("a", "X: 1\nSubject: first\nSubject: second", None), ("b", "no subject here", None)])
    rows = {r.msg_id: (r.line_no, r.subject) for r in sj.first_subject(msgs, key=("msg_id",)).collect()}
    assert rows == {"a": (1, "first"), "b": (None, None)}


def test_first_subject_line_numbers_count_code_points_and_line_ends(spark):
    # Made-up headers: wide characters and mixed line ends before the subject line.
    raw = "From: 😀😀 <a@example.test>\r\nX-Note: \u00e9t\u00e9\rReply-To: b@example.test\n\nSubject: hello\nSubject: later"
    msgs = messages(spark, [("m", raw, None)])
    row = sj.first_subject(msgs, key=("msg_id",)).first()
    assert (row.line_no, row.subject) == (4, "hello")


def test_dedup_ham_wins_and_conflicts(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("x", 0), ("y", 1), ("", 0)], "subject string, label int")
    assert {(r.subject, r.label) for r in sj.dedup_subjects(df).collect()} == {("x", 0), ("y", 1), ("", 0)}
    assert [(r.subject, r.n_ham, r.n_spam) for r in sj.label_conflict_subjects(df).collect()] == [("x", 1, 2)]


def test_no_python_in_subject_plans(spark):
    msgs = messages(spark, [("m", "Subject: hi", 1)])
    plan = sj.training_subjects(msgs).select(F.col("subject"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
