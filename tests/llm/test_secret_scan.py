"""Secret scans. All keys and tokens are made up for the tests."""

import os
import random

from mailsift.llm import secret_scan

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents(rng: random.Random) -> list[tuple]:
    key = lambda: "".join(rng.choices("abcdefABCDEF0123456789", k=40))
    rows = []
    for i in range(60):
        secret, digest = key(), key().lower()
        rows.append((i, f'Some words é here. api_key = "{secret}" and more words.', len(secret), "app/config"))
        rows.append((100 + i, f"In commit {digest} the host mail{i}.internal.example was added.", 0, "log"))
    return rows


def test_secrets_are_told_from_look_alikes_and_masked(spark):
    rows = documents(random.Random(6))
    odd = [(900, None, None, None), (901, "", 0, None), (None, rows[0][1], 1, "x"), (0, *rows[0][1:])]
    docs = spark.createDataFrame([*rows, *odd], "doc_id bigint, text string, n_chars int, source string")
    secrets = secret_scan.find_secrets(docs, PATH).persist()
    found = secrets.collect()
    text = {r[0]: r[1] for r in rows}
    real = [r for r in found if r.is_secret]
    assert len(real) == 62 and all(r.doc_id is None or r.doc_id < 60 for r in real)
    assert all(len(text[r.doc_id or 0][r.start : r.end]) == 40 for r in real)
    clean = secret_scan.without_secrets(docs, secrets)
    assert clean.schema == docs.schema
    kept = clean.collect()
    assert len(kept) == docs.count()
    for row in kept:
        if row.doc_id is not None and row.doc_id < 60:
            assert row.text == 'Some words é here. api_key = "[secret]" and more words.' and row.n_chars == len(row.text)
        elif row.doc_id in text:
            assert row.text == text[row.doc_id]


def test_several_secrets_in_a_text_and_no_labels(spark):
    value = "Ab3" * 8
    docs = spark.createDataFrame([(1, f'token = "{value}" then password: {value}X.')], "doc_id bigint, text string")
    secrets = secret_scan.find_secrets(docs, PATH)  # only certain secrets: nothing to learn from
    assert [r.text for r in secret_scan.without_secrets(docs, secrets).collect()] == ['token = "[secret]" then password: [secret].']
    assert secret_scan.find_secrets(docs.limit(0), PATH).count() == 0


def test_values_of_credentials_are_candidates_whatever_their_form():
    # All values are made up for the test.
    token = "24be" * 10
    texts = {
        "password: S3cr3t!42 and more": "S3cr3t!42",
        "passwd = 'correct horse'": "correct horse",
        '{"db_password": "sunshine"}': "sunshine",
        "pwd=80215534.": "80215534",
        f"export API_TOKEN={token}\n": token,
        f"https://host.example/x?a=1&api_key={token}&b=2": token,
        "AWS_ACCESS_KEY_ID=AKIA" + "Q7" * 8: "AKIA" + "Q7" * 8,
        "see " + "aB3" * 7 + "== here": "aB3" * 7 + "==",
    }
    for text, value in texts.items():
        assert value in [text[a:b] for a, b in secret_scan.candidates(text)], text
    for text in ("password: S3cr3t!42", f"API_TOKEN={token}", f"?api_key={token}&b=2", "AWS_ACCESS_KEY_ID=AKIA" + "Q7" * 8):
        *_, (start, end) = secret_scan.candidates(text)
        assert secret_scan.describe(text, start, end, set(), frozenset(), 0)[0] == 1, text


def test_short_and_unquoted_secrets_are_masked(spark):
    rows = documents(random.Random(7))
    # Made up for the test.
    rows += [(500, "The password: S3cr3t!42 is new.", 0, "x"), (501, "pwd=80215534", 0, "x"), (502, "API_TOKEN=" + "24be" * 10, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, source string")
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(docs, secret_scan.find_secrets(docs, PATH)).collect()}
    assert [clean[i] for i in (500, 501, 502)] == ["The password: [secret] is new.", "pwd=[secret]", "API_TOKEN=[secret]"]


def test_forest_judges_by_looks_where_words_do_not_tell():
    dictionary = frozenset({"long", "ordinary", "words"})
    label, features = secret_scan.describe("see LongOrdinaryWords here", 4, 21, set(), dictionary, 8)
    assert label is None and dict(zip(secret_scan.FEATURES, features))["dictionary"] == 1
