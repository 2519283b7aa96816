"""Personal data against the plain patterns, and disguised forms by their source places.

All addresses, numbers and cards are invented.
"""

import hashlib
import random
import re

import pytest

from mailsift.llm.personal_data import KINDS, find_disguised, find_identifiers, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, shown: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", shown)]
    if kind == "ip":
        return all(int(part) <= 255 for part in shown.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def slow(text: str) -> dict:
    return {kind: [m.span() for m in re.finditer(PATTERNS[kind], text) if valid(kind, m[0])] for kind in KINDS}


def test_plain_identifiers_match_the_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(["0123456789", "0019.", ". -+()@", "ab@._%é"])) for _ in range(rng.randint(0, 60)))
        assert find_identifiers(text) == slow(text), text


@pytest.mark.parametrize(
    "kind, text, shown",
    [
        ("email", "write to john dot doe at mail dot example now", "john dot doe at mail dot example"),
        ("email", "é john [at] mail [dot] example!", "john [at] mail [dot] example"),
        ("email", "jоhn@mаil.example", "jоhn@mаil.example"),  # Cyrillic letters
        ("phone", "call plus one five five five zero one zero two three four five", "plus one five five five zero one zero two three four five"),
        ("ip", "at one nine two dot one six eight dot zero dot one ok", "one nine two dot one six eight dot zero dot one"),
        ("card", "４５３２０１５１１２８３０３６６", "４５３２０１５１１２８３０３６６"),
    ],
)
def test_disguised_identifiers_keep_their_source_place(kind, text, shown):
    ((start, end),) = find_disguised(text)[kind]
    assert text[start:end] == shown and not find_identifiers(text)[kind]


def test_ordinary_wording_is_left_alone():
    for text in ("Look at the dot product.", "We met at noon. One two three!", "", "see example.com at once"):
        assert not any(find_disguised(text).values())


def test_rows(spark):
    text = "é a@b.example 10.0.0.1 x@y.example"
    base = "email:2:13,ip:14:22,email:23:34"
    rows = [(1, text, 5), (2, None, None), (None, "", 1), (1, text, 5), (3, "x" * 200_000 + " +1 555 010 12345 x " + "1" * 100_000, 0)]
    got = personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, n_email int")).collect()
    assert len(got) == 5
    one = [r for r in got if r.doc_id == 1]
    assert len(one) == 2 and one[0] == one[1]
    assert (one[0].n_email, one[0].n_ip, one[0].spans, one[0].base_sha256) == (2, 1, base, hashlib.sha256(base.encode()).hexdigest())
    assert {r.base_sha256 for r in got if r.doc_id in (2, None)} == {hashlib.sha256(b"").hexdigest()}
    assert [r.n_phone for r in got if r.doc_id == 3] == [1]
    assert personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
