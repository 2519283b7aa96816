"""Personal data in texts, disguised forms included, with exact places in the source.

Plain identifiers are found in the text as it is. Disguised ones are found in a
normalised copy: a chain of transducers rewrites look-alike characters, spelled digits
and "at"/"dot" wordings, and carries along where each character came from. Spans found
in the copy are mapped back through those places.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.characters import INVISIBLE, LOOKALIKE_LETTERS

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can't begin inside a run of digits, so long runs are tried once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of local part, @ and a domain with a dot, found from each @."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_identifiers(text: str) -> dict[str, list[Span]]:
    """Start and end of every plain identifier, by kind, in order and without overlaps in a kind."""
    found = {"email": list(_emails(text)) if "@" in text else []}
    found["ip"] = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    found["card"] = []
    for m in DIGIT_GROUPS.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found["card"].append(m.span())
    found["phone"] = [m.span() for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15] if "+" in text else []
    return found


class Rewritten:
    """A text under rewriting, with the source start and end of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, pattern: re.Pattern[str], new: Callable[[re.Match[str]], str]) -> None:
        """Replace each match; every new character stands for the whole match."""
        parts: list[str] = []
        starts: list[int] = []
        ends: list[int] = []
        last = 0
        for m in pattern.finditer(self.text):
            i, j = m.span()
            word = new(m)
            parts += self.text[last:i], word
            starts += self.starts[last:i]
            ends += self.ends[last:i]
            starts += [self.starts[i]] * len(word)
            ends += [self.ends[j - 1]] * len(word)
            last = j
        if last:
            self.text = "".join(parts) + self.text[last:]
            self.starts, self.ends = [*starts, *self.starts[last:]], [*ends, *self.ends[last:]]

    def source(self, span: Span) -> Span:
        return self.starts[span[0]], self.ends[span[1] - 1]


LOOKALIKES = LOOKALIKE_LETTERS | dict.fromkeys(INVISIBLE, "")
# Signs that look like those of addresses and numbers: leader dot, ideographic stop, hyphens, dashes, odd spaces.
LOOKALIKES |= {"\u2024": ".", "\u3002": ".", "\u2010": "-", "\u2011": "-", "\u2013": "-", "\u2212": "-", "\u00a0": " ", "\u2009": " ", "\u202f": " "}
# Full-width forms and the decimal digits of all scripts go by their compatibility form.
LOOKALIKES |= {chr(c): unicodedata.normalize("NFKC", chr(c)) for c in range(0xFF01, 0xFF5F)}
LOOKALIKES |= {c: str(unicodedata.decimal(c)) for c in map(chr, range(0x100, 0x10000)) if unicodedata.decimal(c, None) is not None}
LOOKALIKE = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")

DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "(?:" + "|".join(DIGITS) + ")"
# A digit in words that another digit or a dot follows; texts without any aren't rewritten.
SPELLED_RUN = re.compile(rf"{_WORD}[ -]+(?:{_WORD}(?![a-z])|[0-9]|dot |point )")
SPELLED = re.compile(rf"(?<![A-Za-z])({_WORD})(?![A-Za-z])(?:[ -]+(?={_WORD}(?![A-Za-z])))?", re.I)
PLUS = re.compile(r"(?<![A-Za-z])plus +(?=[0-9])", re.I)

_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
OPEN_AT = re.compile(r"[\[({<]\s*(?:at|@)")
BRACKETED_AT = re.compile(r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*", re.I)
# "at" is a common word: it stands for @ only before a host name with a dot in words or brackets.
SPOKEN_AT = re.compile(rf"(?<=[A-Za-z0-9])\s+(?:at|@)\s+(?!(?:the|an?|this|that|each|every|one|no)\s)(?=[A-Za-z0-9-]+(?:{_DOT}|\.)?[A-Za-z0-9-]*{_DOT}[A-Za-z0-9-]|[A-Za-z0-9-]+{_DOT}[A-Za-z0-9-])", re.I)
SPACED_AT = re.compile(r"(?<=[A-Za-z0-9])\s?@\s?(?=[A-Za-z0-9-]+\.[A-Za-z])")
DOT = re.compile(rf"(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9])", re.I)


def find_disguised(text: str) -> dict[str, list[Span]]:
    """Start and end in ``text`` of identifiers that show only after normalisation."""
    lookalikes = not text.isascii() and LOOKALIKE.search(text)
    plain = Rewritten(text)
    if lookalikes:
        plain.rewrite(LOOKALIKE, lambda m: LOOKALIKES[m[0]])
    low = plain.text.lower()
    spelled = SPELLED_RUN.search(low)
    disguised = "dot" in low or " @" in low or "@ " in low or OPEN_AT.search(low)
    if not (lookalikes or spelled or disguised):
        return {}
    if spelled:
        plain.rewrite(SPELLED, lambda m: DIGITS[m[1].lower()])
        plain.rewrite(PLUS, lambda m: "+")
    if disguised:
        plain.rewrite(BRACKETED_AT, lambda m: "@")
        plain.rewrite(SPOKEN_AT, lambda m: "@")
        plain.rewrite(DOT, lambda m: ".")
        plain.rewrite(SPACED_AT, lambda m: "@")
    found = {}
    for kind, spans in find_identifiers(plain.text).items():
        both = [(plain.source(s), plain.text[s[0] : s[1]]) for s in spans]
        found[kind] = [s for s, shown in both if text[s[0] : s[1]] != shown]
    return found


def _joined(spans: dict[str, list[Span]]) -> str:
    order = sorted((start, KINDS.index(kind), end) for kind, own in spans.items() for start, end in own)
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in order)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

    Returns a row per row of ``docs``: ``doc_id``; the counts ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone``; ``spans``, every span as kind:start:end in code points (end exclusive),
    by start and kind, comma-joined; and ``base_sha256`` of the same text for plain
    identifiers only. A disguised identifier counts unless it overlaps a plain one of its kind.

    A null text is an empty one. Null ids and repeated rows are kept; an empty table gives no
    rows; other columns are ignored.
    """
    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    names = [part.split()[0] for part in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = find_identifiers(text)
                base = _joined(spans)
                for kind, more in find_disguised(text).items():
                    own = spans[kind]
                    own += [s for s in more if not any(a < s[1] and s[0] < b for a, b in own)]
                rows.append([*(len(spans[kind]) for kind in KINDS), hashlib.sha256(base.encode()).hexdigest(), _joined(spans)])
            columns = [*zip(*rows)] or [[]] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])], names=names)

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(search, schema)
