"""Column expressions for mail text.

Every function here takes and returns :class:`pyspark.sql.Column` objects built
from Spark's own SQL functions, so they run inside the JVM (whole-stage code
generation where Spark supports it, interpreted higher-order functions
otherwise) and never call back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, a bare CR or a bare LF; CRLF counts as one line end.
LINE_END = r"\r\n|\r|\n"

# Characters U+0000 to U+0020: what a classic string trim removes at both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# The seventeen punctuation characters the count classifier deletes from a
# subject before lower-casing it: , # ; " ' ! . [ ] ( ) + ? : / - *
NOISE_CHARACTERS = ",#;\"'!.[]()+?:/-*"

# The marker a count-classifier subject line must contain, and how many
# characters are dropped from the start of such a line.
SUBJECT_MARKER = "Subject:"
SUBJECT_PREFIX_LENGTH = 8

# The exact prefix the hashed classifier deletes from its subject lines.
HASHED_SUBJECT_PREFIX = "Subject: "

# The literal four-character text that is replaced by one space.
LITERAL_WHITESPACE_PATTERN = "\\s+"

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Well-formed UTF-8 sequences of two, three and four bytes, each byte as the Latin-1 character of its value.
_TWO = r"[\xC2-\xDF][\x80-\xBF]"
_THREE = r"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
_FOUR = r"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
# A byte in none of them: no sequence starts at it, nor one, two or three bytes before it and reaches it.
STRAY_BYTE = (
    rf"(?!{_TWO}|{_THREE}|{_FOUR})[\xC0-\xFF]"
    rf"|(?<!(?={_TWO}|{_THREE}|{_FOUR})[\xC2-\xF4])(?<!(?={_THREE}|{_FOUR})[\xE0-\xF4][\x80-\xBF])"
    rf"(?<!(?={_FOUR})[\xF0-\xF4][\x80-\xBF]{{2}})[\x80-\xBF]"
)
# The three bytes of U+FFFD, likewise.
REPLACEMENT_BYTES = "\u00ef\u00bf\u00bd"


def decode_utf8(content: Column | str) -> Column:
    """Decode binary content as UTF-8; each byte outside a valid sequence becomes U+FFFD.

    Only content that isn't valid is searched for stray bytes.
    """
    text = col(content).cast("string")
    mended = F.regexp_replace(F.decode(col(content), "ISO-8859-1"), STRAY_BYTE, REPLACEMENT_BYTES)
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def is_valid_utf8(content: Column | str) -> Column:
    """True when the binary content is well-formed UTF-8."""
    return F.is_valid_utf8(col(content).cast("string"))


def split_lines(text: Column | str) -> Column:
    """The lines of a text, split at each CRLF, CR or LF."""
    return F.split(col(text), LINE_END, -1)


def trim_control(text: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 at both ends (Spark's ``trim`` keeps tabs)."""
    return F.btrim(col(text), F.lit(CONTROL_AND_SPACE))


# The first line containing the marker, as a regular expression over the whole
# text: a line starts at the beginning of the text or after CRLF, CR or LF.
FIRST_MARKED_LINE = r"(?:\A|\r\n|\r|\n)([^\r\n]*Subject:[^\r\n]*)"
# The first line whose first space-delimited word contains 'subject' in any case.
FIRST_LEADING_LINE = r"(?:\A|\r\n|\r|\n)([^ \r\n]*(?i:subject)[^\r\n]*)"


def first_line_matching(text: Column | str, pattern: str) -> Column:
    """The first line a line pattern finds, or null.

    The search stops at the first match, so a long body or attachment after
    the headers is never split into lines. The captured line is never empty,
    so an empty capture means no match.
    """
    found = F.regexp_extract(col(text), pattern, 1)
    return F.when(found != F.lit(""), found)


def has_marker(line: Column) -> Column:
    return line.contains(SUBJECT_MARKER)


def marked_subject_text(line: Column | str) -> Column:
    """A marked line without its first 8 characters, literal ``\\s+`` made a space, trimmed."""
    rest = F.substring(col(line), SUBJECT_PREFIX_LENGTH + 1, 1 << 30)
    return trim_control(F.replace(rest, F.lit(LITERAL_WHITESPACE_PATTERN), F.lit(" ")))


def first_field(subject: Column | str) -> Column:
    """First run of characters other than '|', after any leading pipes, trimmed."""
    return trim_control(F.regexp_extract(col(subject), r"\A\|*([^|]+)", 1))


def has_field(subject: Column | str) -> Column:
    """True when the subject holds a character other than '|'."""
    return col(subject).rlike(r"[^|]")


def strip_noise_text(subject: Column | str) -> Column:
    """Delete the noise characters, then lower-case."""
    return F.lower(F.translate(col(subject), NOISE_CHARACTERS, ""))


def words(subject: Column | str) -> Column:
    """Split at single spaces the way ``String.split(" ")`` does.

    A subject of spaces only has no words, '' has one empty word, otherwise
    trailing spaces are dropped and every single space splits, so two spaces
    in a row give an empty word. Tabs do not split.
    """
    s = col(subject)
    return F.when(s.rlike(r"\A +\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(s, r" +\z", ""), " ", -1)
    )


def classification_words(subject: Column | str) -> Column:
    """Pieces between single spaces, each trimmed, empty ones dropped."""
    pieces = F.transform(F.split(col(subject), " ", -1), trim_control)
    return F.filter(pieces, lambda w: w != F.lit(""))


def first_word(line: Column | str) -> Column:
    """Text before the first space, or the whole line without one."""
    return F.substring_index(col(line), " ", 1)


def is_leading_subject_line(line: Column | str) -> Column:
    """The hashed classifier's rule: the first word, lower-cased, contains 'subject'."""
    return F.lower(first_word(line)).contains("subject")


def leading_subject_text(line: Column | str) -> Column:
    """Delete every exact 'Subject: ' from the line."""
    return F.replace(col(line), F.lit(HASHED_SUBJECT_PREFIX), F.lit(""))


def alphanumeric_only(text: Column | str) -> Column:
    """Keep ASCII letters, digits and the space; case and runs of spaces are kept."""
    return F.regexp_replace(col(text), r"[^a-zA-Z0-9 ]+", "")


def java_string_hash(text: Column | str) -> Column:
    """The classic 32-bit string hash, ``s[0]*31^(n-1) + ... + s[n-1]`` over UTF-16 units.

    Returned as a signed 32-bit value in a bigint column. Characters outside
    the Basic Multilingual Plane count as their two surrogate code units.
    """
    chars = F.split(col(text), "")

    def step(h: Column, c: Column) -> Column:
        cp = F.ascii(c).cast("bigint")
        supplementary = cp - F.lit(0x10000)
        high = F.lit(0xD800) + F.shiftright(supplementary, 10)
        low = F.lit(0xDC00) + supplementary.bitwiseAND(F.lit(0x3FF))
        two_units = F.pmod(F.pmod(h * 31 + high, F.lit(_TWO_32)) * 31 + low, F.lit(_TWO_32))
        one_unit = F.pmod(h * 31 + cp, F.lit(_TWO_32))
        return F.when(cp > 0xFFFF, two_units).otherwise(one_unit)

    unsigned = F.aggregate(chars, F.lit(0).cast("bigint"), step)
    return F.when(unsigned >= _TWO_31, unsigned - F.lit(_TWO_32)).otherwise(unsigned)


def hash_bucket(text: Column | str, num_features: int = 100) -> Column:
    """Non-negative ``hash mod num_features`` of a term, as an int."""
    return F.pmod(java_string_hash(text), F.lit(num_features)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))
