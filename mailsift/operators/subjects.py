"""Subject-line extraction and cleaning.

The count classifier reads *marked* subjects: every line containing
'Subject:' with its first eight characters dropped. The hashed classifier
reads *leading* subjects: every line whose first space-delimited word contains
'subject' in any case. Both work line by line inside each message row with
a generator followed by a filter, so only matching lines survive as rows
and the raw text never reaches a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import text as T

KEY = ("msg_id", "line_no")


def _explode_lines(messages: DataFrame, predicate, key: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Matching lines with their 0-based number; the generator and filter run in generated code."""
    lines = messages.select(*key, *keep, F.posexplode(T.split_lines("raw")).alias("line_no", "line"))
    return lines.where(predicate(F.col("line")))


def extract_marked_subjects(messages: DataFrame, key: Sequence[str] = ("msg_id",), keep: Sequence[str] = ("label",)) -> DataFrame:
    """One row per line containing 'Subject:' (case matters), anywhere in the message.

    ``subject`` is the line without its first 8 characters, with each literal
    ``\\s+`` made one space, trimmed of U+0000..U+0020. Columns: key, line_no,
    subject, then the kept columns.
    """
    lines = _explode_lines(messages, T.has_marker, key, keep)
    return lines.select(*key, "line_no", T.marked_subject_text("line").alias("subject"), *keep)


def cut_subjects(subjects: DataFrame) -> DataFrame:
    """Keep the first non-empty pipe-delimited field; drop subjects made of pipes only."""
    return subjects.where(T.has_field("subject")).withColumn("subject", T.first_field("subject"))


def strip_noise(subjects: DataFrame) -> DataFrame:
    """Delete the seventeen noise characters, then lower-case; no row is dropped."""
    return subjects.withColumn("subject", T.strip_noise_text("subject"))


def training_subjects(messages: DataFrame) -> DataFrame:
    """The count classifier's training subjects: marked, cut at the first pipe, de-noised."""
    return strip_noise(cut_subjects(extract_marked_subjects(messages)))


def tokenize(subjects: DataFrame, key: Sequence[str] = KEY, keep: Sequence[str] = ("label",), keep_empty: bool = True) -> DataFrame:
    """One row per word position, words untrimmed.

    Columns: key, pos, token, then the kept columns. Subjects without words
    give no rows. With ``keep_empty=False`` the words are trimmed, empty ones
    are dropped and ``pos`` counts the kept words, as classification reads them.
    """
    words = T.words("subject") if keep_empty else T.classification_words("subject")
    return subjects.select(*key, F.posexplode(words).alias("pos", "token"), *keep)


def extract_leading_subjects(messages: DataFrame, key: Sequence[str] = ("msg_id",), keep: Sequence[str] = ("label",)) -> DataFrame:
    """One row per line whose first word, lower-cased, contains 'subject'.

    ``subject`` is the line with every exact 'Subject: ' deleted. A line of
    spaces only has an empty first word, so it never matches and never stops
    the reading of later lines.
    """
    lines = _explode_lines(messages, T.is_leading_subject_line, key, keep)
    return lines.select(*key, "line_no", T.leading_subject_text("line").alias("subject"), *keep)


def keep_alphanumeric(subjects: DataFrame) -> DataFrame:
    """Reduce subjects to ASCII letters, digits and spaces; nothing is trimmed."""
    return subjects.withColumn("subject", T.alphanumeric_only("subject"))


def hashed_subjects(messages: DataFrame) -> DataFrame:
    """The hashed classifier's cleaned subjects: leading lines, alphanumeric only."""
    return keep_alphanumeric(extract_leading_subjects(messages))


def first_subject(messages: DataFrame, key: Sequence[str] = ("delivery_id",)) -> DataFrame:
    """Per message, its first 'Subject:' line as the count classifier reads it.

    Messages without such a line, or with null raw text, get null line_no and
    subject. One regex search finds the line without splitting the message;
    the line's text cannot occur earlier in the message (that earlier line
    would contain 'Subject:' too), so its first occurrence is where it starts,
    and its number is the count of line ends before it. No shuffle.
    """
    line = T.first_line_matching("raw", T.FIRST_MARKED_LINE)
    prefix = F.substring(F.col("raw"), F.lit(1), F.instr(F.col("raw"), line) - F.lit(1))
    line_no = F.when(line.isNotNull(), F.regexp_count(prefix, F.lit(T.LINE_END))).cast("int")
    return messages.select(*key, line_no.alias("line_no"), T.marked_subject_text(line).alias("subject"))


def dedup_subjects(subjects: DataFrame) -> DataFrame:
    """One row per distinct subject (exact comparison); ham (0) wins a label conflict.

    ``min(label)`` is computed partially on each map task, so a subject
    repeated in a large share of the rows costs one row per task in the shuffle.
    """
    return subjects.groupBy("subject").agg(F.min("label").cast("int").alias("label"))


def label_conflict_subjects(subjects: DataFrame) -> DataFrame:
    """Subjects carried by both labels, with the number of rows per label."""
    counts = subjects.groupBy("subject").agg(
        F.count_if(F.col("label") == 0).alias("n_ham"),
        F.count_if(F.col("label") == 1).alias("n_spam"),
    )
    return counts.where((F.col("n_ham") > 0) & (F.col("n_spam") > 0))
