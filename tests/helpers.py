"""Builders for small hand-made inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "msg_id string, raw string, label int"


def messages(spark: SparkSession, rows: list[tuple[str, str, int | None]]) -> DataFrame:
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def subject_messages(spark: SparkSession, labelled_subjects: list[tuple[int, str]]) -> DataFrame:
    """One message per subject, each 'Subject: <text>' with a made-up header line before it."""
    rows = [(f"/corpus/m{i}", f"From: someone@example.test\nSubject: {text}\n\nbody", label) for i, (label, text) in enumerate(labelled_subjects)]
    return messages(spark, rows)


def incoming(spark: SparkSession, raws: list[str | None]) -> DataFrame:
    """Incoming deliveries with the given raw texts, in the stored table's layout."""
    import datetime as dt

    rows = [
        (i, "box@corp.example", dt.datetime(2026, 7, 1, 12, 0) + dt.timedelta(minutes=i), None if r is None else bytearray(r.encode("utf-8")))
        for i, r in enumerate(raws)
    ]
    return spark.createDataFrame(rows, "delivery_id bigint, mailbox string, arrived_at timestamp, content binary")


def java_string_hash(s: str) -> int:
    """The classic 32-bit string hash over UTF-16 code units, signed."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        unit = (data[i] << 8) | data[i + 1]
        h = (h * 31 + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


# The five-message corpus: (label, subject); spam = 1, ham = 0.
FIVE = [
    (1, "Win money now!"),
    (1, "FREE money, free prize"),
    (0, "Lunch meeting today"),
    (0, "Re: meeting notes"),
    (0, "Money for lunch?"),
]
