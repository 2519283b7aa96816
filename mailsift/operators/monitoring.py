"""Reports on incoming mail, verdicts and the models' behaviour over time."""

from __future__ import annotations

import base64
import binascii
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions import text as T
from mailsift.operators.ranks import exact_percentiles

HOUR_MICROS = 3_600_000_000


def utc_hour(ts: Column | str) -> Column:
    """The start of a timestamp's full UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(T.col(ts)) / F.lit(HOUR_MICROS)) * HOUR_MICROS)


def verdict_latency(deliveries: DataFrame, writes: DataFrame) -> DataFrame:
    """Per hour of arrival, how long verdicts took: the median, 95th percentile and maximum in seconds.

    ``deliveries`` has one row per delivery. A delivery's verdict is its earliest write with a
    time; ``n_timed`` counts the deliveries that have one. Percentiles are lags that occur.
    """
    first = writes.where("written_at is not null").groupBy("delivery_id").agg(F.min("written_at").alias("written_at"))
    timed = deliveries.select("delivery_id", "arrived_at").join(first, "delivery_id", "left")
    lags = timed.select(utc_hour("arrived_at").alias("hour"), (F.unix_micros("written_at") - F.unix_micros("arrived_at")).alias("lag"))
    hours = lags.groupBy("hour").agg(F.count("*").alias("n_messages"), F.count("lag").alias("n_timed"), F.max("lag").alias("max"))
    # Lags are first counted by the second or so (2 ** 20 microseconds), then exactly.
    found = exact_percentiles(lags, "hour", "lag", (50, 95), open_bits=(20, 0)).groupBy("hour").agg(*(F.max(F.when(F.col("percent") == p, F.col("lag"))).alias(f"p{p}") for p in (50, 95)))
    seconds = [(F.col(c) / F.lit(1_000_000.0)).alias(f"{c}_lag") for c in ("p50", "p95", "max")]
    return hours.join(found, "hour", "left").select("hour", "n_messages", "n_timed", *seconds)


def campaigns(deliveries: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Runs of two or more messages with the same subject, none longer after the last than the gap.

    ``deliveries`` has one row per delivery with subject, arrived_at and mailbox. Messages are
    first summed up per subject and hour, as those of one hour are always in the same run.
    Only these sums are put in order, so a subject in a third of the mail has few rows to sort.
    """
    named = deliveries.where("subject is not null").withColumn("hour", utc_hour("arrived_at"))
    hours = named.groupBy("subject", "hour").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy("subject").orderBy("hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(pause.isNull() | (pause > max_gap_hours * HOUR_MICROS), F.col("first"))
    runs = hours.withColumn("begins", begins).withColumn("started_at", F.last("begins", ignorenulls=True).over(in_order))
    boxes = named.select("subject", "hour", "mailbox").distinct().join(runs.select("subject", "hour", "started_at"), ["subject", "hour"])
    reached = boxes.groupBy("subject", "started_at").agg(F.count_distinct("mailbox").alias("n_mailboxes"))
    found = runs.groupBy("subject", "started_at").agg(F.max("last").alias("ended_at"), F.sum("n").alias("n_messages")).where("n_messages > 1")
    return found.join(reached, ["subject", "started_at"]).select("subject", "started_at", "ended_at", "n_messages", "n_mailboxes")


def roc_curve(scores: DataFrame) -> DataFrame:
    """For each distinct margin (log_spam - log_ham), what flagging it and all higher ones catches.

    ``scores`` has label, log_spam and log_ham. Running totals are taken inside ranges of one
    unit of margin; the totals of the ranges above are added, a row per range.
    """
    gap = F.col("log_spam") - F.col("log_ham")
    margins = scores.select("label", F.round(gap, 6).alias("margin")).where(F.col("margin").isNotNull() & ~F.isnan("margin") & (F.abs("margin") != float("inf")))
    counts = margins.groupBy((F.col("margin") + 0.0).alias("margin")).agg(F.count_if(F.col("label") == 1).alias("s"), F.count_if(F.col("label") == 0).alias("h"))
    ranged = counts.withColumn("range", F.floor("margin"))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    totals = ranged.groupBy("range").agg(F.sum("s").alias("rs"), F.sum("h").alias("rh")).select(
        "range", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("rs", "rh")), *(F.sum(c).over(all_rows).alias(f"{c}_all") for c in ("rs", "rh"))
    )
    so_far = Window.partitionBy("range").orderBy(F.desc("margin"))
    curve = ranged.select("range", "margin", F.sum("s").over(so_far).alias("s"), F.sum("h").over(so_far).alias("h")).join(totals, "range")
    tp, fp = F.col("s") + F.col("rs_above"), F.col("h") + F.col("rh_above")
    return curve.select("margin", tp.alias("tp"), fp.alias("fp"), F.try_divide(tp.cast("double"), "rs_all").alias("recall"), F.try_divide(fp.cast("double"), "rh_all").alias("false_alarm"))


ENCODED_WORD = re.compile(r"=\?([^?\s]+)\?([bBqQ])\?([^?\s]*)\?=")
CHARSETS = {"utf-8": "utf-8", "us-ascii": "ascii", "iso-8859-1": "latin-1"}


def _decoded(word: re.Match[str]) -> str | None:
    """The text of an encoded word; None if its charset is unknown or its text malformed."""
    charset, kind, text = CHARSETS.get(word[1].lower()), word[2].lower(), word[3]
    if charset is None or not text.isascii():
        return None
    if kind == "b":
        try:
            data = base64.b64decode(text, validate=True)
        except binascii.Error:
            return None
    else:
        if re.search("=(?![0-9A-Fa-f]{2})", text):
            return None
        data = re.sub(rb"=([0-9A-Fa-f]{2})", lambda m: bytes([int(m[1], 16)]), text.replace("_", " ").encode())
    if charset != "utf-8":
        return data.decode(charset, "replace")
    # Each byte outside a valid sequence is replaced by itself.
    return re.sub("[\udc80-\udcff]", "�", data.decode("utf-8", "surrogateescape"))


def decode_encoded_words(field: str) -> str:
    """A header field with its encoded words decoded; blanks between two of them vanish."""
    parts, last, after_word = [], 0, False
    for word in ENCODED_WORD.finditer(field):
        text = _decoded(word)
        if text is None:
            continue
        between = field[last : word.start()]
        parts += ["" if after_word and not between.strip(" \t") else between, text]
        last, after_word = word.end(), True
    return "".join(parts) + field[last:]


def header_subjects(messages: DataFrame) -> DataFrame:
    """The subject field of each message's header, unfolded and decoded; null without one.

    Fields are cut out by Spark; only those that hold an encoded word are decoded in Python.
    """
    lines = T.split_lines("raw")
    cut = messages.select("msg_id", "label", lines.alias("lines"))
    end = F.array_position("lines", F.lit(""))
    cut = cut.select("msg_id", "label", F.when(end > 0, F.slice("lines", F.lit(1), (end - 1).cast("int"))).otherwise(F.col("lines")).alias("header"))
    at = F.array_position(F.transform("header", lambda line: F.lower(F.substring(line, 1, 8)) == "subject:"), F.lit(True)).cast("int")
    cut = cut.withColumn("at", at).withColumn("rest", F.slice("header", F.col("at") + 1, F.size("header")))
    stop = F.array_position(F.transform("rest", lambda line: line.rlike(r"\A[ \t]")), F.lit(False)).cast("int")
    folded = F.when(stop > 0, F.slice("rest", F.lit(1), stop - 1)).otherwise(F.col("rest"))
    field = F.when(F.col("at") > 0, F.concat(F.substring(F.get("header", F.col("at") - 1), 9, 1 << 30), F.array_join(folded, "")))

    @F.pandas_udf("string")
    def decode(fields: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in fields:
            yield some.map(decode_encoded_words, na_action="ignore")

    found = cut.select("msg_id", "label", field.alias("field")).withColumn("encoded", F.when(F.col("field").contains("=?"), F.col("field")))
    return found.select("msg_id", "label", F.btrim(F.coalesce(decode("encoded"), "field"), F.lit(" \t")).alias("subject"))
