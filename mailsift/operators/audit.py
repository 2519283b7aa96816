"""Corpus checks: listing audit, byte-identical copies and unusable messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import text as T


def corpus_listing_audit(entries: DataFrame) -> DataFrame:
    """Per folder: entries, and how many are sub-folders, hidden, empty or messages.

    ``entries`` are listing rows with their folder and kind (see
    ``sources.corpus.corpus_entries``). One partial aggregation per folder.
    """
    kind = F.col("kind")
    message = kind == "message"
    return entries.groupBy("path", "mail_class").agg(
        F.count("*").alias("n_entries"),
        F.count_if(kind == "subfolder").alias("n_subfolders"),
        F.count_if(kind == "hidden").alias("n_hidden"),
        F.count_if(kind == "empty").alias("n_empty"),
        F.count_if(message).alias("n_messages"),
        F.count_if(message & ~T.is_valid_utf8("content")).alias("n_invalid_utf8"),
        F.coalesce(F.sum(F.when(message, F.octet_length("content"))), F.lit(0)).cast("long").alias("bytes"),
    )


def owner_report(entries: DataFrame) -> DataFrame:
    """Per owner of corpus entries: messages read per class and the spam share.

    Feed accounts can drop a large, skewed share of the corpus into one class;
    partial aggregation keeps such an owner to one row per map task.
    """
    message = F.col("kind") == "message"
    per_owner = entries.groupBy("owner").agg(
        F.count("*").alias("n_entries"),
        F.count_if(message).alias("n_messages"),
        F.count_if(message & (F.col("label") == 1)).alias("n_spam"),
        F.count_if(message & (F.col("label") == 0)).alias("n_ham"),
    )
    return per_owner.withColumn("spam_share", F.try_divide(F.col("n_spam").cast("double"), F.col("n_messages")))


def duplicate_groups(messages: DataFrame) -> DataFrame:
    """Sets of two or more messages with identical bytes.

    Messages are grouped by the SHA-256 digest and length of their bytes,
    computed where the file is read, so the shuffle carries 32-byte digests
    instead of whole files. Returns msg_id (smallest), n_copies, n_ham,
    n_spam and msg_ids (ascending).
    """
    keyed = messages.select(
        "msg_id", "label", F.sha2(F.col("content"), 256).alias("_digest"), F.octet_length("content").alias("_len")
    )
    groups = keyed.groupBy("_digest", "_len").agg(
        F.min("msg_id").alias("msg_id"),
        F.count("*").alias("n_copies"),
        F.count_if(F.col("label") == 0).alias("n_ham"),
        F.count_if(F.col("label") == 1).alias("n_spam"),
        F.array_sort(F.collect_list("msg_id")).alias("msg_ids"),
    )
    return groups.where(F.col("n_copies") >= 2).select("msg_id", "n_copies", "n_ham", "n_spam", "msg_ids")


def duplicate_members(messages: DataFrame) -> DataFrame:
    """Long form of the copies: one row per message that has a byte-identical twin.

    ``group_id`` is the smallest msg_id of its set. Unlike ``duplicate_groups``
    this never gathers a set into one row, so it scales to sets of any size.
    """
    keyed = messages.select(
        "msg_id", "label", F.sha2(F.col("content"), 256).alias("_digest"), F.octet_length("content").alias("_len")
    ).persist()  # read by both sides of the join; digests are small
    sets = keyed.groupBy("_digest", "_len").agg(F.min("msg_id").alias("group_id"), F.count("*").alias("n_copies"))
    return keyed.join(sets.where(F.col("n_copies") >= 2), ["_digest", "_len"]).select("group_id", "msg_id", "label", "n_copies")


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """One row per message and reason it cannot train cleanly.

    Reasons: 'invalid_utf8', 'no_marked_subject', 'no_training_subject' (it
    has marked subjects but all are pipes only) and 'no_leading_subject'.
    Decided inside each message row with array functions; no shuffle.
    ``messages`` must carry the original ``content`` bytes.
    """
    lines = T.split_lines("raw")
    marked = F.transform(F.filter(lines, T.has_marker), T.marked_subject_text)
    reasons = F.array(
        F.when(~T.is_valid_utf8("content"), F.lit("invalid_utf8")),
        F.when(F.size(marked) == 0, F.lit("no_marked_subject")),
        F.when((F.size(marked) > 0) & ~F.exists(marked, T.has_field), F.lit("no_training_subject")),
        F.when(~F.exists(lines, T.is_leading_subject_line), F.lit("no_leading_subject")),
    )
    return messages.select(
        "msg_id", "label", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")
    )
