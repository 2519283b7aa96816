"""Labelled corpus and incoming mail as message DataFrames.

A *message* row is ``(msg_id string, raw string, label int)``: the raw text of
one mail file decoded as UTF-8 (invalid bytes become U+FFFD) and its class,
spam = 1 and ham = 0. Incoming mail has a null label.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import decode_utf8
from mailsift.sources.storage import empty_files

SPAM, HAM = 1, 0
MESSAGE_COLUMNS = ("msg_id", "raw", "label")


def entry_kind(is_dir: Column, name: Column, content: Column) -> Column:
    """Why a listing entry is or is not read as a message.

    'subfolder' for sub-folders, 'hidden' for names starting with '.' or '_'
    (sync state and temporary files), 'empty' for null or zero-length content,
    else 'message'. The first matching reason wins.
    """
    return (
        F.when(is_dir, F.lit("subfolder"))
        .when(name.startswith(".") | name.startswith("_"), F.lit("hidden"))
        .when(content.isNull() | (F.octet_length(content) == 0), F.lit("empty"))
        .otherwise(F.lit("message"))
    )


def _folder_label(path: Column, mail_class: Column, ham_paths, spam_paths) -> Column:
    if ham_paths is None and spam_paths is None:
        return F.when(mail_class == "spam", F.lit(SPAM)).when(mail_class == "ham", F.lit(HAM))
    ham = [p.rstrip("/") for p in (ham_paths or [])]
    spam = [p.rstrip("/") for p in (spam_paths or [])]
    both = set(ham) & set(spam)
    if both:
        raise ValueError(f"folders given as both ham and spam: {sorted(both)}")
    return F.when(path.isin(spam), F.lit(SPAM)).when(path.isin(ham), F.lit(HAM))


def corpus_entries(
    mail_files: DataFrame,
    corpus_dirs: DataFrame,
    ham_paths: Iterable[str] | None = None,
    spam_paths: Iterable[str] | None = None,
) -> DataFrame:
    """Every listing entry of the chosen folders with its folder, label and kind.

    Columns: file_id, path, mail_class, name, msg_id, label, kind, content,
    modified_at, owner. With no folders given, every ham and spam folder of
    ``corpus_dirs`` is chosen. The folder table is a small dimension; Spark
    broadcasts it by its size estimate.
    """
    ham_paths = list(ham_paths) if ham_paths is not None else None
    spam_paths = list(spam_paths) if spam_paths is not None else None
    dirs = corpus_dirs.select(
        "dir_id", "path", "mail_class",
        _folder_label(F.col("path"), F.col("mail_class"), ham_paths, spam_paths).cast("int").alias("label"),
    ).where(F.col("label").isNotNull())
    files = mail_files.select("file_id", "dir_id", "name", "is_dir", "content", "modified_at", "owner")
    joined = files.join(dirs, "dir_id")
    return joined.select(
        "file_id", "path", "mail_class", "name",
        F.concat(F.col("path"), F.lit("/"), F.col("name")).alias("msg_id"),
        "label",
        entry_kind(F.col("is_dir"), F.col("name"), F.col("content")).alias("kind"),
        "content", "modified_at", "owner",
    )


def message_candidates(mail_files: DataFrame) -> DataFrame:
    """Listing rows that can be messages: not sub-folders, with content.

    Applied before anything else, so the Parquet reader (batch or stream)
    gets both conditions as pushed filters and can skip the other entries.
    """
    return mail_files.where(~F.col("is_dir") & F.col("content").isNotNull())


def labeled_messages_with_content(
    mail_files: DataFrame,
    corpus_dirs: DataFrame,
    ham_paths: Iterable[str] | None = None,
    spam_paths: Iterable[str] | None = None,
) -> DataFrame:
    """Messages with their folder path and original bytes kept alongside."""
    entries = corpus_entries(message_candidates(mail_files), corpus_dirs, ham_paths, spam_paths)
    return entries.where(F.col("kind") == "message").select(
        "msg_id", decode_utf8("content").alias("raw"), "label", "path", "content", "file_id"
    )


def scan_labeled_mail(
    mail_files: DataFrame,
    corpus_dirs: DataFrame,
    ham_paths: Iterable[str] | None = None,
    spam_paths: Iterable[str] | None = None,
) -> DataFrame:
    """One message row per readable file of the ham and spam folders.

    Sub-folders, names starting with '.' or '_' and empty files are skipped;
    files with equal bytes stay separate rows, also across classes.
    """
    return labeled_messages_with_content(mail_files, corpus_dirs, ham_paths, spam_paths).select(
        *MESSAGE_COLUMNS
    )


def union_classes(spam: DataFrame, ham: DataFrame) -> DataFrame:
    """Tag each side with its label (spam 1, ham 0) and concatenate, keeping duplicates."""
    return spam.withColumn("label", F.lit(SPAM).cast("int")).unionByName(
        ham.withColumn("label", F.lit(HAM).cast("int")), allowMissingColumns=True
    )


def scan_corpus_folders(spark: SparkSession, ham_dirs: Iterable[str], spam_dirs: Iterable[str]) -> DataFrame:
    """Messages read straight from class folders on any Hadoop-compatible store.

    Each folder is read non-recursively with the ``binaryFile`` source; Spark's
    listing skips names starting with '.' or '_', sub-folder contents are left
    out and empty files are dropped. ``msg_id`` is the file's full path. A folder
    without files gives no messages; one that doesn't exist is an error.
    """
    sides = []
    for folders in (spam_dirs, ham_dirs):
        frames = [_read_folder(spark, folder.rstrip("/")) for folder in folders]
        side = frames[0] if frames else None
        for frame in frames[1:]:
            side = side.unionByName(frame)
        sides.append(side)
    spam, ham = sides
    if spam is None and ham is None:
        raise ValueError("no corpus folders given")
    if spam is None:
        return ham.withColumn("label", F.lit(HAM).cast("int"))
    if ham is None:
        return spam.withColumn("label", F.lit(SPAM).cast("int"))
    return union_classes(spam, ham)


_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"


def _path_part(path: str) -> str:
    """A path without its scheme and with one leading slash: 'file:///a/b' -> '/a/b'."""
    bare = re.sub(_SCHEME, "", path)
    return "/" + bare.lstrip("/") if bare.startswith("/") else bare


def _read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly inside one folder; entries of its sub-folders are left out."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    name = F.substring_index(F.col("path"), "/", -1)
    parent = F.expr("substring(path, 1, length(path) - length(substring_index(path, '/', -1)) - 1)")
    parent_part = F.regexp_replace(F.regexp_replace(parent, _SCHEME, ""), r"\A/+", "/")
    return (
        files.where((parent_part == F.lit(_path_part(folder))) & (F.col("length") > 0) & ~name.startswith(".") & ~name.startswith("_"))
        .select(F.col("path").alias("msg_id"), decode_utf8("content").alias("raw"))
    )


def incoming_columns(incoming_mail: DataFrame) -> DataFrame:
    """Incoming deliveries as messages, before redeliveries are dropped.

    ``mailbox`` is trimmed of surrounding spaces and lower-cased.
    """
    return incoming_mail.select(
        "delivery_id",
        F.col("delivery_id").cast("string").alias("msg_id"),
        decode_utf8("content").alias("raw"),
        F.lit(None).cast("int").alias("label"),
        F.lower(F.trim(F.col("mailbox"))).alias("mailbox"),
        "arrived_at",
    )


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """One row per delivery_id; rows sharing a delivery_id are identical copies.

    Equal rows are dropped as a whole, so all columns are grouping keys and the
    aggregation hashes them. Each map task drops its local repeats first.
    """
    return df.distinct()


def scan_messages(incoming_mail: DataFrame) -> DataFrame:
    """Incoming deliveries to classify, one row per distinct delivery.

    Rows carry whole messages, so they are dealt by delivery_id first: one
    shuffle and one sort, and no message is a grouping key.
    """
    return incoming_columns(incoming_mail).repartition("delivery_id").dropDuplicates(["delivery_id"])


def scan_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Mail to classify from a file, folder or glob; ``msg_id`` is the file path.

    Empty files keep their row: they are mail without a subject.
    """
    files = spark.read.format("binaryFile").load(path).select("path", decode_utf8("content").alias("raw"))
    empty = spark.createDataFrame([(name, "") for name in empty_files(spark, path)], "path string, raw string")
    return files.unionByName(empty).select(F.col("path").alias("msg_id"), "raw", F.lit(None).cast("int").alias("label"))
