"""Jobs of the hashed-feature classifier: build, predict and word-unit variants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import text as T
from mailsift.operators.count_model import verdict
from mailsift.operators.hashed_model import (
    DEFAULT_NUM_FEATURES,
    HashedModel,
    fit_multinomial,
    hash_subjects,
    predict_from_buckets,
    word_buckets,
)
from mailsift.operators.splits import split_by_weights
from mailsift.operators.subjects import dedup_subjects, hashed_subjects
from mailsift.sources.corpus import drop_redeliveries, incoming_columns
from mailsift.sources.hashed_store import save_hashed_model
from mailsift.sources.sinks import write_subjects

PREDICTION_COLUMNS = ("delivery_id", "subject", "log_spam", "log_ham", "prediction", "verdict")


def deduplicated_subjects(messages: DataFrame) -> DataFrame:
    """The hashed build's cleaned subjects, one row per distinct subject, ham winning."""
    return dedup_subjects(hashed_subjects(messages))


def fit_word_model(subjects: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, smoothing: float = 1.0) -> HashedModel:
    """Multinomial model over the hashed words of the given (subject, label) rows.

    The subjects feed both the features and the per-label row counts, so
    they are persisted; the fitted table (labels x num_features rows) is kept
    too, as it is read for scoring and for saving.
    """
    subjects = subjects.persist(StorageLevel.MEMORY_AND_DISK)
    # The fit adds up frequencies per label and bucket; adding them up per subject first would only cost a shuffle.
    features = subjects.select("label", F.explode(word_buckets("subject", num_features)).alias("bucket"), F.lit(1).alias("tf"))
    table = fit_multinomial(features, subjects, smoothing, num_features)
    return HashedModel(table.persist(StorageLevel.MEMORY_AND_DISK), num_features)


def fit_subject_model(subjects: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, smoothing: float = 1.0) -> HashedModel:
    """Multinomial model with each whole subject as one hashed term (tf 1)."""
    subjects = subjects.persist(StorageLevel.MEMORY_AND_DISK)
    features = hash_subjects(subjects, num_features)
    table = fit_multinomial(features, subjects, smoothing, num_features)
    return HashedModel(table.persist(StorageLevel.MEMORY_AND_DISK), num_features)


@dataclass
class HashedBuild:
    """Result of a hashed build: the model, per-subject rows and the report."""

    model: HashedModel
    rows: DataFrame
    report: DataFrame
    folder_counts: DataFrame


def build_hashed_model(
    messages: DataFrame,
    model_path: str | None = None,
    subjects_path: str | None = None,
    unit: str = "subject",
    weights: Sequence[float] = (0.6, 0.4),
    seed: int = 42,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> HashedBuild:
    """De-duplicate subjects, fit on a seeded ~60% and report hold-out accuracy.

    ``unit='subject'`` hashes each whole subject as one term, in training and
    in scoring; ``unit='word'`` uses the hashed words of each subject, which
    gives a usable classifier. The subjects are exported when
    ``subjects_path`` is given, and the model is saved in the library layout
    when ``model_path`` is given (failing if it exists). Rows: subject,
    label, [bucket,] in_train, log_spam, log_ham, prediction.
    """
    if unit not in ("subject", "word"):
        raise ValueError("unit must be 'subject' or 'word'")
    dedup = deduplicated_subjects(messages).persist(StorageLevel.MEMORY_AND_DISK)
    if subjects_path:
        write_subjects(dedup, subjects_path)
    split = split_by_weights(dedup, ["subject"], weights, seed)
    train = split.where("in_train")
    if unit == "subject":
        model = fit_subject_model(train, num_features)
        with_bucket = split.withColumn("bucket", T.hash_bucket("subject", num_features))
        rows = predict_from_buckets(with_bucket, F.array(F.col("bucket")), model)
        rows = rows.select("subject", "label", "bucket", "in_train", "log_spam", "log_ham", "prediction")
    else:
        model = fit_word_model(train, num_features)
        rows = predict_from_buckets(split, word_buckets("subject", num_features), model)
        rows = rows.select("subject", "label", "in_train", "log_spam", "log_ham", "prediction")
    if model_path:
        save_hashed_model(model, model_path)
    test = rows.where(~F.col("in_train"))
    report = test.agg(
        F.count("*").alias("n_test"),
        F.try_divide(F.count_if(F.col("prediction") == F.col("label")).cast("double"), F.count("*")).alias("holdout_accuracy"),
    )
    return HashedBuild(model, rows, report, messages_per_folder(messages))


def messages_per_folder(messages: DataFrame) -> DataFrame:
    """Messages read per folder (the part of msg_id before its last '/') and label."""
    folder = F.regexp_extract("msg_id", r"\A(.*)/[^/]*\z", 1)
    return messages.groupBy(folder.alias("folder"), "label").agg(F.count("*").alias("n_files"))


def folder_file_counts(entries: DataFrame) -> DataFrame:
    """Per corpus folder: entries listed and files read as messages."""
    return entries.groupBy("path", "mail_class").agg(
        F.count("*").alias("n_entries"), F.count_if(F.col("kind") == "message").alias("n_files_read")
    )


def hashed_classification_subject(raw: str = "raw") -> Column:
    """The hashed classifier's subject: first matching line, 'Subject: ' deleted, alphanumeric only."""
    line = T.first_line_matching(raw, T.FIRST_LEADING_LINE)
    return T.alphanumeric_only(T.leading_subject_text(line))


def classify_rows_with_hashes(rows: DataFrame, model: HashedModel) -> DataFrame:
    """Score rows holding a hashed ``subject`` from its word buckets; null subject stays unscored."""
    scored = predict_from_buckets(
        rows, word_buckets("subject", model.num_features), model, null_when=F.col("subject").isNull()
    )
    return scored.withColumn("verdict", verdict(F.col("prediction")))


def predict_with_hashes(incoming_mail: DataFrame, model: HashedModel) -> DataFrame:
    """Classify each incoming delivery once from the hashed words of its first subject.

    The subject is cut from each row before redeliveries are dropped; the
    scoring itself is a per-row expression over the model's literal arrays,
    so the only shuffle is the de-duplication.
    """
    msgs = incoming_columns(incoming_mail).select("delivery_id", hashed_classification_subject().alias("subject"))
    msgs = drop_redeliveries(msgs)
    return classify_rows_with_hashes(msgs, model).select(*PREDICTION_COLUMNS)


def classify_messages_with_hashes(messages: DataFrame, model: HashedModel) -> DataFrame:
    """Classify labelled messages as the hashed predict job classifies incoming mail."""
    rows = messages.select("msg_id", "label", hashed_classification_subject().alias("subject"))
    return classify_rows_with_hashes(rows, model)
