"""Jobs of the word-count classifier: build, predict, hold-out and k-fold evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions import text as T
from mailsift.operators.count_model import (
    CountHeader,
    CountModel,
    ScoreTerms,
    persist_model,
    score_subjects,
    score_word_lists,
    train_count_model,
)
from mailsift.operators.splits import assign_folds, split_by_percent
from mailsift.operators.subjects import KEY, tokenize, training_subjects
from mailsift.sources.corpus import drop_redeliveries, incoming_columns
from mailsift.sources.model_text import (
    load_count_model_tables,
    save_count_model_tables,
    save_count_model_text,
)

PREDICTION_COLUMNS = ("delivery_id", "subject", "n_tokens", "log_spam", "log_ham", "prediction", "verdict")


@dataclass
class CountBuild:
    """Result of a count build: the stored model, its header and the training report."""

    model: CountModel
    header: CountHeader
    scores: DataFrame
    report: DataFrame


def build_count_model(
    messages: DataFrame,
    model_path: str | None = None,
    percent: int = 100,
    seed: int = 42,
    text_path: str | None = None,
) -> CountBuild:
    """Train the count model on labelled messages and report its training accuracy.

    The training subjects are the marked subjects cut at their first pipe and
    de-noised. With ``percent`` below 100 only a seeded exact share trains
    (the vocabulary still uses every row). With ``model_path`` the header and
    term counts are stored as tables (replacing an earlier model) and read
    back, which also cuts the lineage before scoring; ``text_path`` adds the
    single-file text layout. The report row holds the header, n_train, the
    four outcome counts and train_accuracy; it is measured on the rows that
    trained, as the model was built on them.
    """
    subjects = training_subjects(messages).persist(StorageLevel.MEMORY_AND_DISK)
    if percent < 100:
        subjects = split_by_percent(subjects, KEY, percent, seed).persist(StorageLevel.MEMORY_AND_DISK)
        model = train_count_model(subjects, F.col("in_train"))
        trained = subjects.where("in_train").drop("in_train")
    else:
        model = train_count_model(subjects)
        trained = subjects
    if model_path:
        save_count_model_tables(model, model_path)
        model = load_count_model_tables(messages.sparkSession, model_path)
    else:
        model = persist_model(model)
    header = model.header_values()
    if text_path:
        save_count_model_text(model, text_path, header)
    scores = score_subjects(trained, model, header)
    label, pred = F.col("label"), F.col("prediction")
    counts = scores.agg(
        F.count("*").alias("n_train"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if(label == pred).alias("_correct"),
    )
    report = counts.select(
        F.lit(header.p_ham).cast("double").alias("p_ham"),
        F.lit(header.p_spam).cast("double").alias("p_spam"),
        F.lit(header.spam_types).cast("long").alias("spam_types"),
        F.lit(header.ham_types).cast("long").alias("ham_types"),
        F.lit(header.vocab_size).cast("long").alias("vocab_size"),
        "n_train", "tp", "fn", "fp", "tn",
        F.try_divide(F.col("_correct").cast("double"), F.col("n_train")).alias("train_accuracy"),
    )
    return CountBuild(model, header, scores, report)


def classification_subject(raw: str = "raw") -> Column:
    """The count classifier's subject: first 'Subject:' line, de-noised, lower-cased, trimmed."""
    line = T.first_line_matching(raw, T.FIRST_MARKED_LINE)
    return T.trim_control(T.strip_noise_text(T.marked_subject_text(line)))


def score_classification_subjects(
    rows: DataFrame, model: CountModel, header: CountHeader | None = None, key: Sequence[str] = ("delivery_id",), carry: Sequence[str] = ()
) -> DataFrame:
    """Score rows holding a classification ``subject`` (null when there was no subject line).

    Words are the trimmed, non-empty pieces between single spaces; each is
    looked up exactly. Rows with a null subject keep null scores.
    """
    h = header or model.header_values()
    scored = score_word_lists(
        rows, key, T.classification_words("subject"), model.terms, h,
        carry=("subject", *carry), trim_lookup=False, null_when=F.col("subject").isNull(),
    )
    return scored


def incoming_subjects(incoming_mail: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``delivery_id``, classification ``subject`` and carried columns of each delivery, once.

    The subject is taken from each row before redeliveries are dropped, so
    the de-duplicating shuffle carries a subject line, not a whole message.
    """
    return drop_redeliveries(incoming_columns(incoming_mail).select("delivery_id", classification_subject().alias("subject"), *carry))


def predict_with_counts(
    incoming_mail: DataFrame, model: CountModel, header: CountHeader | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Classify each incoming delivery once with a count model.

    One row per distinct delivery_id; messages without a 'Subject:' line keep
    their row with nulls. ``carry`` names extra columns of the messages
    (such as ``arrived_at`` or ``mailbox``) to keep.
    """
    scored = score_classification_subjects(incoming_subjects(incoming_mail, carry), model, header, carry=carry)
    return scored.select(*PREDICTION_COLUMNS, *carry)


def classify_messages_with_counts(messages: DataFrame, model: CountModel, header: CountHeader | None = None) -> DataFrame:
    """Classify labelled messages as the count predict job classifies incoming mail."""
    rows = messages.select("msg_id", "label", classification_subject().alias("subject"))
    return score_classification_subjects(rows, model, header, key=("msg_id",), carry=("label",))


def train_on_corpus(messages: DataFrame, model_path: str) -> CountBuild:
    """Build the count model from every labelled message (percent 100) and store it."""
    return build_count_model(messages, model_path=model_path)


def holdout_eval_counts(subjects: DataFrame, percent: int = 70, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train on a seeded exact share of the training subjects and score every row.

    Term counts and the header sizes come from the training rows; the
    vocabulary size still counts every row. The subjects are persisted first,
    as the exact split reads them twice. Returns (rows, report), the report
    holding the hold-out accuracy as a fraction.
    """
    subjects = subjects.persist(StorageLevel.MEMORY_AND_DISK)
    split = split_by_percent(subjects, KEY, percent, seed).persist(StorageLevel.MEMORY_AND_DISK)
    model = persist_model(train_count_model(split, F.col("in_train")))
    header = model.header_values()
    scored = score_word_lists(
        split, KEY, T.words("subject"), model.terms, header, carry=("label", "in_train"),
    )
    rows = scored.select(*KEY, "label", "in_train", "log_spam", "log_ham", "prediction")
    test = rows.where(~F.col("in_train"))
    report = test.agg(
        F.count("*").alias("n_test"),
        F.try_divide(F.count_if(F.col("prediction") == F.col("label")).cast("double"), F.count("*")).alias("holdout_accuracy"),
    )
    return rows, report


def kfold_accuracy_counts(subjects: DataFrame, k: int = 5, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """k-fold cross-validation of the count model over the training subjects.

    The models of all folds come from one pass: per trimmed word, the class
    counts of every fold are summed in one aggregation, and the model that
    leaves fold f out is the total minus fold f's share. Scoring is one join
    on (word, fold). Each fold's header is a k-row table, collected.
    Returns (rows, report); the report has each fold's accuracy and the mean.
    """
    subjects = subjects.persist(StorageLevel.MEMORY_AND_DISK)
    folded = assign_folds(subjects, KEY, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    tokens = tokenize(folded, keep=("label", "fold"))
    vocab_size = tokens.select("token").distinct().count()
    trimmed = tokens.withColumn("token", T.trim_control("token"))
    label, fold = F.col("label"), F.col("fold")
    sums = [F.count_if(label == 1).alias("s_all"), F.count_if(label == 0).alias("h_all")]
    for f in range(k):
        sums.append(F.count_if((label == 1) & (fold == f)).alias(f"s_{f}"))
        sums.append(F.count_if((label == 0) & (fold == f)).alias(f"h_{f}"))
    per_word = trimmed.groupBy("token").agg(*sums)
    cells = F.array(*[
        F.struct(
            F.lit(f).alias("fold"),
            (F.col("s_all") - F.col(f"s_{f}")).alias("spam_count"),
            (F.col("h_all") - F.col(f"h_{f}")).alias("ham_count"),
        )
        for f in range(k)
    ])
    fold_terms = per_word.select("token", F.inline(cells)).where((F.col("spam_count") > 0) | (F.col("ham_count") > 0))
    fold_terms = fold_terms.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = fold_terms.groupBy("fold").agg(
        F.count_if(F.col("spam_count") > 0).alias("spam_types"),
        F.count_if(F.col("ham_count") > 0).alias("ham_types"),
    ).collect()
    headers = {}
    for row in sizes:
        total = row["spam_types"] + row["ham_types"]
        headers[row["fold"]] = CountHeader(
            row["ham_types"] / total if total else None,
            row["spam_types"] / total if total else None,
            row["spam_types"], row["ham_types"], vocab_size,
        )

    def per_fold(value):
        expr = F.lit(None).cast("double")
        for f in range(k):
            h = headers.get(f, CountHeader(None, None, 0, 0, vocab_size))
            expr = F.when(F.col("fold") == f, F.lit(value(h)).cast("double")).otherwise(expr)
        return expr

    params = ScoreTerms(
        per_fold(lambda h: h.log_prior(True)), per_fold(lambda h: h.log_prior(False)),
        per_fold(lambda h: h.log_denominator(True)), per_fold(lambda h: h.log_denominator(False)),
    )
    scored = score_word_lists(
        folded, KEY, T.words("subject"), fold_terms, params, carry=("label",), model_key=("fold",),
    )
    rows = scored.select(*KEY, "fold", "label", "log_spam", "log_ham", "prediction")
    per = rows.groupBy("fold").agg(
        F.count("*").alias("n"),
        F.try_divide(F.count_if(F.col("prediction") == F.col("label")).cast("double"), F.count("*")).alias("accuracy"),
    )
    return rows, per.withColumn("mean_accuracy", F.avg("accuracy").over(Window.partitionBy()))  # k rows
