"""The hashed-feature classifier: bucketed features, multinomial fit and scoring.

A term goes to bucket ``hash(term) mod num_features`` (the classic 32-bit
string hash, made non-negative). Multinomial naive Bayes with smoothing a,
N(c) rows of class c, K classes present, f(b,c) the summed term frequency of
bucket b in class c and D buckets:

    log_prior(c)   = ln((N(c) + a) / (N + K*a))
    log_theta(b,c) = ln((f(b,c) + a) / (sum over b of f(b,c) + D*a))
    log score      = log_prior(c) + sum over buckets of tf(b) * log_theta(b,c)

A fitted model has K * D rows, a bound fixed by the feature count and not by
the data, so it is collected once and scored as literal arrays inside each
row: prediction needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions import text as T

DEFAULT_NUM_FEATURES = 100
MODEL_COLUMNS = ("label", "bucket", "log_prior", "log_theta")


def hash_subjects(subjects: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Each whole subject as one term: one bucket per subject, tf = 1."""
    return subjects.select(
        "subject", "label", T.hash_bucket("subject", num_features).alias("bucket"), F.lit(1).cast("long").alias("tf")
    )


def hash_tokens(subjects: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, key: Sequence[str] = ("subject",)) -> DataFrame:
    """Hashed term frequencies of a subject's words (split as the count tokenizer splits).

    One row per key and bucket holding at least one word. The count is
    aggregated partially on each map task, so the shuffle carries one row per
    key and bucket, not one per word.
    """
    keep = [c for c in ("label",) if c not in key]
    words = subjects.select(*key, *keep, F.explode(T.words("subject")).alias("word"))
    bucketed = words.select(*key, *keep, T.hash_bucket("word", num_features).alias("bucket"))
    return bucketed.groupBy(*key, *keep, "bucket").agg(F.count("*").alias("tf"))


def fit_multinomial(
    features: DataFrame,
    rows: DataFrame,
    smoothing: float = 1.0,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Fit multinomial naive Bayes from sparse ``(label, bucket, tf)`` features.

    ``rows`` holds one row per example with its label, so examples without
    any feature still count in N(c). Returns (label, bucket, log_prior,
    log_theta) for every label present and every bucket; the label table and
    the model are bounded by the number of classes times ``num_features``.
    """
    a = float(smoothing)
    per_label = rows.groupBy("label").agg(F.count("*").alias("n_rows"))
    freq = features.groupBy("label", "bucket").agg(F.sum("tf").alias("f"))
    totals = freq.groupBy("label").agg(F.sum("f").alias("f_total"))
    everything = Window.partitionBy()
    labels = per_label.join(totals, "label", "left").select(
        "label",
        "n_rows",
        F.coalesce("f_total", F.lit(0)).alias("f_total"),
        F.sum("n_rows").over(everything).alias("n_all"),
        F.count("*").over(everything).alias("k"),
    )
    grid = labels.select(
        "label", "n_rows", "f_total", "n_all", "k", F.explode(F.sequence(F.lit(0), F.lit(num_features - 1))).alias("bucket")
    )
    model = grid.join(freq, ["label", "bucket"], "left").select(
        F.col("label").cast("int").alias("label"),
        F.col("bucket").cast("int").alias("bucket"),
        F.log((F.col("n_rows") + a) / (F.col("n_all") + F.col("k") * a)).alias("log_prior"),
        F.log((F.coalesce("f", F.lit(0)) + a) / (F.col("f_total") + num_features * a)).alias("log_theta"),
    )
    return model


@dataclass
class HashedModel:
    """A fitted hashed model as (label, bucket, log_prior, log_theta) rows."""

    table: DataFrame
    num_features: int = DEFAULT_NUM_FEATURES
    _arrays: tuple[dict[int, float], dict[int, list[float]]] | None = field(default=None, repr=False, compare=False)

    def arrays(self) -> tuple[dict[int, float], dict[int, list[float]]]:
        """Priors and per-label theta arrays (bucket 0 first), collected once and kept.

        A model has a row for each label and bucket, so its size is set by the
        number of features. A table that differs from that is refused before
        anything is collected.
        """
        if self._arrays is not None:
            return self._arrays
        outside = F.col("label").isNull() | ~F.col("label").isin(0, 1) | ~F.col("bucket").between(0, self.num_features - 1)
        n, labels, odd = self.table.agg(F.count(F.lit(1)), F.count_distinct("label"), F.count_if(outside)).first()
        if n != labels * self.num_features or odd:
            raise ValueError(f"a hashed model has {self.num_features} rows for each of the labels 0 and 1; this one has {n} for {labels}")
        rows = self.table.select(*MODEL_COLUMNS).collect()
        priors: dict[int, float] = {}
        theta: dict[int, list[float]] = {}
        for row in rows:
            priors[int(row["label"])] = float(row["log_prior"])
            theta.setdefault(int(row["label"]), [float("nan")] * self.num_features)[int(row["bucket"])] = float(row["log_theta"])
        self._arrays = (priors, theta)
        return self._arrays


def _class_score(prior: float | None, theta: list[float] | None, buckets: Column, tfs: Column | None) -> Column:
    if prior is None or theta is None:
        return F.lit(float("-inf"))
    weights = F.array(*[F.lit(v) for v in theta])
    if tfs is None:
        terms = F.transform(buckets, lambda b: F.get(weights, b))
    else:
        terms = F.zip_with(buckets, tfs, lambda b, t: F.get(weights, b) * t)
    return F.lit(prior) + F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def score_buckets(buckets: Column, model: HashedModel, tfs: Column | None = None) -> tuple[Column, Column]:
    """(log_spam, log_ham) of an array of buckets (one per word, or with term frequencies).

    A class the model lacks scores minus infinity, so a model fitted on one
    class always predicts it.
    """
    priors, theta = model.arrays()
    log_spam = _class_score(priors.get(1), theta.get(1), buckets, tfs)
    log_ham = _class_score(priors.get(0), theta.get(0), buckets, tfs)
    return log_spam, log_ham


def word_buckets(subject: Column | str, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """The bucket of each word of a subject, empty words included."""
    return F.transform(T.words(subject), lambda w: T.hash_bucket(w, num_features))


def predict_from_buckets(df: DataFrame, buckets: Column, model: HashedModel, null_when: Column | None = None) -> DataFrame:
    """Add log_spam, log_ham and prediction (ties ham) computed from a bucket array column."""
    with_b = df.withColumn("_buckets", buckets)
    log_spam, log_ham = score_buckets(F.col("_buckets"), model)
    out = with_b.withColumn("log_spam", log_spam).withColumn("log_ham", log_ham).drop("_buckets")
    pred = F.when(F.col("log_spam") > F.col("log_ham"), 1).otherwise(0).cast("int")
    if null_when is not None:
        out = out.withColumn("log_spam", F.when(null_when, F.lit(None)).otherwise(F.col("log_spam")))
        out = out.withColumn("log_ham", F.when(null_when, F.lit(None)).otherwise(F.col("log_ham")))
        pred = F.when(null_when, F.lit(None)).otherwise(pred).cast("int")
    return out.withColumn("prediction", pred)


def predict_multinomial(subjects: DataFrame, model: HashedModel) -> DataFrame:
    """Score each subject from the hashed buckets of its words, keeping its true label."""
    scored = predict_from_buckets(subjects, word_buckets("subject", model.num_features), model)
    return scored.select("subject", "label", "log_spam", "log_ham", "prediction")


def bucket_collision_census(subjects: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Per bucket: distinct words hashed there and the spam and ham occurrences it gets.

    Words are first counted per (word, bucket) with partial aggregation, then
    folded to buckets, so the shuffle carries one row per distinct word.
    """
    words = subjects.select("label", F.explode(T.words("subject")).alias("word"))
    per_word = words.groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("spam_tf"),
        F.count_if(F.col("label") == 0).alias("ham_tf"),
    ).withColumn("bucket", T.hash_bucket("word", num_features))
    per_bucket = per_word.groupBy("bucket").agg(
        F.count("*").alias("n_words"), F.sum("spam_tf").alias("spam_tf"), F.sum("ham_tf").alias("ham_tf")
    )
    spark = subjects.sparkSession
    all_buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return all_buckets.join(per_bucket, "bucket", "left").select(
        "bucket",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("spam_tf", F.lit(0)).cast("long").alias("spam_tf"),
        F.coalesce("ham_tf", F.lit(0)).cast("long").alias("ham_tf"),
    )
