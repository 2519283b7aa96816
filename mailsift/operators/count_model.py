"""The word-count classifier: counts, vocabulary, header, weights and scores.

Model definition, with n(w,c) the occurrences of trimmed word w in class c,
T(c) the number of distinct words with n(w,c) > 0 and V the number of
distinct untrimmed words over all subjects:

    prior(c)    = T(c) / (T(spam) + T(ham))
    weight(w,c) = (1 + n(w,c)) / (T(c) + V)
    log score   = ln prior(c) + sum over words of ln(1 + n(w,c)) - k * ln(T(c) + V)

The priors come from distinct-word counts and the smoothing denominator uses
T(c), not the class's total word count, so the weights do not sum to one.
Scores are summed logs in double precision, so long subjects never underflow.
A word the model lacks counts as zero. Ties go to ham.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions import text as T
from mailsift.operators.subjects import KEY, tokenize

HEADER_COLUMNS = ("p_ham", "p_spam", "spam_types", "ham_types", "vocab_size")
TERM_COLUMNS = ("token", "spam_count", "ham_count")


@dataclass(frozen=True)
class CountHeader:
    """The five header values of a count model, held on the driver (one row)."""

    p_ham: float | None
    p_spam: float | None
    spam_types: int | None
    ham_types: int | None
    vocab_size: int | None

    @staticmethod
    def _ln(p: float | None) -> float | None:
        if p is None or math.isnan(p) or p < 0:
            return None
        return math.log(p) if p > 0 else float("-inf")

    def log_prior(self, spam: bool) -> float | None:
        return self._ln(self.p_spam if spam else self.p_ham)

    def log_denominator(self, spam: bool) -> float | None:
        types = self.spam_types if spam else self.ham_types
        if types is None or self.vocab_size is None:
            return None
        return self._ln(float(types + self.vocab_size))


@dataclass
class CountModel:
    """Term counts (token, spam_count, ham_count) and a one-row header table.

    A model fresh from training also has its vocabulary, from which the header follows.
    """

    terms: DataFrame
    header: DataFrame
    vocabulary: DataFrame | None = None

    def header_values(self) -> CountHeader:
        row = self.header.first()
        if row is None:
            return CountHeader(None, None, None, None, None)
        return CountHeader(*(row[c] for c in HEADER_COLUMNS))


def trimmed_terms(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("token", T.trim_control("token"))


def count_terms(tokens: DataFrame) -> DataFrame:
    """Occurrences of each trimmed token in spam and in ham rows.

    Partial aggregation on each map task keeps hot words (a campaign subject
    in a large share of the mail) to one row per task before the shuffle.
    """
    return trimmed_terms(tokens).groupBy("token").agg(
        F.count_if(F.col("label") == 1).alias("spam_count"),
        F.count_if(F.col("label") == 0).alias("ham_count"),
    )


def build_vocabulary(tokens: DataFrame) -> DataFrame:
    """Distinct untrimmed tokens: 'a' and 'a<TAB>' are two entries."""
    return tokens.select("token").distinct()


def vocabulary_sizes(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row: spam_types, ham_types and vocab_size, in one aggregation over both tables."""
    flags = term_counts.select(
        (F.col("spam_count") > 0).cast("long").alias("s"),
        (F.col("ham_count") > 0).cast("long").alias("h"),
        F.lit(0).cast("long").alias("v"),
    ).unionByName(vocabulary.select(F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("h"), F.lit(1).cast("long").alias("v")))
    return flags.agg(
        F.coalesce(F.sum("s"), F.lit(0)).alias("spam_types"),
        F.coalesce(F.sum("h"), F.lit(0)).alias("ham_types"),
        F.coalesce(F.sum("v"), F.lit(0)).alias("vocab_size"),
    )


def class_priors(sizes: DataFrame) -> DataFrame:
    """The model header: priors from distinct-word counts, null when there are none."""
    total = F.col("spam_types") + F.col("ham_types")
    return sizes.select(
        F.try_divide(F.col("ham_types").cast("double"), total).alias("p_ham"),
        F.try_divide(F.col("spam_types").cast("double"), total).alias("p_spam"),
        "spam_types", "ham_types", "vocab_size",
    )


def train_count_model(subjects: DataFrame, in_train: Column | None = None) -> CountModel:
    """Build a count model from training subjects.

    ``in_train`` selects the rows whose words are counted; the vocabulary
    always uses every row, whatever share trains. The subjects feed both the
    counts and the vocabulary, so they are persisted and computed once.
    """
    subjects = subjects.persist(StorageLevel.MEMORY_AND_DISK)
    tokens = tokenize(subjects)
    train_tokens = tokens if in_train is None else tokenize(subjects.where(in_train))
    terms = count_terms(train_tokens)
    vocabulary = build_vocabulary(tokens)
    return CountModel(terms, class_priors(vocabulary_sizes(terms, vocabulary)), vocabulary)


def persist_model(model: CountModel) -> CountModel:
    """Keep the term table in memory and disk for the header and the scoring job."""
    return CountModel(model.terms.persist(StorageLevel.MEMORY_AND_DISK), model.header)


def term_likelihoods(model: CountModel, header: CountHeader | None = None) -> DataFrame:
    """Smoothed weight of each model word per class; null if a size it needs is missing."""
    h = header or model.header_values()
    spam_den = (F.lit(h.spam_types) + F.lit(h.vocab_size)).cast("double")
    ham_den = (F.lit(h.ham_types) + F.lit(h.vocab_size)).cast("double")
    return model.terms.select(
        "token",
        F.try_divide(F.col("spam_count") + 1, spam_den).alias("p_spam_term"),
        F.try_divide(F.col("ham_count") + 1, ham_den).alias("p_ham_term"),
    )


def lookup_term_counts(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """Attach each token's class counts, 0 and 0 when the model lacks it (left equi-join).

    The join strategy is left to Spark: the model is broadcast when its
    measured size allows, otherwise both sides shuffle on the token and
    adaptive execution splits partitions of very frequent tokens.
    """
    joined = tokens.join(terms.select(*TERM_COLUMNS), "token", "left")
    return joined.withColumn("spam_count", F.coalesce("spam_count", F.lit(0).cast("long"))).withColumn(
        "ham_count", F.coalesce("ham_count", F.lit(0).cast("long"))
    )


def _lit_double(value: float | None) -> Column:
    return F.lit(value).cast("double")


@dataclass(frozen=True)
class ScoreTerms:
    """The four per-class constants of a count score, as column expressions.

    With one model they are literals; with one model per fold they can pick a
    fold's values from a column of the row.
    """

    log_prior_spam: Column
    log_prior_ham: Column
    log_den_spam: Column
    log_den_ham: Column

    @staticmethod
    def of(header: CountHeader) -> "ScoreTerms":
        return ScoreTerms(
            _lit_double(header.log_prior(True)),
            _lit_double(header.log_prior(False)),
            _lit_double(header.log_denominator(True)),
            _lit_double(header.log_denominator(False)),
        )


def score_word_lists(
    rows: DataFrame,
    key: Sequence[str],
    words: Column,
    terms: DataFrame,
    header: CountHeader | ScoreTerms,
    carry: Sequence[str] = (),
    trim_lookup: bool = True,
    null_when: Column | None = None,
    model_key: Sequence[str] = (),
) -> DataFrame:
    """Score each row's list of words with a count model.

    One row per input row: key, carried columns, n_tokens, log_spam, log_ham,
    prediction and verdict (see ``classify``). Rows whose word list is empty
    score their log priors; ``null_when`` marks rows that get null counts,
    scores and prediction. A header value that is missing makes the scores null. The words are exploded, looked up with one left
    join on the (trimmed) word plus ``model_key`` columns, and summed back per
    key; carried columns travel with the words, so the rows are not joined
    back a second time. They depend on the key, and grouping by them too keeps
    text out of the aggregation buffer. When the rows arrive partitioned by the
    key and the model is broadcast, the sum needs no shuffle at all. Otherwise
    adaptive execution splits the partitions of very frequent words.
    """
    params = header if isinstance(header, ScoreTerms) else ScoreTerms.of(header)
    carry = [c for c in dict.fromkeys([*carry, *model_key]) if c not in key]
    flag = [null_when.alias("_unscored")] if null_when is not None else []
    exploded = rows.select(*key, *carry, *flag, F.explode_outer(words).alias("_word"))
    lookup = T.trim_control("_word") if trim_lookup else F.col("_word")
    exploded = exploded.withColumn("token", lookup)
    model = terms.select("token", *model_key, F.col("spam_count").alias("_s"), F.col("ham_count").alias("_h"))
    joined = exploded.join(model, ["token", *model_key], "left")
    summed = joined.groupBy(*key, *carry, *(["_unscored"] if flag else [])).agg(
        F.count("_word").cast("int").alias("n_tokens"),
        F.coalesce(F.sum(F.log1p(F.coalesce("_s", F.lit(0)))), F.lit(0.0)).alias("_ls"),
        F.coalesce(F.sum(F.log1p(F.coalesce("_h", F.lit(0)))), F.lit(0.0)).alias("_lh"),
    )
    n = F.col("n_tokens")
    log_spam = params.log_prior_spam + F.col("_ls") - n * params.log_den_spam
    log_ham = params.log_prior_ham + F.col("_lh") - n * params.log_den_ham
    if flag:
        scored = ~F.col("_unscored")
        n, log_spam, log_ham = F.when(scored, n), F.when(scored, log_spam), F.when(scored, log_ham)
    return classify(summed.select(
        *key, *carry, n.cast("int").alias("n_tokens"), log_spam.cast("double").alias("log_spam"), log_ham.cast("double").alias("log_ham")
    ))


def word_weights(scored: DataFrame, key: str, words: Column, model: CountModel, header: CountHeader) -> DataFrame:
    """How much each distinct word of a scored row spoke for spam, the word that decided most first.

    ``scored`` has the key and a ``prediction``; rows without one are left out. Returns the key,
    ``token``, ``n`` (its occurrences in the row), ``weight`` (negative for ham; a row's weights and
    the log priors add up to the difference of its scores) and ``rank``. Words are counted per
    row before the model is looked up, so a repeated word is looked up once.
    """
    counted = scored.where("prediction is not null").select(key, "prediction", F.explode(words).alias("token"))
    counted = counted.groupBy(key, "prediction", "token").agg(F.count("*").cast("int").alias("n"))
    spam = F.log1p("spam_count") - _lit_double(header.log_denominator(True))
    ham = F.log1p("ham_count") - _lit_double(header.log_denominator(False))
    weighed = lookup_term_counts(counted, model.terms).withColumn("weight", F.round(F.col("n") * (spam - ham), 9))
    order = Window.partitionBy(key).orderBy(F.when(F.col("prediction") == 1, -F.col("weight")).otherwise(F.col("weight")), "token")
    return weighed.select(key, "token", "n", "weight", F.row_number().over(order).alias("rank"))


def score_subjects(subjects: DataFrame, model: CountModel, header: CountHeader | None = None, key: Sequence[str] = KEY) -> DataFrame:
    """Score training subjects: every word counts, empty ones included, looked up trimmed."""
    h = header or model.header_values()
    scored = score_word_lists(subjects, key, T.words("subject"), model.terms, h, carry=("label",))
    return scored.select(*key, "label", "n_tokens", "log_spam", "log_ham", "prediction")


def verdict(prediction: Column) -> Column:
    return F.when(prediction == 1, F.lit("spam")).when(prediction == 0, F.lit("ham"))


def classify(scores: DataFrame) -> DataFrame:
    """Add prediction (spam only when log_spam is strictly greater, so ties are ham) and verdict.

    Rows with null scores keep a null prediction and verdict.
    """
    unscored = F.col("log_spam").isNull() | F.col("log_ham").isNull()
    prediction = F.when(unscored, F.lit(None)).when(F.col("log_spam") > F.col("log_ham"), 1).otherwise(0).cast("int")
    return scores.withColumn("prediction", prediction).withColumn("verdict", verdict(F.col("prediction")))
