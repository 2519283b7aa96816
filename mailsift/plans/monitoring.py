"""Named queries that watch the classifiers and keep stored models and verdicts in order.

As in ``catalog``, every query takes a SparkSession and the folder of tables.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift import tables
from mailsift.config import new_run_folder
from mailsift.functions import text as T
from mailsift.operators import count_model as cm
from mailsift.operators import hashed_model as hm
from mailsift.operators import monitoring
from mailsift.operators import subjects as sj
from mailsift.operators.metrics import confusion_matrix
from mailsift.plans import catalog, count_jobs, hashed_jobs
from mailsift.sources import corpus
from mailsift.sources.storage import path_exists


def stream_verdict_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival, how far the classification stream's verdicts lagged behind the mail."""
    mail = tables.incoming_mail(spark, tables_dir).select("delivery_id", "arrived_at").distinct()
    return monitoring.verdict_latency(mail, tables.read_table(spark, tables_dir, "verdict_writes"))


def incoming_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects that arrived again and again, with how long each run lasted and whom it reached."""
    mail = corpus.incoming_columns(tables.incoming_mail(spark, tables_dir))
    subjects = mail.select("delivery_id", "arrived_at", "mailbox", count_jobs.classification_subject().alias("subject"))
    return monitoring.campaigns(corpus.drop_redeliveries(subjects))


def roc_curve_legacy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cut-off of the stored count model's score would catch and wrongly flag."""
    return monitoring.roc_curve(count_jobs.classify_messages_with_counts(catalog.labeled_messages(spark, tables_dir), catalog.legacy_count_model(spark, tables_dir)))


def decode_header_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training message's subject as its header means it, folded lines joined and encoded words decoded."""
    return monitoring.header_subjects(catalog.labeled_messages(spark, tables_dir))


def hashed_build_folder_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashed build's hold-out accuracy per corpus folder; a subject counts in every folder that has it."""
    messages = corpus.labeled_messages_with_content(tables.mail_files(spark, tables_dir), tables.corpus_dirs(spark, tables_dir))
    cleaned = sj.keep_alphanumeric(sj.extract_leading_subjects(messages, keep=("label", "path")))
    rows = hashed_jobs.build_hashed_model(messages.select("msg_id", "raw", "label")).rows
    dirs = tables.corpus_dirs(spark, tables_dir).select("path", "mail_class")
    found = cleaned.select("path", "subject").distinct().join(rows.select("subject", "label", "in_train", "prediction"), "subject")
    report = found.groupBy("path").agg(
        F.count("*").alias("n_subjects"),
        F.count_if("in_train").alias("n_train"),
        F.count_if(~F.col("in_train")).alias("n_holdout"),
        F.count_if(~F.col("in_train") & (F.col("prediction") == F.col("label"))).alias("n_correct"),
    )
    share = F.try_divide(F.col("n_correct").cast("double"), F.col("n_holdout"))
    return report.join(dirs, "path").select("path", "mail_class", "n_subjects", "n_train", "n_holdout", "n_correct", share.alias("accuracy"))


# ---------------------------------------------------------------- stored verdicts


def add_predictions(predictions: DataFrame, table: str) -> None:
    """Append to the predictions table the deliveries that it doesn't hold yet."""
    spark = predictions.sparkSession
    if path_exists(spark, table):
        predictions = predictions.join(spark.read.parquet(table).select("delivery_id"), "delivery_id", "left_anti")
    predictions.write.mode("append").parquet(table)


def backfill_missing_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the deliveries whose verdict was never stored and add them to a predictions table."""
    written = tables.read_table(spark, tables_dir, "verdict_writes").select("delivery_id")
    missing = count_jobs.incoming_subjects(tables.incoming_mail(spark, tables_dir)).join(written, "delivery_id", "left_anti")
    table = new_run_folder(spark, "backfilled_predictions")
    scored = count_jobs.score_classification_subjects(missing, catalog.legacy_count_model(spark, tables_dir))
    add_predictions(scored.select(*count_jobs.PREDICTION_COLUMNS), table)
    return spark.read.parquet(table)


# ---------------------------------------------------------------- models over time


def weekly_backtest(subjects: DataFrame) -> DataFrame:
    """Score each week's subjects with the count model of all earlier weeks.

    ``subjects`` has msg_id, line_no, label, subject and week (a date). A word of a week's
    subjects has a row for that week in the words' weekly counts, so its earlier counts are a
    running total over its own few rows, and all weeks are scored by one join on word and week.
    """
    subjects = subjects.persist()
    tokens = sj.tokenize(subjects, keep=("label", "week"))
    label = F.col("label")
    weekly = tokens.withColumn("token", T.trim_control("token")).groupBy("token", "week").agg(F.count_if(label == 1).alias("s"), F.count_if(label == 0).alias("h"))
    earlier = Window.partitionBy("token").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    terms = weekly.select("token", "week", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for c, name in (("s", "spam_count"), ("h", "ham_count"))))
    # A word enters a model's sizes the week after it first occurs. All three tables have a row per week.
    first = weekly.groupBy("token").agg(F.min(F.when(F.col("s") > 0, F.col("week"))).alias("s"), F.min(F.when(F.col("h") > 0, F.col("week"))).alias("h"))
    spam_new, ham_new = (dict(first.where(f"{c} is not null").groupBy(c).count().collect()) for c in ("s", "h"))
    vocabulary_new = dict(tokens.groupBy("token").agg(F.min("week").alias("week")).groupBy("week").count().collect())
    sizes = dict(subjects.groupBy("week").count().collect())
    headers, rows = {}, []
    for week in sorted(sizes):
        before = lambda new: sum(n for w, n in new.items() if w < week)
        spam, ham = before(spam_new), before(ham_new)
        total = spam + ham
        headers[week] = cm.CountHeader(ham / total if total else None, spam / total if total else None, spam, ham, before(vocabulary_new))
        rows.append((week, before(sizes)))

    def by_week(value) -> Column:
        pairs = [(week, value(h)) for week, h in headers.items()]
        return F.create_map(*(F.lit(x).cast(kind) for pair in pairs for x, kind in zip(pair, ("date", "double"))))[F.col("week")] if pairs else F.lit(None).cast("double")

    params = cm.ScoreTerms(*(by_week(f) for f in (lambda h: h.log_prior(True), lambda h: h.log_prior(False), lambda h: h.log_denominator(True), lambda h: h.log_denominator(False))))
    scored = cm.score_word_lists(subjects, sj.KEY, T.words("subject"), terms, params, carry=("label",), model_key=("week",))
    # Summed logs that differ by rounding only are a tie.
    ahead = F.col("log_spam") > F.col("log_ham") + 1e-9
    judged = scored.withColumn("prediction", F.when(F.col("prediction").isNotNull(), ahead.cast("int")))
    label, pred = F.col("label"), F.col("prediction")
    outcome = {"tp": (1, 1), "fn": (1, 0), "fp": (0, 1), "tn": (0, 0)}
    counts = judged.groupBy("week").agg(F.count(pred).alias("n"), *(F.count_if((label == a) & (pred == b)).alias(c) for c, (a, b) in outcome.items()))
    found = subjects.sparkSession.createDataFrame(rows, "week date, n_train bigint").join(counts, "week")
    shown = [F.when(F.col("n") > 0, F.col(c)).alias(c) for c in outcome]
    return found.select(F.col("week").alias("week_start"), "n_train", *shown, F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n")).alias("accuracy"))


def weekly_backtest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the count model would have done each week, trained on all mail before it. Weeks start on Monday, UTC."""
    files, dirs = tables.mail_files(spark, tables_dir), tables.corpus_dirs(spark, tables_dir)
    entries = corpus.corpus_entries(corpus.message_candidates(files), dirs).where("kind = 'message'")
    day = T.utc_day("modified_at")
    messages = entries.select("msg_id", T.decode_utf8("content").alias("raw"), "label", F.date_sub(day, F.weekday(day)).alias("week"))
    marked = sj.extract_marked_subjects(messages, keep=("label", "week"))
    return weekly_backtest(sj.strip_noise(sj.cut_subjects(marked)))


class StoredCountModel:
    """A count model that single owners' mail can be taken out of again.

    The vocabulary is stored with its counts, so that words can leave it. Each change writes
    a new version; its header, written last, makes it the current one. A table in the version
    lists the owners taken out.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int = 0):
        self.spark, self.folder, self.version = spark, folder, version

    def read(self, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/v{self.version}/{part}")

    def _write(self, version: int, terms: DataFrame, vocabulary: DataFrame, owners: DataFrame) -> None:
        folder = f"{self.folder}/v{version}"
        terms.write.parquet(f"{folder}/terms")
        vocabulary.write.parquet(f"{folder}/vocabulary")
        owners.write.parquet(f"{folder}/retracted")
        stored = StoredCountModel(self.spark, self.folder, version)
        cm.class_priors(cm.vocabulary_sizes(stored.read("terms"), stored.read("vocabulary"))).write.parquet(f"{folder}/header")
        self.version = version

    @staticmethod
    def _counts(subjects: DataFrame) -> tuple[DataFrame, DataFrame]:
        tokens = sj.tokenize(subjects).persist()  # both tables are written from one pass over the mail
        return cm.count_terms(tokens), tokens.groupBy("token").agg(F.count("*").alias("n"))

    def build(self, subjects: DataFrame) -> StoredCountModel:
        """Store the model of all given training subjects."""
        self._write(0, *self._counts(subjects), self.spark.createDataFrame([], "owner string"))
        return self

    def retract(self, owner: str, subjects: DataFrame) -> None:
        """Take out the given subjects, which are all those of ``owner``; nothing happens a second time."""
        if self.read("retracted").where(F.col("owner") == owner).count():
            return
        own_terms, own_words = self._counts(subjects)

        def less(stored: DataFrame, own: DataFrame, columns: list[str]) -> DataFrame:
            joined = stored.join(own.select("token", *(F.col(c).alias(f"_{c}") for c in columns)), "token", "left")
            left = joined.select("token", *((F.col(c) - F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns))
            return left.where(" or ".join(f"{c} > 0" for c in columns))

        owners = self.read("retracted").union(self.spark.createDataFrame([(owner,)], "owner string"))
        self._write(self.version + 1, less(self.read("terms"), own_terms, ["spam_count", "ham_count"]), less(self.read("vocabulary"), own_words, ["n"]), owners)


def retract_owner_from_count_model(spark: SparkSession, tables_dir: str, owner: str = "trapfeed") -> DataFrame:
    """Store the count model of all mail, take one owner's mail out again and return the term counts left."""
    files, dirs = tables.mail_files(spark, tables_dir), tables.corpus_dirs(spark, tables_dir)
    subjects = lambda rows: sj.training_subjects(corpus.scan_labeled_mail(rows, dirs))
    model = StoredCountModel(spark, new_run_folder(spark, "retractable_model")).build(subjects(files))
    model.retract(owner, subjects(files.where(F.col("owner") == owner)))
    return model.read("terms")


# ---------------------------------------------------------------- logistic classifier


def fit_logistic(subjects: DataFrame, num_features: int = hm.DEFAULT_NUM_FEATURES, penalty: float = 0.005) -> DataFrame:
    """Weights of a logistic classifier over hashed word counts: ``bucket`` (-1: the intercept) and ``weight``.

    Minimises the mean log loss plus ``penalty`` times the sum of squared weights. With one
    label only, the intercept alone is stored, as plus or minus infinity.
    """
    spark = subjects.sparkSession
    labels = [r[0] for r in subjects.select("label").distinct().collect()]
    if len(labels) < 2:
        return spark.createDataFrame([(-1, float("inf") if x else float("-inf")) for x in labels], "bucket int, weight double")
    buckets = hm.word_buckets("subject", num_features)
    counted = F.transform(F.sequence(F.lit(0), F.lit(num_features - 1)), lambda b: F.size(F.filter("buckets", lambda x: x == b)).cast("double"))
    rows = subjects.select(F.col("label").cast("double").alias("label"), buckets.alias("buckets")).select("label", array_to_vector(counted).alias("features"))
    model = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=1000).fit(rows)
    return spark.createDataFrame([(-1, float(model.intercept)), *((b, float(w)) for b, w in enumerate(model.coefficients.toArray()))], "bucket int, weight double")


def predict_logistic(incoming_mail: DataFrame, weights: DataFrame, num_features: int = hm.DEFAULT_NUM_FEATURES) -> DataFrame:
    """``delivery_id``, ``p_spam`` and ``prediction`` of each delivery; null without a subject line."""
    known = dict(weights.collect())  # a row per bucket
    table = F.array(*(F.lit(known.get(b, 0.0)) for b in range(num_features)))
    subject = hashed_jobs.hashed_classification_subject()
    rows = corpus.drop_redeliveries(corpus.incoming_columns(incoming_mail).select("delivery_id", subject.alias("subject")))
    margin = F.aggregate(F.transform(hm.word_buckets("subject", num_features), lambda b: F.get(table, b)), F.lit(known.get(-1)).cast("double"), lambda a, x: a + x)
    scored = rows.select("delivery_id", F.when(F.col("subject").isNotNull(), 1 / (1 + F.exp(-margin))).alias("p_spam"))
    return scored.withColumn("prediction", (F.col("p_spam") > 0.5).cast("int"))


def train_and_predict_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a logistic classifier on the corpus, store its weights and classify all incoming mail."""
    target = new_run_folder(spark, "logistic_model")
    fit_logistic(hashed_jobs.deduplicated_subjects(catalog.labeled_messages(spark, tables_dir)).persist()).write.parquet(target)
    return predict_logistic(tables.incoming_mail(spark, tables_dir), spark.read.parquet(target))
