"""Named queries that keep the classifiers fitted to the mail: drift, tuning, adaptation, release.

As in ``catalog``, every query takes a SparkSession and the folder of tables.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift import tables
from mailsift.config import new_run_folder
from mailsift.functions import text as T
from mailsift.operators import calibration
from mailsift.operators import count_model as cm
from mailsift.operators import hashed_model as hm
from mailsift.operators import subjects as sj
from mailsift.operators.families import subject_families
from mailsift.operators.metrics import evaluation_summary
from mailsift.operators.word_rules import spam_word_rules
from mailsift.plans import catalog, count_jobs, hashed_jobs
from mailsift.sources import corpus, hashed_store
from mailsift.sources.storage import numbered_folders

# Mail from this time on tests what earlier mail has taught.
TEST_START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
TIE = 1e-9  # summed logs that differ by less are equal but for rounding


def dated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled messages with the time at which their file last changed."""
    files, dirs = tables.mail_files(spark, tables_dir), tables.corpus_dirs(spark, tables_dir)
    entries = corpus.corpus_entries(corpus.message_candidates(files), dirs).where("kind = 'message'")
    return entries.select("msg_id", T.decode_utf8("content").alias("raw"), "label", "modified_at")


def hashed_deliveries(incoming_mail: DataFrame, *carry: Column) -> DataFrame:
    """Each delivery once, with its subject as the hashed classifier reads it."""
    rows = corpus.incoming_columns(incoming_mail).select("delivery_id", hashed_jobs.hashed_classification_subject().alias("subject"), *carry)
    return corpus.drop_redeliveries(rows)


# ---------------------------------------------------------------- drift


def subject_drift(corpus_subjects: DataFrame, deliveries: DataFrame, num_features: int = hm.DEFAULT_NUM_FEATURES) -> DataFrame:
    """Per day, how far the words of ``deliveries`` (``day``, ``subject``) are from those of the corpus.

    ``drift`` adds up, over the hash buckets, the difference of the two smoothed shares times
    the logarithm of their ratio: 0 for equal shares, never negative, null for a day without
    words. ``n_unknown`` counts the word occurrences that the corpus doesn't have at all.
    """
    deliveries = deliveries.persist()
    known = corpus_subjects.select(F.explode(T.words("subject")).alias("word")).groupBy("word").agg(F.count("*").alias("n")).persist()
    sizes = dict(known.groupBy(T.hash_bucket("word", num_features)).agg(F.sum("n")).collect())  # a row per bucket
    total = sum(sizes.values())
    expected = F.array(*(F.lit((1 + sizes.get(b, 0)) / (num_features + total)) for b in range(num_features)))

    words = deliveries.select("day", F.explode(T.words("subject")).alias("word")).groupBy("day", "word").agg(F.count("*").alias("n"))
    marked = words.join(known.select("word", F.lit(True).alias("known")), "word", "left")
    buckets = marked.groupBy("day", T.hash_bucket("word", num_features).alias("bucket")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unknown")
    )
    days = buckets.groupBy("day").agg(
        F.sum("n").alias("n_words"), F.sum("unknown").alias("n_unknown"), F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("seen")
    )

    def apart(p: Column, bucket: Column) -> Column:
        q = (1 + F.coalesce(F.try_element_at("seen", bucket), F.lit(0))) / (num_features + F.col("n_words"))
        return (q - p) * F.log(q / p)

    drift = F.aggregate(F.transform(expected, apart), F.lit(0.0), lambda a, x: a + x)
    messages = deliveries.groupBy("day").agg(F.count("*").alias("n_messages"))
    none = F.lit(0).cast("long")
    return messages.join(days.withColumn("drift", drift), "day", "left").select(
        "day", "n_messages", F.coalesce("n_words", none).alias("n_words"), F.coalesce("n_unknown", none).alias("n_unknown"), "drift"
    )


def incoming_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's incoming subjects have moved away from the corpus, to know when to rebuild the hashed model."""
    deliveries = hashed_deliveries(tables.incoming_mail(spark, tables_dir), T.utc_day("arrived_at").alias("day"))
    return subject_drift(hashed_jobs.deduplicated_subjects(catalog.labeled_messages(spark, tables_dir)), deliveries)


# ---------------------------------------------------------------- tuning

SETTING_COLUMNS = "num_features int, smoothing double, tp bigint, fn bigint, fp bigint, tn bigint, accuracy double, rank int"


def compare_settings(subjects: DataFrame, sizes: Sequence[int], smoothings: Sequence[float]) -> list[tuple]:
    """How well each bucket count and smoothing classifies the test subjects, the best setting first.

    ``subjects`` has ``subject``, ``label`` and ``in_train``. All settings are fitted by one
    aggregation and tested by another. A fitted table has a row per bucket, so it is broadcast
    whatever the size of the corpus.
    """
    subjects = subjects.persist()
    train = subjects.where("in_train")
    spam, ham = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    n_spam, n_ham = train.agg(spam, ham).first()
    hashed = lambda rows, *keep: rows.select(*keep, F.explode(F.transform(T.words("subject"), T.java_string_hash)).alias("hash"))
    bucket = lambda size: F.pmod("hash", F.lit(size)).cast("int")
    cells = hashed(train, "label").select("label", F.inline(F.array(*(F.struct(F.lit(d).alias("size"), bucket(d).alias("bucket")) for d in sizes))))
    counts = cells.groupBy("size", "bucket").agg(spam.alias("s"), ham.alias("h")).persist()
    totals = {r["size"]: (r["s"], r["h"]) for r in counts.groupBy("size").agg(F.sum("s").alias("s"), F.sum("h").alias("h")).collect()}

    words = hashed(subjects.where("not in_train"), F.md5("subject").alias("text"))
    for d in sizes:
        all_spam, all_ham = totals.get(d, (0, 0))
        gap = lambda s, h, a: F.log((s + a) / (all_spam + d * a)) - F.log((h + a) / (all_ham + d * a))
        fitted = counts.where(F.col("size") == d).select(F.col("bucket").alias(f"b{d}"), *(gap(F.col("s"), F.col("h"), a).alias(f"g{d}_{i}") for i, a in enumerate(smoothings)))
        words = words.withColumn(f"b{d}", bucket(d)).join(F.broadcast(fitted), f"b{d}", "left")
        words = words.withColumns({f"g{d}_{i}": F.coalesce(f"g{d}_{i}", gap(F.lit(0), F.lit(0), a)) for i, a in enumerate(smoothings)})
    settings = [(d, float(a), f"g{d}_{i}") for d in sizes for i, a in enumerate(smoothings)]
    summed = words.groupBy("text").agg(*(F.sum(g).alias(g) for _, _, g in settings))
    tested = subjects.where("not in_train").select("label", F.md5("subject").alias("text")).join(summed, "text", "left")

    def is_spam(a: float, gap: str) -> Column:
        if not n_spam or not n_ham:  # a class that never trained is never predicted
            return F.lit(bool(n_spam))
        return F.coalesce(gap, F.lit(0.0)) + math.log((n_spam + a) / (n_ham + a)) >= TIE

    label = F.col("label")
    outcomes = [F.count_if((label == x) & (is_spam(a, g) == F.lit(y))) for _, a, g in settings for x, y in ((1, True), (1, False), (0, True), (0, False))]
    found = tested.agg(*(c.alias(f"c{i}") for i, c in enumerate(outcomes))).first()
    rows = []
    for i, (d, a, _) in enumerate(settings):
        tp, fn, fp, tn = own = tuple(found[4 * i : 4 * i + 4]) if n_spam or n_ham else (None,) * 4
        rows.append((d, a, *own, (tp + tn) / sum(own) if tp is not None and sum(own) else None))
    rows.sort(key=lambda r: (-(r[-1] or 0), r[0], r[1]))
    return [(*row, rank) for rank, row in enumerate(rows, 1)]


def tune_hashed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try bucket counts and smoothings on later subjects, and store a model of all subjects with the best setting.

    A subject is as old as the earliest file that yields it.
    """
    lines = sj.keep_alphanumeric(sj.extract_leading_subjects(dated_messages(spark, tables_dir), keep=("label", "modified_at")))
    dated = lines.groupBy("subject").agg(F.min("label").alias("label"), F.min("modified_at").alias("since"))
    subjects = dated.select("subject", "label", F.coalesce(F.col("since") < F.lit(TEST_START), F.lit(False)).alias("in_train")).persist()
    rows = compare_settings(subjects, (100, 1_000, 10_000, 100_000), (0.1, 1.0, 10.0))
    result = spark.createDataFrame(rows, SETTING_COLUMNS)
    best = rows[0]
    target = new_run_folder(spark, "tuned_model")
    hashed_store.save_hashed_model(hashed_jobs.fit_word_model(subjects.select("subject", "label"), best[0], best[1]), f"{target}/model")
    result.where("rank = 1").write.parquet(f"{target}/setting")
    return result


# ---------------------------------------------------------------- adaptation


def adapt_word_model(labelled: DataFrame, unlabelled: DataFrame, rounds: int = 10, num_features: int = hm.DEFAULT_NUM_FEATURES) -> hm.HashedModel:
    """Fit the hashed-word model on labelled subjects and on others that it labels itself.

    Each round weighs every unlabelled subject by its probability of spam under the latest fit,
    then fits all subjects anew. A round sums up one row per bucket; the labelled subjects are
    summed up once.
    """
    spark = labelled.sparkSession
    rows = unlabelled.select(hm.word_buckets("subject", num_features).alias("buckets")).persist()

    def sums(weighted: DataFrame) -> dict[int, tuple[float, float]]:
        """Weight of spam and of ham per bucket; bucket -1 counts the subjects themselves."""
        cells = weighted.select("w", F.explode(F.concat(F.array(F.lit(-1)), "buckets")).alias("bucket"))
        return {r[0]: (r[1], r[2]) for r in cells.groupBy("bucket").agg(F.sum("w"), F.sum(1 - F.col("w"))).collect()}

    def fitted(*parts: dict[int, tuple[float, float]]) -> hm.HashedModel:
        priors, theta = {}, {}
        for label, side in ((1, 0), (0, 1)):
            f = [sum(part.get(b, (0.0, 0.0))[side] for part in parts) for b in range(-1, num_features)]
            n_all = sum(sum(part.get(-1, (0.0, 0.0))) for part in parts)
            priors[label] = math.log((f[0] + 1) / (n_all + 2))
            theta[label] = [math.log((x + 1) / (sum(f[1:]) + num_features)) for x in f[1:]]
        cells = [(label, b, priors[label], x) for label in theta for b, x in enumerate(theta[label])]
        table = spark.createDataFrame(cells, "label int, bucket int, log_prior double, log_theta double")
        return hm.HashedModel(table, num_features, (priors, theta))

    known = sums(labelled.select(F.col("label").cast("double").alias("w"), hm.word_buckets("subject", num_features).alias("buckets")))
    model = fitted(known)
    for _ in range(rounds):
        log_spam, log_ham = hm.score_buckets(F.col("buckets"), model)
        model = fitted(known, sums(rows.select("buckets", (1 / (1 + F.exp(log_ham - log_spam))).alias("w"))))
    return model


def adapt_and_predict_hashed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adapt the hashed-word model to incoming mail that nobody has labelled, store it and classify that mail."""
    labelled = hashed_jobs.deduplicated_subjects(catalog.labeled_messages(spark, tables_dir)).persist()
    deliveries = hashed_deliveries(tables.incoming_mail(spark, tables_dir)).persist()
    new = deliveries.select("subject").where("subject is not null").distinct().join(labelled.select("subject"), "subject", "left_anti")
    target = new_run_folder(spark, "adapted_model")
    hashed_store.save_hashed_model(adapt_word_model(labelled, new), target)
    stored = hashed_store.load_hashed_model_dir(spark, target)
    return hashed_jobs.classify_rows_with_hashes(deliveries, stored).select(*hashed_jobs.PREDICTION_COLUMNS)


# ---------------------------------------------------------------- release


def put_in_service(model: cm.CountModel, store: str) -> None:
    """Make ``model`` the current one of a store, all at once.

    Its terms go to a folder of their own. The header names them and is written last, so
    until it is complete the earlier model stays current.
    """
    version = time.time_ns()
    model.terms.select(*cm.TERM_COLUMNS).write.parquet(f"{store}/terms-{version}")
    model.header.select(*cm.HEADER_COLUMNS).write.parquet(f"{store}/header-{version}")


def model_in_service(spark: SparkSession, store: str) -> cm.CountModel:
    """The current model of a store: the latest whose header is complete."""
    version = numbered_folders(spark, store, "header-")[-1]
    return cm.CountModel(*(spark.read.parquet(f"{store}/{part}-{version}") for part in ("terms", "header")))


def compare_count_models(messages: DataFrame, models: dict[str, cm.CountModel]) -> DataFrame:
    """Outcome counts and accuracy of each model on the messages, classified as incoming mail is."""
    subjects = messages.select("msg_id", "label", count_jobs.classification_subject().alias("subject")).persist()
    reports = None
    for name, model in models.items():
        header = model.header_values()
        scored = count_jobs.score_classification_subjects(subjects, model, header, key=("msg_id",), carry=("label",))
        judged = scored.withColumn("prediction", F.when(F.col("prediction").isNotNull(), (F.col("log_spam") - F.col("log_ham") >= TIE).cast("int")))
        report = evaluation_summary(judged)
        if not (header.spam_types or header.ham_types):  # a model without words has no opinion to count
            report = report.withColumns({c: F.lit(None).cast("long") for c in ("tp", "fn", "fp", "tn")})
        report = report.select(F.lit(name).alias("model"), "tp", "fn", "fp", "tn", "n_unscored", "accuracy")
        reports = report if reports is None else reports.unionByName(report)
    return reports


def publish_better_count_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare a count model of the earlier mail with the legacy one on the later mail, and put the better one into service."""
    messages = dated_messages(spark, tables_dir)
    earlier = F.coalesce(F.col("modified_at") < F.lit(TEST_START), F.lit(False))
    run = new_run_folder(spark, "count_model_release")
    built = count_jobs.train_on_corpus(messages.where(earlier).select("msg_id", "raw", "label"), f"{run}/built").model
    models = {"built": built, "legacy": catalog.legacy_count_model(spark, tables_dir)}
    report = compare_count_models(messages.where(~earlier), models).persist()
    accuracy = {r["model"]: r["accuracy"] for r in report.collect()}
    better = "built" if None not in accuracy.values() and accuracy["built"] > accuracy["legacy"] else "legacy"
    put_in_service(models[better], f"{run}/store")
    return report.withColumn("in_service", F.col("model") == better)


# ---------------------------------------------------------------- scores and rules for people


def calibrate_incoming_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of spam of each delivery, as the corpus bears it out for the legacy count model's score."""
    model = catalog.legacy_count_model(spark, tables_dir)
    header = model.header_values()
    target = new_run_folder(spark, "calibration_curve")
    calibration.fit_curve(count_jobs.classify_messages_with_counts(catalog.labeled_messages(spark, tables_dir), model, header)).write.parquet(target)
    scores = count_jobs.predict_with_counts(tables.incoming_mail(spark, tables_dir), model, header)
    return calibration.read_off(scores, spark.read.parquet(target)).select("delivery_id", "margin", "p_spam")


def mine_spam_word_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three words that together mark spam in the corpus, as candidates for filter rules."""
    return spam_word_rules(sj.training_subjects(catalog.labeled_messages(spark, tables_dir)))


def incoming_subject_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming subjects that differ by a few words only, to catch campaigns that vary their wording."""
    subjects = count_jobs.incoming_subjects(tables.incoming_mail(spark, tables_dir)).where("subject is not null")
    return subject_families(subjects.groupBy("subject").agg(F.count("*").alias("n_messages")))
