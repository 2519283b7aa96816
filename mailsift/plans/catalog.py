"""Named queries over a folder of mail tables.

Every function takes a SparkSession and the folder holding the Parquet
tables (``corpus_dirs``, ``mail_files``, ``incoming_mail``,
``legacy_count_model_lines``, ``legacy_hashed_model``) and returns a
DataFrame. Queries that write tables write them under a fresh folder below
the session's ``spark.checkpoint.dir`` and return what was written, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift import tables
from mailsift.config import new_run_folder
from mailsift.functions import text as T
from mailsift.operators import approx, audit, splits
from mailsift.operators import count_model as cm
from mailsift.operators import hashed_model as hm
from mailsift.operators import subjects as sj
from mailsift.operators import metrics
from mailsift.operators.metrics import accuracy, accuracy_by, evaluation_summary
from mailsift.plans import count_jobs, hashed_jobs
from mailsift.sources import corpus, hashed_store, model_text, sinks
from mailsift.streaming import jobs as streams

# ---------------------------------------------------------------- inputs


def labeled_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of every ham and spam folder of the corpus listing."""
    return corpus.scan_labeled_mail(tables.mail_files(spark, tables_dir), tables.corpus_dirs(spark, tables_dir))


def _messages_with_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.labeled_messages_with_content(tables.mail_files(spark, tables_dir), tables.corpus_dirs(spark, tables_dir))


def _training_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.training_subjects(labeled_messages(spark, tables_dir))


def _count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.tokenize(_training_subjects(spark, tables_dir))


def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashed_jobs.deduplicated_subjects(labeled_messages(spark, tables_dir))


def _kept(df: DataFrame) -> DataFrame:
    """Rows that a query's plan reads more than once, kept until the session clears its cache."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def legacy_count_model(spark: SparkSession, tables_dir: str) -> cm.CountModel:
    """The stored word-count model, read from the lines of its text file."""
    return model_text.load_count_model_lines(tables.legacy_count_model_lines(spark, tables_dir))


def legacy_hashed_model(spark: SparkSession, tables_dir: str) -> hm.HashedModel:
    """The stored hashed model, read from its one-row library layout."""
    return hashed_store.load_hashed_model(tables.legacy_hashed_model(spark, tables_dir))


def _corpus_model(spark: SparkSession, tables_dir: str) -> count_jobs.CountBuild:
    """The count model built from the whole corpus, stored and read back."""
    return count_jobs.train_on_corpus(labeled_messages(spark, tables_dir), new_run_folder(spark, "count_model"))


# ---------------------------------------------------------------- sources


def scan_labeled_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable file of the ham and spam folders as (msg_id, raw, label)."""
    return labeled_messages(spark, tables_dir)


def scan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming deliveries to classify, one row per distinct delivery."""
    return corpus.scan_messages(tables.incoming_mail(spark, tables_dir))


def count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read per label."""
    return metrics.count_messages(labeled_messages(spark, tables_dir))


# ---------------------------------------------------------------- subjects


def extract_marked_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line containing 'Subject:' of each labelled message, without its first eight characters."""
    return sj.extract_marked_subjects(labeled_messages(spark, tables_dir))


def cut_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marked subjects cut to their first non-empty pipe-delimited field, as the count build trains on them."""
    return sj.cut_subjects(sj.extract_marked_subjects(labeled_messages(spark, tables_dir)))


def strip_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut subjects without the seventeen noise characters, lower-cased: the count build's training subjects."""
    return _training_subjects(spark, tables_dir)


def tokenize_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word position of each training subject, empty words kept."""
    return _count_tokens(spark, tables_dir).select("msg_id", "line_no", "pos", "token", "label")


def extract_leading_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line whose first word contains 'subject' in any case, with 'Subject: ' deleted."""
    return sj.extract_leading_subjects(labeled_messages(spark, tables_dir))


def keep_alphanumeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading subjects reduced to ASCII letters, digits and spaces, as the hashed build cleans them."""
    return sj.hashed_subjects(labeled_messages(spark, tables_dir))


def first_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incoming delivery's first 'Subject:' line, as the count classifier reads it."""
    msgs = corpus.incoming_columns(tables.incoming_mail(spark, tables_dir))
    return corpus.drop_redeliveries(sj.first_subject(msgs.select("delivery_id", "raw")))


def dedup_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct cleaned subject of the hashed build; ham wins a label conflict."""
    return _dedup(spark, tables_dir)


def label_conflict_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned subjects found under both labels, with how often each label carries them."""
    return sj.label_conflict_subjects(sj.hashed_subjects(labeled_messages(spark, tables_dir)))


# ---------------------------------------------------------------- count model


def count_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each trimmed word in spam and in ham training subjects."""
    return cm.count_terms(_count_tokens(spark, tables_dir))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct untrimmed words over all training subjects."""
    return cm.build_vocabulary(_count_tokens(spark, tables_dir))


def vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct spam words, ham words and vocabulary entries of the count model."""
    tokens = sj.tokenize(_kept(_training_subjects(spark, tables_dir)))
    return cm.vocabulary_sizes(cm.count_terms(tokens), cm.build_vocabulary(tokens))


def class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count model's header: priors from distinct-word counts, with the three sizes."""
    return cm.class_priors(vocabulary_sizes(spark, tables_dir))


def term_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed per-class weight of each word of the stored count model."""
    return cm.term_likelihoods(legacy_count_model(spark, tables_dir))


def lookup_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-model counts of every classification word of each incoming delivery, zero when unknown."""
    msgs = corpus.incoming_columns(tables.incoming_mail(spark, tables_dir))
    msgs = corpus.drop_redeliveries(msgs.select("delivery_id", count_jobs.classification_subject().alias("subject")))
    words = msgs.select("delivery_id", F.posexplode(T.classification_words("subject")).alias("pos", "token"))
    looked = cm.lookup_term_counts(words, legacy_count_model(spark, tables_dir).terms)
    return looked.select("delivery_id", F.col("pos").cast("int").alias("pos"), "token", "spam_count", "ham_count")


def score_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training subject scored by the count model built from the whole corpus."""
    return _corpus_model(spark, tables_dir).scores


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of the count model on its own training subjects, spam positive."""
    return metrics.confusion_matrix(_corpus_model(spark, tables_dir).scores)


def training_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of training subjects the count model classifies correctly."""
    return accuracy(_corpus_model(spark, tables_dir).scores)


def training_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training subjects the count model gets wrong, with their text and scores."""
    build = _corpus_model(spark, tables_dir)
    subjects = sj.training_subjects(labeled_messages(spark, tables_dir))
    scored = cm.score_word_lists(
        subjects, sj.KEY, T.words("subject"), build.model.terms, build.header, carry=("label", "subject"),
    )
    wrong = scored.where(F.col("prediction") != F.col("label"))
    return wrong.select("msg_id", "line_no", "label", "subject", "log_spam", "log_ham", "prediction")


def training_accuracy_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training accuracy per corpus folder (the part of msg_id before its last '/')."""
    scores = _corpus_model(spark, tables_dir).scores.withColumn("path", F.regexp_extract("msg_id", r"\A(.*)/[^/]*\z", 1))
    return accuracy_by(scores, "path")


def top_spam_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 non-empty words whose weights most favour spam."""
    model = cm.persist_model(cm.train_count_model(_training_subjects(spark, tables_dir)))
    h = model.header_values()
    spam_den = float(h.spam_types + h.vocab_size)
    ham_den = float(h.ham_types + h.vocab_size)
    ratio = F.log((F.col("spam_count") + 1) / F.lit(spam_den)) - F.log((F.col("ham_count") + 1) / F.lit(ham_den))
    ranked = model.terms.where(F.col("token") != "").withColumn("log_ratio", ratio)
    top = ranked.orderBy(F.col("log_ratio").desc(), F.col("token").asc()).limit(20)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("log_ratio").desc(), F.col("token").asc())).cast("int").alias("rank"),
        "token", "spam_count", "ham_count", "log_ratio",
    )


def diff_count_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-by-word differences between the corpus-built and the legacy count model."""
    built = cm.count_terms(_count_tokens(spark, tables_dir)).where(F.col("token") != "")
    legacy = legacy_count_model(spark, tables_dir).terms
    joined = built.select("token", F.col("spam_count").alias("built_spam"), F.col("ham_count").alias("built_ham")).join(
        legacy.select("token", F.col("spam_count").alias("legacy_spam"), F.col("ham_count").alias("legacy_ham")),
        "token", "full_outer",
    )
    status = (
        F.when(F.col("legacy_spam").isNull(), F.lit("only_built"))
        .when(F.col("built_spam").isNull(), F.lit("only_legacy"))
        .when((F.col("built_spam") != F.col("legacy_spam")) | (F.col("built_ham") != F.col("legacy_ham")), F.lit("changed"))
    )
    out = joined.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("token", "status", "built_spam", "built_ham", "legacy_spam", "legacy_ham")


# ---------------------------------------------------------------- splits


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded exact permutation of the training subjects."""
    ranked = splits.shuffle_rows(_kept(_training_subjects(spark, tables_dir)), sj.KEY, seed=42)
    return ranked.select("msg_id", "line_no", "label", "rank")


def split_by_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An exact seeded 70/30 split of the training subjects."""
    split = splits.split_by_percent(_kept(_training_subjects(spark, tables_dir)), sj.KEY, percent=70, seed=42)
    return split.select("msg_id", "line_no", "label", "in_train")


def split_by_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded per-row 60/40 split of the de-duplicated subjects."""
    return splits.split_by_weights(_dedup(spark, tables_dir), ["subject"], (0.6, 0.4), seed=42).select(
        "subject", "label", "in_train"
    )


def holdout_eval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count model trained on a seeded 70% of training subjects, scoring every row."""
    rows, _ = count_jobs.holdout_eval_counts(_training_subjects(spark, tables_dir), percent=70, seed=42)
    return rows


def kfold_accuracy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validation of the count model: each row scored by the model of the other folds."""
    rows, _ = count_jobs.kfold_accuracy_counts(_training_subjects(spark, tables_dir), k=5, seed=42)
    return rows


# ---------------------------------------------------------------- hashed model


def hash_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each de-duplicated subject hashed whole into one of 100 buckets."""
    return hm.hash_subjects(_dedup(spark, tables_dir))


def hash_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed word frequencies of each de-duplicated subject over 100 buckets."""
    return hm.hash_tokens(_dedup(spark, tables_dir)).select("subject", "label", "bucket", "tf")


def fit_multinomial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes over hashed words of all de-duplicated subjects."""
    dedup = _kept(_dedup(spark, tables_dir))
    return hm.fit_multinomial(hm.hash_tokens(dedup), dedup)


def fit_multinomial_subject_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes with each whole de-duplicated subject as one hashed term."""
    dedup = _kept(_dedup(spark, tables_dir))
    return hm.fit_multinomial(hm.hash_subjects(dedup), dedup)


def predict_multinomial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated subjects scored by the stored hashed model from their word buckets."""
    return hm.predict_multinomial(_dedup(spark, tables_dir), legacy_hashed_model(spark, tables_dir))


def bucket_collision_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words and spam and ham occurrences per hash bucket."""
    return hm.bucket_collision_census(_dedup(spark, tables_dir))


def load_hashed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hashed model as one row per class and bucket."""
    return legacy_hashed_model(spark, tables_dir).table


def save_hashed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all de-duplicated subjects' words, save in the library layout, read back."""
    model = hashed_jobs.fit_word_model(_dedup(spark, tables_dir))
    target = new_run_folder(spark, "hashed_model")
    hashed_store.save_hashed_model(model, target)
    return spark.read.parquet(f"{target}/data")


# ---------------------------------------------------------------- model files


def load_count_model_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored count model's header: priors and sizes."""
    return model_text.load_count_model_stats(tables.legacy_count_model_lines(spark, tables_dir))


def load_count_model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored count model's words with their counts; the last line for a word wins."""
    return model_text.load_count_model_terms(tables.legacy_count_model_lines(spark, tables_dir))


def validate_count_model_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem lines of the legacy model file, also written to a quarantine table."""
    problems = model_text.validate_count_model_text(tables.legacy_count_model_lines(spark, tables_dir))
    target = new_run_folder(spark, "count_model_quarantine")
    problems.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def save_count_model_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the count model from the corpus, write its text layout and read the lines back."""
    build = _corpus_model(spark, tables_dir)
    target = new_run_folder(spark, "count_model_text")
    model_text.save_count_model_text(build.model, target, build.header)
    return model_text.read_numbered_lines(spark, target)


# ---------------------------------------------------------------- jobs


def build_count_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count build job at percent 100: stores the model, returns the report row."""
    build = count_jobs.build_count_model(labeled_messages(spark, tables_dir), model_path=new_run_folder(spark, "count_model"))
    return build.report


def predict_with_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incoming delivery classified once by the stored count model."""
    return count_jobs.predict_with_counts(tables.incoming_mail(spark, tables_dir), legacy_count_model(spark, tables_dir))


def explain_incoming_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each classified delivery, what each of its words spoke for, the deciding one first."""
    model = cm.persist_model(legacy_count_model(spark, tables_dir))
    header = model.header_values()
    scored = count_jobs.predict_with_counts(tables.incoming_mail(spark, tables_dir), model, header)
    return cm.word_weights(scored, "delivery_id", T.classification_words("subject"), model, header)


def train_and_predict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count model built from the whole corpus, stored, then used on every incoming delivery."""
    build = _corpus_model(spark, tables_dir)
    return count_jobs.predict_with_counts(tables.incoming_mail(spark, tables_dir), build.model, build.header)


def build_hashed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashed build: subjects exported, whole-subject model fitted on ~60% and saved, every subject scored."""
    build = hashed_jobs.build_hashed_model(
        labeled_messages(spark, tables_dir),
        model_path=new_run_folder(spark, "hashed_model"),
        subjects_path=new_run_folder(spark, "subjects"),
        unit="subject",
    )
    return build.rows


def build_hashed_model_word_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashed build with word features in training and scoring, on the same seeded split."""
    build = hashed_jobs.build_hashed_model(
        labeled_messages(spark, tables_dir), model_path=new_run_folder(spark, "hashed_model"), unit="word"
    )
    return build.rows


def predict_with_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incoming delivery classified once by the stored hashed model."""
    return hashed_jobs.predict_with_hashes(tables.incoming_mail(spark, tables_dir), legacy_hashed_model(spark, tables_dir))


def train_and_predict_hashed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed-word model fitted on all de-duplicated subjects, used on every incoming delivery."""
    model = hashed_jobs.fit_word_model(_dedup(spark, tables_dir))
    return hashed_jobs.predict_with_hashes(tables.incoming_mail(spark, tables_dir), model)


def write_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated subjects written as text in one folder per class, read back."""
    target = new_run_folder(spark, "subjects")
    subjects = _kept(_dedup(spark, tables_dir))
    sinks.write_subjects(subjects, target)
    subjects.unpersist()
    return sinks.read_subjects(spark, target)


def write_predictions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count verdicts written to a table partitioned by arrival day, read back."""
    preds = count_jobs.predict_with_counts(
        tables.incoming_mail(spark, tables_dir), legacy_count_model(spark, tables_dir), carry=("arrived_at",)
    )
    target = new_run_folder(spark, "predictions_by_day")
    sinks.write_predictions_by_day(preds.select("delivery_id", "prediction", "verdict", "arrived_at"), target)
    return spark.read.parquet(target).select("delivery_id", "day", "prediction", "verdict")


# ---------------------------------------------------------------- evaluation and reports


def evaluate_legacy_count_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored count model measured on the labelled corpus, one verdict per message."""
    scored = count_jobs.classify_messages_with_counts(labeled_messages(spark, tables_dir), legacy_count_model(spark, tables_dir))
    return evaluation_summary(scored)


def evaluate_legacy_hashed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hashed model measured on the labelled corpus, one verdict per message."""
    scored = hashed_jobs.classify_messages_with_hashes(labeled_messages(spark, tables_dir), legacy_hashed_model(spark, tables_dir))
    return evaluation_summary(scored)


def compare_classifier_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of count and hashed verdicts on incoming deliveries."""
    incoming = tables.incoming_mail(spark, tables_dir)
    counts = count_jobs.predict_with_counts(incoming, legacy_count_model(spark, tables_dir)).select(
        "delivery_id", F.col("prediction").alias("count_prediction")
    )
    hashed = hashed_jobs.predict_with_hashes(incoming, legacy_hashed_model(spark, tables_dir)).select(
        "delivery_id", F.col("prediction").alias("hashed_prediction")
    )
    both = counts.join(hashed, "delivery_id", "full_outer")
    return both.groupBy("count_prediction", "hashed_prediction").agg(F.count("*").alias("n_messages"))


def spam_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deliveries and how many the stored count model flags as spam."""
    preds = count_jobs.predict_with_counts(
        tables.incoming_mail(spark, tables_dir), legacy_count_model(spark, tables_dir), carry=("arrived_at",)
    )
    pred = F.col("prediction")
    per_day = preds.groupBy(T.utc_day("arrived_at").alias("day")).agg(
        F.count("*").alias("n_messages"),
        F.count_if(pred == 1).alias("n_spam"),
        F.count_if(pred == 0).alias("n_ham"),
        F.count_if(pred.isNull()).alias("n_unscored"),
    )
    return per_day.withColumn("spam_share", F.try_divide(F.col("n_spam").cast("double"), F.col("n_spam") + F.col("n_ham")))


def spam_rate_by_mailbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox, deliveries and the share the stored count model flags as spam."""
    preds = count_jobs.predict_with_counts(
        tables.incoming_mail(spark, tables_dir), legacy_count_model(spark, tables_dir), carry=("mailbox",)
    )
    pred = F.col("prediction")
    return preds.groupBy("mailbox").agg(
        F.count("*").alias("n_messages"),
        F.count_if(pred == 1).alias("n_spam"),
        F.try_divide(F.count_if(pred == 1).cast("double"), F.count(pred)).alias("spam_share"),
    )


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of corpus messages with identical bytes, with their labels."""
    return audit.duplicate_groups(_messages_with_content(spark, tables_dir))


def corpus_listing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus folder, entries read as messages and entries skipped, by reason."""
    entries = corpus.corpus_entries(tables.mail_files(spark, tables_dir), tables.corpus_dirs(spark, tables_dir))
    return audit.corpus_listing_audit(entries)


def quarantine_unparseable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot train cleanly, with reasons, written to their own table."""
    reasons = audit.quarantine_reasons(_messages_with_content(spark, tables_dir))
    target = new_run_folder(spark, "message_quarantine")
    reasons.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- approximate


def approx_vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of the count model's three sizes."""
    return approx.approx_vocabulary_sizes(sj.tokenize(_kept(_training_subjects(spark, tables_dir))))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent trimmed words of the training subjects with their counts."""
    return approx.frequent_terms(sj.tokenize(_kept(_training_subjects(spark, tables_dir))))


def approx_distinct_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned subjects per label."""
    return approx.approx_distinct_subjects(sj.hashed_subjects(labeled_messages(spark, tables_dir)))


# ---------------------------------------------------------------- merges


def rescore_predictions_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start from legacy verdicts, rebuild the model from the corpus, merge the new verdicts.

    The predictions table is a folder of snapshots; the merge writes a new
    snapshot only when it changes something, so running it again is a no-op.
    """
    incoming = tables.incoming_mail(spark, tables_dir)
    table = new_run_folder(spark, "predictions")
    legacy = count_jobs.predict_with_counts(incoming, legacy_count_model(spark, tables_dir))
    legacy.write.mode("errorifexists").parquet(f"{table}/v=0")
    build = _corpus_model(spark, tables_dir)
    fresh = count_jobs.predict_with_counts(incoming, build.model, build.header).persist()
    version = 0
    for _ in range(2):
        current = spark.read.parquet(f"{table}/v={version}")
        merged, changes = sinks.merge_by_key(current, fresh, ["delivery_id"])
        if changes.limit(1).count() == 0:
            break
        version += 1
        merged.write.mode("errorifexists").parquet(f"{table}/v={version}")
    return spark.read.parquet(f"{table}/v={version}").select(*count_jobs.PREDICTION_COLUMNS)


# ---------------------------------------------------------------- streams


def incremental_corpus_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the corpus listing into a messages table until drained; return the table."""
    run = new_run_folder(spark, "corpus_ingest")
    listing = streams.stream_parquet_table(spark, tables_dir, "mail_files")
    query = streams.ingest_corpus(listing, tables.corpus_dirs(spark, tables_dir), f"{run}/messages", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.read_messages_table(spark, f"{run}/messages")


def merge_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the corpus listing into a stored term-count table by upserts; return the current table."""
    run = new_run_folder(spark, "term_store")
    listing = streams.stream_parquet_table(spark, tables_dir, "mail_files")
    query = streams.merge_term_counts(listing, tables.corpus_dirs(spark, tables_dir), f"{run}/store", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.read_current_model(spark, f"{run}/store").terms


def classify_incoming_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the stream of deliveries once each with the legacy count model; return the verdicts."""
    run = new_run_folder(spark, "verdict_stream")
    incoming = streams.stream_parquet_table(spark, tables_dir, "incoming_mail")
    query = streams.classify_incoming(incoming, legacy_count_model(spark, tables_dir), f"{run}/verdicts", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.read_verdicts(spark, f"{run}/verdicts")


def windowed_spam_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly delivery and verdict counts from the stream of deliveries."""
    run = new_run_folder(spark, "hourly_counts")
    incoming = streams.stream_parquet_table(spark, tables_dir, "incoming_mail")
    query = streams.windowed_spam_counts(incoming, legacy_count_model(spark, tables_dir), f"{run}/counts", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.read_windowed_counts(spark, f"{run}/counts")


# ---------------------------------------------------------------- job reports


def kfold_fold_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold of the five-fold cross-validation: rows, accuracy and the mean accuracy of all folds."""
    _, per_fold = count_jobs.kfold_accuracy_counts(_training_subjects(spark, tables_dir), k=5, seed=42)
    return per_fold


def holdout_accuracy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the count model trained on a seeded exact 70%."""
    _, report = count_jobs.holdout_eval_counts(_training_subjects(spark, tables_dir), percent=70, seed=42)
    return report


def hashed_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the hashed build, for whole-subject and for word features."""
    messages = labeled_messages(spark, tables_dir)
    reports = [
        hashed_jobs.build_hashed_model(messages, unit=unit).report.select(F.lit(unit).alias("unit"), "n_test", "holdout_accuracy")
        for unit in ("subject", "word")
    ]
    return reports[0].unionByName(reports[1])


def corpus_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus folder: entries listed and files read as messages, as the hashed build reports."""
    entries = corpus.corpus_entries(tables.mail_files(spark, tables_dir), tables.corpus_dirs(spark, tables_dir))
    return hashed_jobs.folder_file_counts(entries)


def duplicate_message_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message that has byte-identical copies, with its group's smallest msg_id."""
    return audit.duplicate_members(_messages_with_content(spark, tables_dir))


def corpus_owner_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner of corpus entries: entries, messages read per class and the spam share."""
    entries = corpus.corpus_entries(tables.mail_files(spark, tables_dir), tables.corpus_dirs(spark, tables_dir))
    return audit.owner_report(entries)
