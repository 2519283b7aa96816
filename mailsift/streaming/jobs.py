"""Incremental jobs on Structured Streaming.

All jobs take a streaming DataFrame (any source: a folder of Parquet files,
a message bus) and keep their progress in a checkpoint folder, so a stopped
job resumes where it left off:

* ``ingest_corpus``: corpus listing rows -> messages table (append, file sink,
  exactly once through the sink's commit log).
* ``merge_term_counts``: corpus listing rows -> a stored term-count table
  kept current by upserts; each micro-batch writes the buckets of words that
  it changes, on top of the snapshot before it, so a replayed batch rewrites
  the same buckets.
* ``classify_incoming``: deliveries -> verdicts table, each delivery once.
* ``windowed_spam_counts``: deliveries -> hourly counts.

Each delivery counts once, however late a repeat comes and whatever the order in
which files arrive. The verdicts already stored say which deliveries are known:
they lie in folders by ranges of ids, and a batch looks into the folders of its
own ids. So the stream keeps no state. With ``lateness`` given, repeats are
dropped in the stream's state instead: redeliveries repeat their ``arrived_at``, so
de-duplicating on (delivery_id, arrived_at) behind a watermark keeps only
the last ``lateness`` of event time, and rows later than that are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.functions.text import decode_utf8, trim_control
from mailsift.operators import count_model as cm
from mailsift.operators.subjects import tokenize, training_subjects
from mailsift.plans.count_jobs import PREDICTION_COLUMNS, classification_subject, score_classification_subjects
from mailsift.sources.corpus import MESSAGE_COLUMNS, corpus_entries, incoming_columns, message_candidates
from mailsift.sources.storage import delete_folder, is_directory, numbered_folders, path_exists

# A bounded-state choice for ``lateness``: a 3-day lateness bound plus a day of
# slack, so a row exactly at the bound is never taken as late.
BOUNDED_LATENESS = "4 days"
# Delivery ids of one folder of a verdict table.
RANGE_IDS = 1_000_000
KEPT_SNAPSHOTS = 3


def stream_parquet_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table under ``folder`` read as a stream, with the schema of its files.

    A table stored as a folder (``<name>.parquet/part-*.parquet``) is streamed
    file by file from that folder. Otherwise ``<name>.parquet`` is streamed, and with
    it slices dropped beside it as ``<name>-<anything>.parquet``.
    """
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, table):
        source, options = table, {}
    else:
        source, options = folder, {"pathGlobFilter": f"{name}{{,-*}}.parquet"}
    schema = spark.read.options(**options).parquet(source).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- corpus ingest


def ingest_corpus(
    listing: DataFrame, corpus_dirs: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the messages of each batch of listing rows to a Parquet messages table.

    The same entries are skipped as in a batch scan. The file sink records
    each committed batch in its log, and the checkpoint records the source
    offsets, so after a stop the job neither repeats nor loses files.
    """
    entries = corpus_entries(message_candidates(listing), corpus_dirs)
    messages = entries.where(F.col("kind") == "message").select(
        "msg_id", decode_utf8("content").alias("raw"), "label"
    )
    writer = messages.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer, available_now)


def read_messages_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*MESSAGE_COLUMNS)


# ---------------------------------------------------------------- term-count upserts
#
# A store keeps words in buckets by hash, terms and vocabulary alike. Snapshot ``version=n``
# holds the buckets that batch n changed and a manifest: for every bucket, the version that
# has it and its three sizes. The model header is the sum of the sizes.

MANIFEST_SCHEMA = "bucket int, buckets int, held_by long, spam_types long, ham_types long, vocab_size long"
TERMS_SCHEMA = "token string, spam_count bigint, ham_count bigint"


def _latest_version(spark: SparkSession, store: str, below: int = 1 << 62) -> int | None:
    """The newest complete snapshot before ``below``. The manifest is written last, so it marks a snapshot as complete."""
    return max((v for v in numbered_folders(spark, f"{store}/manifest", "version=") if v < below), default=None)


def _manifest(spark: SparkSession, store: str, version: int | None) -> dict[int, Row]:
    """The manifest's row of each bucket that has words; never more rows than the store has buckets."""
    if version is None:
        return {}
    return {r.bucket: r for r in spark.read.parquet(f"{store}/manifest/version={version}").collect()}


def _buckets(spark: SparkSession, store: str, part: str, schema: str, held_by: dict[int, int]) -> DataFrame:
    """The rows of the given buckets, each from the version that holds it."""
    folders = [f"{store}/{part}/version={version}/bucket={bucket}" for bucket, version in held_by.items()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _bucket(buckets: int) -> Column:
    """The bucket of ``token``; its untrimmed forms share it, so one manifest serves both tables."""
    return F.pmod(F.xxhash64(trim_control("token")), F.lit(buckets)).cast("int").alias("bucket")


def merge_batch_term_counts(batch: DataFrame, corpus_dirs: DataFrame, store: str, batch_id: int, buckets: int = 32) -> list[str]:
    """Merge one batch of listing rows into the stored model; returns the folders it made obsolete.

    Only the buckets of the batch's words are read and written again. Snapshot
    ``version=batch_id`` builds on the newest snapshot before it, so replaying a batch after a
    failure rewrites the same snapshot and adds nothing twice. The batch's words are kept while
    both tables are written, so its mail is parsed once. ``buckets`` counts for a new store;
    a stored model keeps the number it was made with.
    """
    spark = batch.sparkSession
    previous = _latest_version(spark, store, batch_id)
    manifest = _manifest(spark, store, previous)
    buckets = next((r.buckets for r in manifest.values()), buckets)
    entries = corpus_entries(message_candidates(batch), corpus_dirs).where(F.col("kind") == "message")
    messages = entries.select("msg_id", decode_utf8("content").alias("raw"), "label")
    tokens = tokenize(training_subjects(messages)).persist()
    touched = sorted(r.bucket for r in tokens.select(_bucket(buckets)).distinct().collect())
    held_by = {b: manifest[b].held_by for b in touched if b in manifest}

    old_terms = _buckets(spark, store, "terms", TERMS_SCHEMA, held_by)
    terms = old_terms.unionByName(cm.count_terms(tokens)).withColumn("bucket", _bucket(buckets)).repartition("bucket")
    terms = terms.groupBy("bucket", "token").agg(F.sum("spam_count").alias("spam_count"), F.sum("ham_count").alias("ham_count"))
    old_vocabulary = _buckets(spark, store, "vocabulary", "token string", held_by)
    vocabulary = old_vocabulary.unionByName(cm.build_vocabulary(tokens)).withColumn("bucket", _bucket(buckets)).repartition("bucket").distinct()
    for part, rows in (("terms", terms), ("vocabulary", vocabulary)):
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/{part}/version={batch_id}")
    tokens.unpersist()

    changed = {}
    if touched:
        written = lambda part, schema: spark.read.schema(f"{schema}, bucket int").parquet(f"{store}/{part}/version={batch_id}")
        words = written("terms", TERMS_SCHEMA).select("bucket", (F.col("spam_count") > 0).alias("s"), (F.col("ham_count") > 0).alias("h"), F.lit(False).alias("v"))
        forms = written("vocabulary", "token string").select("bucket", F.lit(False).alias("s"), F.lit(False).alias("h"), F.lit(True).alias("v"))
        sizes = words.unionByName(forms).groupBy("bucket").agg(*(F.count_if(c).alias(c) for c in "shv")).collect()
        changed = {r.bucket: (r.bucket, buckets, batch_id, r.s, r.h, r.v) for r in sizes}
    rows = [tuple(r) for b, r in manifest.items() if b not in changed] + [*changed.values()]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{store}/manifest/version={batch_id}")
    return [f"{store}/{part}/version={version}/bucket={b}" for b, version in held_by.items() for part in ("terms", "vocabulary")]


def merge_term_counts(
    listing: DataFrame, corpus_dirs: DataFrame, store: str, checkpoint: str, available_now: bool = True, buckets: int = 32
) -> StreamingQuery:
    """Keep a stored count model current from a stream of corpus listing rows.

    Of the snapshots that this run writes, the last KEPT_SNAPSHOTS stay readable, so that
    readers of a recent one can finish. Folders of earlier runs are left as they are.
    """
    written: list[tuple[int, list[str]]] = []
    made: set[int] = set()

    def merge(batch: DataFrame, batch_id: int) -> None:
        written.append((batch_id, merge_batch_term_counts(batch, corpus_dirs, store, batch_id, buckets)))
        made.add(batch_id)
        if len(written) > KEPT_SNAPSHOTS:
            old, _ = written.pop(0)
            delete_folder(batch.sparkSession, f"{store}/manifest/version={old}")  # without it, the snapshot isn't chosen
            for folder in written[0][1]:  # replaced by the oldest snapshot that stays
                if int(folder.split("version=")[1].split("/")[0]) in made:
                    delete_folder(batch.sparkSession, folder)

    return _run(listing.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now)


def read_current_model(spark: SparkSession, store: str) -> cm.CountModel:
    """The newest snapshot of a store kept by ``merge_term_counts``."""
    latest = _latest_version(spark, store)
    if latest is None:
        raise FileNotFoundError(f"no term-count snapshot under {store}")
    manifest = _manifest(spark, store, latest)
    sizes = spark.read.parquet(f"{store}/manifest/version={latest}").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("spam_types", "ham_types", "vocab_size")))
    return cm.CountModel(_buckets(spark, store, "terms", TERMS_SCHEMA, {b: r.held_by for b, r in manifest.items()}), cm.class_priors(sizes))


# ---------------------------------------------------------------- incoming mail


def streamed_subjects(incoming: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming deliveries with their classification subject, cut from the raw message.

    With ``lateness`` each delivery comes once, by state that is dropped behind the watermark
    (see the module notes). The state holds keys, not messages.
    """
    rows = incoming_columns(incoming).select("delivery_id", "arrived_at", classification_subject().alias("subject"))
    if lateness is None:
        return rows
    return rows.withWatermark("arrived_at", lateness).dropDuplicates(["delivery_id", "arrived_at"])


def _id_range() -> Column:
    return F.coalesce(F.expr(f"delivery_id div {RANGE_IDS}"), F.lit(0)).alias("id_range")


def new_deliveries(batch: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """The batch's deliveries that no earlier batch stored under ``table_path``, each once.

    What this batch stored before a failure doesn't count, so a replay gives the same rows.
    """
    spark = batch.sparkSession
    ranges = [r.id_range for r in batch.select(_id_range()).distinct().collect()]  # a range has RANGE_IDS ids
    folders = [f for f in (f"{table_path}/id_range={r}" for r in ranges) if path_exists(spark, f)]
    batch = batch.dropDuplicates(["delivery_id"])
    if not folders:
        return batch
    stored = spark.read.schema("delivery_id bigint, batch_id bigint").option("basePath", table_path).parquet(*folders)
    known = stored.where(F.col("batch_id") < batch_id).select(F.col("delivery_id").alias("_known"))
    return batch.join(known, F.col("delivery_id").eqNullSafe(F.col("_known")), "left_anti")


def store_deliveries(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Store a batch's rows by id range; a replayed batch replaces its own rows."""
    placed = rows.withColumns({"id_range": _id_range(), "batch_id": F.lit(batch_id).cast("long")})
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range", "batch_id").parquet(table_path)


def classify_incoming(
    incoming: DataFrame, model: cm.CountModel, table_path: str, checkpoint: str,
    lateness: str | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Classify each delivery once and append its verdict to a table.

    Each micro-batch is scored with the batch plan of the count predict job
    and written to its own ``batch_id=`` folders, replaced on replay, so a
    restart neither repeats nor loses verdicts. The model's term table is
    kept in memory and disk for the life of the stream instead of being
    rebuilt from its source in every micro-batch.
    """
    model = cm.persist_model(model)
    header = model.header_values()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if lateness is None:
            batch = new_deliveries(batch, table_path, batch_id)
        scored = score_classification_subjects(batch, model, header)
        store_deliveries(scored.select(*PREDICTION_COLUMNS), table_path, batch_id)

    writer = streamed_subjects(incoming, lateness).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_verdicts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*PREDICTION_COLUMNS)


def windowed_spam_counts(
    incoming: DataFrame, model: cm.CountModel, table_path: str, checkpoint: str,
    lateness: str | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Hourly counts of distinct deliveries and verdicts, kept per micro-batch.

    Each batch writes its partial counts per hour window to its own
    ``batch_id=`` folder (replaced on replay); ``read_windowed_counts`` adds
    them up. Late rows land in their own hour whatever batch brings them. The ids
    counted are stored beside the counts, so that repeats are known.
    """
    model = cm.persist_model(model)
    header = model.header_values()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if lateness is None:
            batch = new_deliveries(batch, f"{table_path}/deliveries", batch_id).persist()
            store_deliveries(batch.select("delivery_id"), f"{table_path}/deliveries", batch_id)
        scored = score_classification_subjects(batch, model, header, carry=("arrived_at",))
        pred = F.col("prediction")
        partial = scored.groupBy(F.window("arrived_at", "1 hour").alias("w")).agg(
            F.count("*").alias("n_messages"),
            F.count_if(pred == 1).alias("n_spam"),
            F.count_if(pred == 0).alias("n_ham"),
            F.count_if(pred.isNull()).alias("n_unscored"),
        )
        partial = partial.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages", "n_spam", "n_ham", "n_unscored")
        partial.write.mode("overwrite").parquet(f"{table_path}/counts/batch_id={batch_id}")
        batch.unpersist()

    writer = streamed_subjects(incoming, lateness).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_windowed_counts(spark: SparkSession, table_path: str) -> DataFrame:
    partials = spark.read.parquet(f"{table_path}/counts")
    return partials.groupBy("window_start", "window_end").agg(
        *(F.sum(c).cast("long").alias(c) for c in ("n_messages", "n_spam", "n_ham", "n_unscored"))
    )
