"""Streaming jobs: restarts, batch sizes and redeliveries do not change the result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mailsift import tables
from mailsift.plans import catalog, count_jobs
from mailsift.streaming import jobs


def _stage(df, folder, name, parts):
    """Write a table as several Parquet files, one per slice of its ordering key."""
    paths = []
    for i, part in enumerate(parts):
        out = f"{folder}/_staging/{name}-{i}"
        df.where(part).coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def _release(spark, staged, target_folder, name, i):
    """Make slice i visible to the stream as ``<name>-<i>.parquet`` in the source folder."""
    import glob
    import shutil

    part = glob.glob(f"{staged[i]}/*.parquet")[0]
    shutil.copy(part, f"{target_folder}/{name}-{i}.parquet")


@pytest.fixture()
def corpus_slices(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    listing = tables.mail_files(spark, tables_dir)
    ids = sorted(r.file_id for r in listing.select("file_id").collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    parts = [F.col("file_id") < cut1, (F.col("file_id") >= cut1) & (F.col("file_id") < cut2), F.col("file_id") >= cut2]
    staged = _stage(listing, scratch, "mail_files", parts)
    source = f"{scratch}/source"
    import os

    os.makedirs(source)
    return tables_dir, staged, source


def test_ingest_resumes_without_gaps_or_repeats(spark, scratch, corpus_slices):
    tables_dir, staged, source = corpus_slices
    dirs = tables.corpus_dirs(spark, tables_dir)
    out, ckpt = f"{scratch}/messages", f"{scratch}/ckpt"
    for i in range(3):
        _release(spark, staged, source, "mail_files", i)
        listing = jobs.stream_parquet_table(spark, source, "mail_files", max_files_per_trigger=1)
        jobs.ingest_corpus(listing, dirs, out, ckpt).awaitTermination()
        if i == 1:
            # A restart with nothing new must not repeat anything.
            jobs.ingest_corpus(jobs.stream_parquet_table(spark, source, "mail_files"), dirs, out, ckpt).awaitTermination()
    got = jobs.read_messages_table(spark, out)
    want = catalog.scan_labeled_mail(spark, tables_dir)
    assert got.count() == want.count() == got.select("msg_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_term_merge_matches_batch_counts_and_replay_is_harmless(spark, scratch, corpus_slices):
    tables_dir, staged, source = corpus_slices
    dirs = tables.corpus_dirs(spark, tables_dir)
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    for i in range(3):
        _release(spark, staged, source, "mail_files", i)
        jobs.merge_term_counts(jobs.stream_parquet_table(spark, source, "mail_files"), dirs, store, ckpt).awaitTermination()
    model = jobs.read_current_model(spark, store)
    want = catalog.count_terms(spark, tables_dir)
    assert model.terms.exceptAll(want).count() == 0 and want.exceptAll(model.terms).count() == 0
    # Replaying the last batch rewrites the same snapshot.
    last = spark.read.parquet(*[f"{source}/mail_files-2.parquet"])
    latest = max(r.version for r in spark.read.parquet(f"{store}/manifest").select("version").distinct().collect())
    jobs.merge_batch_term_counts(last, dirs, store, latest)
    again = jobs.read_current_model(spark, store).terms
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    header = jobs.read_current_model(spark, store).header_values()
    batch_header = catalog.class_priors(spark, tables_dir).first()
    assert (header.spam_types, header.ham_types, header.vocab_size) == (batch_header.spam_types, batch_header.ham_types, batch_header.vocab_size)


def test_small_batches_leave_most_buckets_alone(spark, scratch, data_dir):
    tables_dir, store = f"{data_dir}/sf0.001", f"{scratch}/store"
    dirs, files = tables.corpus_dirs(spark, tables_dir), tables.mail_files(spark, tables_dir)
    few = files.where("not is_dir and length > 0").orderBy("file_id").limit(3).persist()
    jobs.merge_batch_term_counts(files.join(few, "file_id", "left_anti"), dirs, store, 0, buckets=200)
    first = {r.bucket: r for r in spark.read.parquet(f"{store}/manifest/version=0").collect()}
    replaced = jobs.merge_batch_term_counts(few, dirs, store, 1)
    second = {r.bucket: r for r in spark.read.parquet(f"{store}/manifest/version=1").collect()}
    untouched = [b for b, r in second.items() if r.held_by == 0]
    assert len(untouched) > len(second) / 2 and all(first[b] == second[b] for b in untouched)
    assert len(replaced) == 2 * len([b for b, r in second.items() if r.held_by == 1 and b in first])
    for _ in range(2):
        got, want = jobs.read_current_model(spark, store), catalog.count_terms(spark, tables_dir)
        assert got.terms.exceptAll(want).count() == 0 and want.exceptAll(got.terms).count() == 0
        assert got.header.first() == catalog.class_priors(spark, tables_dir).select(got.header.columns).first()
        jobs.merge_batch_term_counts(few, dirs, store, 1)  # a replay
    # A batch without messages keeps the model, and later batches build on it.
    assert jobs.merge_batch_term_counts(few.limit(0), dirs, store, 2) == []
    assert jobs.read_current_model(spark, store).terms.exceptAll(want).count() == 0


def test_replaced_snapshots_go_while_recent_ones_stay_readable(spark, scratch, data_dir):
    tables_dir, store, source = f"{data_dir}/sf0.001", f"{scratch}/store", f"{scratch}/mail/mail_files.parquet"
    tables.mail_files(spark, tables_dir).repartition(6).write.parquet(source)
    stream = jobs.stream_parquet_table(spark, f"{scratch}/mail", "mail_files", max_files_per_trigger=1)
    jobs.merge_term_counts(stream, tables.corpus_dirs(spark, tables_dir), store, f"{scratch}/ckpt", buckets=8).awaitTermination()
    versions = jobs.numbered_folders(spark, f"{store}/manifest", "version=")
    assert versions == [3, 4, 5]
    want = catalog.count_terms(spark, tables_dir)
    assert want.exceptAll(jobs.read_current_model(spark, store).terms).count() == 0
    for version in versions:  # every folder that a manifest names is there
        held_by = {r.bucket: r.held_by for r in spark.read.parquet(f"{store}/manifest/version={version}").collect()}
        assert jobs._buckets(spark, store, "terms", jobs.TERMS_SCHEMA, held_by).count() > 0
    assert not os.path.exists(f"{store}/terms/version=0/bucket=0")


def test_classification_stream_drops_redeliveries_across_batches(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    incoming = tables.incoming_mail(spark, tables_dir)
    # Every row goes to two slices, so each delivery is redelivered in a later batch.
    first = incoming.where(F.pmod(F.col("delivery_id"), F.lit(2)) == 0)
    staged = _stage(incoming, scratch, "incoming_mail", [F.lit(True), F.col("delivery_id").isNotNull()])
    staged += _stage(first, scratch, "incoming_more", [F.lit(True)])
    import os

    source = f"{scratch}/source"
    os.makedirs(source)
    model = catalog.legacy_count_model(spark, tables_dir)
    out, ckpt = f"{scratch}/verdicts", f"{scratch}/ckpt"
    for i in range(3):
        _release(spark, staged, source, "incoming_mail", i)
        stream = jobs.stream_parquet_table(spark, source, "incoming_mail", max_files_per_trigger=1)
        jobs.classify_incoming(stream, model, out, ckpt).awaitTermination()
    got = jobs.read_verdicts(spark, out)
    want = count_jobs.predict_with_counts(incoming, model)
    assert got.count() == want.count() == got.select("delivery_id").distinct().count()
    key = ["delivery_id", "subject", "n_tokens", "prediction", "verdict"]
    assert got.select(*key).exceptAll(want.select(*key)).count() == 0


def test_known_deliveries_are_looked_up_by_id_range_without_state(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "RANGE_IDS", 5)
    tables_dir, source = f"{data_dir}/sf0.001", f"{scratch}/mail/incoming_mail.parquet"
    incoming = tables.incoming_mail(spark, tables_dir)
    # Every delivery comes three times, in batches that mix all ids.
    incoming.union(incoming).union(incoming).repartition(5).write.parquet(source)
    model, out, ckpt = catalog.legacy_count_model(spark, tables_dir), f"{scratch}/verdicts", f"{scratch}/ckpt"
    stream = lambda: jobs.stream_parquet_table(spark, f"{scratch}/mail", "incoming_mail", max_files_per_trigger=2)
    jobs.classify_incoming(stream(), model, out, ckpt).awaitTermination()
    want = count_jobs.predict_with_counts(incoming, model).select("delivery_id", "subject", "prediction")
    got = jobs.read_verdicts(spark, out).select("delivery_id", "subject", "prediction")
    assert got.count() == want.count() and want.exceptAll(got).count() == 0
    assert not os.path.exists(f"{ckpt}/state") and len([f for f in os.listdir(out) if f.startswith("id_range=")]) > 2
    # A stop after the last batch's rows were stored, but before it was marked as done: it runs again.
    last = max(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.rename(f"{ckpt}/commits/{name}", f"{scratch}/undone{name}")
    jobs.classify_incoming(stream(), model, out, ckpt).awaitTermination()
    again = jobs.read_verdicts(spark, out).select("delivery_id", "subject", "prediction")
    assert again.count() == want.count() and want.exceptAll(again).count() == 0


def test_windowed_counts_equal_batch_counts(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    model = catalog.legacy_count_model(spark, tables_dir)
    out, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    stream = jobs.stream_parquet_table(spark, tables_dir, "incoming_mail")
    jobs.windowed_spam_counts(stream, model, out, ckpt).awaitTermination()
    jobs.windowed_spam_counts(jobs.stream_parquet_table(spark, tables_dir, "incoming_mail"), model, out, ckpt).awaitTermination()
    got = jobs.read_windowed_counts(spark, out)
    preds = count_jobs.predict_with_counts(tables.incoming_mail(spark, tables_dir), model, carry=("arrived_at",))
    total = got.agg(F.sum("n_messages"), F.sum("n_spam"), F.sum("n_unscored")).first()
    assert tuple(total) == (
        preds.count(), preds.where("prediction = 1").count(), preds.where("prediction IS NULL").count()
    )


def test_classification_stream_on_the_rocksdb_state_store(spark, data_dir, scratch):
    from mailsift.config import RECOMMENDED_CONF

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, RECOMMENDED_CONF[key])
    try:
        tables_dir = f"{data_dir}/odd"
        model = catalog.legacy_count_model(spark, tables_dir)
        stream = jobs.stream_parquet_table(spark, tables_dir, "incoming_mail")
        jobs.classify_incoming(stream, model, f"{scratch}/verdicts", f"{scratch}/ckpt").awaitTermination()
        got = jobs.read_verdicts(spark, f"{scratch}/verdicts")
        want = count_jobs.predict_with_counts(tables.incoming_mail(spark, tables_dir), model)
        assert got.count() == want.count() == got.select("delivery_id").distinct().count()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    incoming = tables.incoming_mail(spark, tables_dir)
    incoming.repartition(3).write.parquet(f"{scratch}/tables/incoming_mail.parquet")
    model = catalog.legacy_count_model(spark, tables_dir)
    stream = jobs.stream_parquet_table(spark, f"{scratch}/tables", "incoming_mail", max_files_per_trigger=1)
    jobs.classify_incoming(stream, model, f"{scratch}/verdicts", f"{scratch}/ckpt").awaitTermination()
    got = jobs.read_verdicts(spark, f"{scratch}/verdicts")
    want = count_jobs.predict_with_counts(incoming, model)
    assert got.count() == want.count() == got.select("delivery_id").distinct().count()


def test_bounded_state_mode_still_counts_each_delivery_once(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    model = catalog.legacy_count_model(spark, tables_dir)
    stream = jobs.stream_parquet_table(spark, tables_dir, "incoming_mail")
    jobs.classify_incoming(stream, model, f"{scratch}/verdicts", f"{scratch}/ckpt", lateness=jobs.BOUNDED_LATENESS).awaitTermination()
    got = jobs.read_verdicts(spark, f"{scratch}/verdicts")
    want = count_jobs.predict_with_counts(tables.incoming_mail(spark, tables_dir), model)
    assert got.count() == want.count() == got.select("delivery_id").distinct().count()
