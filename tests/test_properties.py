"""Properties: results do not depend on partitioning, and stored models predict the same."""

from __future__ import annotations

from pyspark.sql import functions as F

from mailsift import tables
from mailsift.operators import count_model as cm
from mailsift.operators import subjects as sj
from mailsift.plans import catalog, count_jobs, hashed_jobs
from mailsift.sources import hashed_store, model_text


def _same(a, b, cols):
    x = sorted(tuple(r) for r in a.select(*cols).collect())
    y = sorted(tuple(r) for r in b.select(*cols).collect())
    return x == y


def test_count_model_ignores_partitioning(spark, data_dir):
    messages = catalog.labeled_messages(spark, f"{data_dir}/odd")
    one = cm.train_count_model(sj.training_subjects(messages.coalesce(1)))
    many = cm.train_count_model(sj.training_subjects(messages.repartition(11, "label")))
    assert _same(one.terms, many.terms, ["token", "spam_count", "ham_count"])
    assert tuple(one.header.first()) == tuple(many.header.first())
    s1 = cm.score_subjects(sj.training_subjects(messages.coalesce(1)), one)
    s2 = cm.score_subjects(sj.training_subjects(messages.repartition(5)), many)
    assert _same(s1, s2, ["msg_id", "line_no", "prediction"])


def test_hashed_dedup_ignores_partitioning(spark, data_dir):
    messages = catalog.labeled_messages(spark, f"{data_dir}/odd")
    a = hashed_jobs.deduplicated_subjects(messages.coalesce(1))
    b = hashed_jobs.deduplicated_subjects(messages.repartition(9))
    assert _same(a, b, ["subject", "label"])


def test_stored_count_model_predicts_the_same(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    build = count_jobs.build_count_model(catalog.labeled_messages(spark, tables_dir), model_path=f"{scratch}/tables", text_path=f"{scratch}/text")
    incoming = tables.incoming_mail(spark, tables_dir)
    direct = count_jobs.predict_with_counts(incoming, build.model)
    from_text = count_jobs.predict_with_counts(incoming, model_text.load_count_model_text(spark, f"{scratch}/text"))
    assert _same(direct, from_text, ["delivery_id", "prediction", "n_tokens"])
    a = {r.delivery_id: r.log_spam for r in direct.collect()}
    b = {r.delivery_id: r.log_spam for r in from_text.collect()}
    # The text layout stores the priors as single-precision decimals.
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-6 for k in a)


def test_stored_hashed_model_predicts_the_same(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    model = hashed_jobs.fit_word_model(catalog.dedup_subjects(spark, tables_dir))
    hashed_store.save_hashed_model(model, f"{scratch}/hashed")
    loaded = hashed_store.load_hashed_model_dir(spark, f"{scratch}/hashed")
    incoming = tables.incoming_mail(spark, tables_dir)
    a = hashed_jobs.predict_with_hashes(incoming, model)
    b = hashed_jobs.predict_with_hashes(incoming, loaded)
    assert _same(a, b, ["delivery_id", "prediction"])
    assert a.where(F.col("prediction").isNotNull()).count() > 0
