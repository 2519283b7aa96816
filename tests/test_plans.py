"""Plan checks: every query stays inside the JVM and joins only on keys."""

from __future__ import annotations

import pytest

from mailsift.plans import catalog

STREAMS = {"incremental_corpus_ingest", "merge_term_counts", "classify_incoming_stream", "windowed_spam_counts_stream"}
QUERIES = sorted(
    name for name, fn in vars(catalog).items()
    if callable(fn) and getattr(fn, "__module__", "") == catalog.__name__ and not name.startswith("_")
    and name not in {"labeled_messages", "legacy_count_model", "legacy_hashed_model"} | STREAMS
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
             "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_and_no_pairing_joins(spark, data_dir, name):
    df = getattr(catalog, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan holds {node}"


def test_hashed_prediction_needs_one_shuffle(spark, data_dir):
    df = catalog.predict_with_hashes(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_scans_read_only_needed_columns(spark, data_dir):
    df = catalog.predict_with_counts(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<delivery_id:bigint,content:binary>" in plan


def test_message_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = catalog.count_terms(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "content" in line]
    assert pushed and "IsNotNull(content)" in pushed[0] and "EqualTo(is_dir,true)" in pushed[0]
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "content" in line]
    assert schemas and all("owner" not in line and "modified_at" not in line for line in schemas)
