"""The pipeline on invented documents: what goes, what stays, and odd rows."""

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
import corpus_pipeline


def test_each_stage_drops_its_own_kind(spark, scratch):
    rng = random.Random(2)
    text = lambda: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(120))
    docs = [(i, text(), "en", "a", 0) for i in range(40)]
    passage = text()
    docs += [(50, docs[0][1], "en", "b", 0), (51, f"{text()} {passage} {text()}", "en", "a", 0)]
    docs += [(52 + i, f"you stupid idiot {text()} worthless scum", "en", "a", 0) for i in range(4)]
    docs += [(60, f'{text()} secret_key = "Zx81{"q7Rt" * 8}"', "en", "a", 0), (61, None, None, None, None), (62, "", "", "", 0), (0, *docs[0][1:])]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(50 < i < 60 and i != 51)) for i, *_ in docs[:46]]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    rows, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.stored(stage(spark, rows, scratch), name)
        assert rows.dtypes == spark.createDataFrame([], schema).dtypes
        left[name] = sorted(r.doc_id for r in rows.collect())
    ids = sorted(d[0] for d in docs)
    assert left["toxicity"] == [i for i in ids if not 52 <= i < 56]
    assert left["near_duplicates"] == [*range(40), 51, 60, 61]  # 61 and 62 have no words: near duplicates
    assert left["benchmark_decontamination"] == left["secret_scans"] == [*range(40), 60, 61]
    assert [r.text[-11:] for r in rows.collect() if r.doc_id == 60] == [' "[secret]"']
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {*range(40), 60, 61}
