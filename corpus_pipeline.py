"""Documents to training sequences: drop what shouldn't be learned, then pack the rest.

Each stage takes the documents that the one before kept. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from mailsift.llm.queries import tokenizer_file
from mailsift.llm.storage import stored
from mailsift.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score 0.5 or more for toxicity."""
    labels = read_table(spark, sf_dir, "labels").filter(~toxicity.in_fold("doc_id", 0))
    scored = toxicity.with_toxicity(docs, toxicity.train_toxicity(docs, labels), score_col="__toxicity")
    return scored.filter(F.col("__toxicity") < 0.5).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are at most two bits apart."""
    return near_duplicates.one_of_each_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    found = decontamination.contamination(keyed, read_table(spark, sf_dir, "benchmark"), id_col="__key")
    leaked = found.filter("contaminated").select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(leaked, "__key", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secret_scan.without_secrets(docs, secret_scan.find_secrets(docs, tokenizer_file("piece_bpe_32k.model")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
