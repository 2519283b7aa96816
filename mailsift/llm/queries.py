"""The corpus operators over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import collocations, decontamination, fingerprints, html_text, lexical_search, lm_scores, near_duplicates, nearest_vectors, packing, personal_data, secret_scan, token_counts, toxicity
from mailsift.tables import read_table


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data, plain and disguised, in every document."""
    return personal_data.personal_data(read_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a lexicon weighted from the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a subword model learned from four fifths of them.

    The fifth kept out is told by the CRC-32 of the id; ``held_out`` marks it.
    """
    held_out = toxicity.in_fold("doc_id", 1)
    scores = lm_scores.lm_scores(read_table(spark, tables_dir, "documents"), ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, compare it with an edited copy and count documents like it."""
    return fingerprints.similar_documents(read_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find possible secrets in every document and tell real ones from look-alikes."""
    return secret_scan.find_secrets(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of every document is benchmark text."""
    return decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in at most two bits."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens under a unigram subword vocabulary."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def main_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine the 2000 strongest phrases of each language of the documents."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), least=100, top=2000)


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item and return its ten best."""
    return lexical_search.ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), top=10)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings of every twentieth one."""
    return nearest_vectors.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, top=20)
