"""Readers for the mail tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "corpus_dirs",
    "mail_files",
    "incoming_mail",
    "legacy_count_model_lines",
    "legacy_hashed_model",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def corpus_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_dirs")


def mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_files")


def incoming_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incoming_mail")


def legacy_count_model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_count_model_lines")


def legacy_hashed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_hashed_model")
