"""The count model's text layout, and its table layout.

Text layout, one line each: ham prior, spam prior (single-precision decimal
text), spam word types, ham word types, vocabulary size, then one
``word;spam_count;ham_count`` line per word. Reading tolerates repeated words
(the last valid line wins) and malformed lines (skipped and reported).

Table layout: ``<path>/terms`` and ``<path>/header`` as Parquet.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as St

from mailsift.functions.text import trim_control
from mailsift.operators.count_model import HEADER_COLUMNS, TERM_COLUMNS, CountHeader, CountModel, class_priors, vocabulary_sizes
from mailsift.sources.storage import write_single_file

HEADER_LINES = 5
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER = r"\A[+-]?[0-9]+\z"
BODY_LINE = r"\A([^;]+);([0-9]+);([0-9]+)\z"


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with exact 0-based line numbers, read in parallel.

    Each file split is read by its own task; a split's first line number is
    the count of lines in the splits before it (ordered by file and offset),
    from a table with one row per split. Files are numbered one after the
    other in path order.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = raw.groupBy("_file", "_start").agg(F.min("_id").alias("_first_id"), F.count("*").alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", "_first_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = raw.join(offsets, ["_file", "_start"])
    return numbered.select(
        (F.col("_offset") + F.col("_id") - F.col("_first_id")).cast("long").alias("line_no"), "line"
    )


def _parse_decimal(line):
    t = trim_control(line)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def _parse_integer(line):
    t = trim_control(line)
    return F.when(t.rlike(INTEGER), t.try_cast("bigint"))


def _header_rows(lines: DataFrame) -> DataFrame:
    """The five lines with the lowest line_no, with their position 1..5 (top-k, then 5 rows)."""
    top = lines.select("line_no", "line").orderBy("line_no").limit(HEADER_LINES)
    return top.withColumn("_pos", F.row_number().over(Window.orderBy("line_no")))


_PARSERS = (
    ("p_ham", _parse_decimal),
    ("p_spam", _parse_decimal),
    ("spam_types", _parse_integer),
    ("ham_types", _parse_integer),
    ("vocab_size", _parse_integer),
)


def load_count_model_stats(lines: DataFrame) -> DataFrame:
    """One row of priors and sizes from the five header lines; unparsable values are null."""
    rows = _header_rows(lines)
    aggs = [
        F.max(F.when(F.col("_pos") == pos, parse(F.col("line")))).alias(name)
        for pos, (name, parse) in enumerate(_PARSERS, start=1)
    ]
    return rows.agg(*aggs).select(*HEADER_COLUMNS)


def _body(lines: DataFrame) -> DataFrame:
    header = _header_rows(lines).select("line_no")
    body = lines.select("line_no", "line").join(F.broadcast(header), "line_no", "left_anti")
    m = F.regexp_extract("line", BODY_LINE, 1)
    spam = F.regexp_extract("line", BODY_LINE, 2).try_cast("bigint")
    ham = F.regexp_extract("line", BODY_LINE, 3).try_cast("bigint")
    valid = F.col("line").rlike(BODY_LINE) & spam.isNotNull() & ham.isNotNull()
    return body.select(
        "line_no", "line", valid.alias("valid"),
        F.when(valid, m).alias("token"), F.when(valid, spam).alias("spam_count"), F.when(valid, ham).alias("ham_count"),
    )


def load_count_model_terms(lines: DataFrame) -> DataFrame:
    """One row per word over valid body lines; the line with the greatest line_no wins."""
    valid = _body(lines).where("valid")
    last = valid.groupBy("token").agg(F.max_by(F.struct("spam_count", "ham_count"), "line_no").alias("_c"))
    return last.select("token", F.col("_c.spam_count").alias("spam_count"), F.col("_c.ham_count").alias("ham_count"))


def load_count_model_lines(lines: DataFrame) -> CountModel:
    """A count model from the lines of its text layout."""
    return CountModel(load_count_model_terms(lines), load_count_model_stats(lines))


def load_count_model_text(spark: SparkSession, path: str) -> CountModel:
    """A count model from a text file."""
    return load_count_model_lines(read_numbered_lines(spark, path))


def validate_count_model_text(lines: DataFrame) -> DataFrame:
    """Problem lines: 'bad_header', 'malformed' or 'conflict' (counts differ from the winning line)."""
    header = _header_rows(lines)
    bad_header = None
    for pos, (_, parse) in enumerate(_PARSERS, start=1):
        cond = (F.col("_pos") == pos) & parse(F.col("line")).isNull()
        bad_header = cond if bad_header is None else bad_header | cond
    header_problems = header.where(bad_header).select("line_no", "line", F.lit("bad_header").alias("reason"))
    body = _body(lines)
    malformed = body.where(~F.col("valid")).select("line_no", "line", F.lit("malformed").alias("reason"))
    winners = load_count_model_terms(lines).select(
        "token", F.col("spam_count").alias("_ws"), F.col("ham_count").alias("_wh")
    )
    conflicts = (
        body.where("valid").join(winners, "token")
        .where((F.col("spam_count") != F.col("_ws")) | (F.col("ham_count") != F.col("_wh")))
        .select("line_no", "line", F.lit("conflict").alias("reason"))
    )
    return header_problems.unionByName(malformed).unionByName(conflicts)


def float32_text(value: float | None) -> str:
    """Shortest plain decimal text that reads back to the same single-precision value."""
    if value is None:
        return ""
    text = np.format_float_positional(np.float32(value), unique=True, trim="0")
    return text


def model_text_lines(model: CountModel, header: CountHeader | None = None) -> DataFrame:
    """The text layout as (order, line) rows: five header lines, then words in code-point order.

    The empty token has no line: it never matches a classification word.
    """
    h = header or model.header_values()
    spark = model.terms.sparkSession
    header_text = [
        float32_text(h.p_ham), float32_text(h.p_spam),
        "" if h.spam_types is None else str(h.spam_types),
        "" if h.ham_types is None else str(h.ham_types),
        "" if h.vocab_size is None else str(h.vocab_size),
    ]
    schema = St.StructType([
        St.StructField("_section", St.IntegerType()), St.StructField("_pos", St.IntegerType()),
        St.StructField("_token", St.StringType()), St.StructField("line", St.StringType()),
    ])
    head = spark.createDataFrame([(0, i, None, t) for i, t in enumerate(header_text)], schema)
    body = model.terms.where(F.col("token") != "").select(
        F.lit(1).alias("_section"), F.lit(0).alias("_pos"), F.col("token").alias("_token"),
        F.concat_ws(";", "token", F.col("spam_count").cast("string"), F.col("ham_count").cast("string")).alias("line"),
    )
    return head.unionByName(body)


def save_count_model_text(model: CountModel, path: str, header: CountHeader | None = None) -> None:
    """Write the model as the one text file ``path``, replacing an earlier one.

    The layout is a single ordered file. Ranges of words are sorted and written side by
    side, then joined in order, so no task handles the whole vocabulary.
    """
    write_single_file(model_text_lines(model, header).orderBy("_section", "_pos", "_token").select("line"), path)


def save_count_model_tables(model: CountModel, path: str) -> None:
    """Store term counts and header as Parquet tables, replacing an earlier model.

    The header of a freshly trained model is derived from the stored terms, which spares
    counting the words again.
    """
    model.terms.select(*TERM_COLUMNS).write.mode("overwrite").parquet(f"{path}/terms")
    header = model.header
    if model.vocabulary is not None:
        header = class_priors(vocabulary_sizes(model.terms.sparkSession.read.parquet(f"{path}/terms"), model.vocabulary))
    header.select(*HEADER_COLUMNS).write.mode("overwrite").parquet(f"{path}/header")


def load_count_model_tables(spark: SparkSession, path: str) -> CountModel:
    return CountModel(spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/header"))


def save_count_model(model: CountModel, path: str, format: str = "parquet", header: CountHeader | None = None) -> None:
    """Store a count model, replacing an earlier one: ``parquet`` tables or the ``text`` layout."""
    if format == "parquet":
        save_count_model_tables(model, path)
    elif format == "text":
        save_count_model_text(model, path, header)
    else:
        raise ValueError("format must be 'parquet' or 'text'")


def load_count_model(spark: SparkSession, path: str, format: str = "parquet") -> CountModel:
    """Restore a count model stored by ``save_count_model``; in text form the last line for a word wins."""
    if format == "parquet":
        return load_count_model_tables(spark, path)
    if format == "text":
        return load_count_model_text(spark, path)
    raise ValueError("format must be 'parquet' or 'text'")
