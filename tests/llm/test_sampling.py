"""Bounded parts of tables."""

from pyspark.sql import functions as F

from mailsift.llm.sampling import most_frequent, part_of


def test_part_is_about_as_large_as_asked(spark):
    rows = spark.range(20_000)
    assert 1700 < part_of(rows, "id", 2000).count() < 2300
    assert part_of(rows, "id", 20_000).count() == 20_000


def test_most_frequent_words_are_bounded_and_complete(spark):
    words = spark.range(1, 2001).select(F.col("id").alias("word"), (F.lit(10_000) / F.col("id")).cast("bigint").alias("n"))
    found = sorted(r.word for r in most_frequent(words, "n", 100).collect())
    assert 80 < len(found) <= 100 and found == [*range(1, len(found) + 1)]
    assert most_frequent(words, "n", 0).count() == 0 and most_frequent(words.limit(0), "n", 5).count() == 0
    assert most_frequent(words, "n", 5000).count() == 2000
