"""Combinations of words that mark spam."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import text as T


def spam_word_rules(subjects: DataFrame, min_texts: int = 3, min_per_mille: int = 1, min_percent: int = 90) -> DataFrame:
    """Sets of one to three words that ``min_per_mille`` of the spam texts hold and hardly any ham text.

    ``subjects`` has ``subject`` and ``label``; equal subjects of a label are one text, and
    repeats and order of words don't matter. A set counts if it is in at least ``min_texts``
    spam texts and ``min_percent`` per cent of all texts that hold it are spam. Returns
    ``rule`` (its words in order, joined by a space), ``n_words``, ``n_spam``, ``n_ham`` and
    ``precision``.

    A set can only be frequent if its parts are, so each step extends the frequent sets of the
    step before inside each text. General frequent-set miners have no limit on the size of a
    set: a few long copies of one text would give them every subset of its words.
    """
    texts = subjects.select("subject", "label").distinct()
    # A digest stands for the text wherever its words travel one by one.
    words = texts.select(F.md5("subject").alias("text"), "label", F.explode(F.array_distinct(T.classification_words("subject"))).alias("a")).persist()
    n_texts = texts.where("label = 1").count()
    needed = max(min_texts, -(-n_texts * min_per_mille // 1000))

    def frequent(rows: DataFrame, *columns: str) -> DataFrame:
        counts = rows.groupBy(*columns).agg(F.count_if(F.col("label") == 1).alias("n_spam"), F.count_if(F.col("label") == 0).alias("n_ham"))
        return counts.where(F.col("n_spam") >= needed).persist()

    def extended(rows: DataFrame, sets: DataFrame, columns: Sequence[str], new: str) -> DataFrame:
        """Each frequent set of a text with each later word that forms a frequent set with all but its last word."""
        *stem, last = columns
        kept = rows.join(sets.select(*columns), list(columns), "left_semi")
        ends = kept.groupBy("text", "label", *stem).agg(F.array_sort(F.collect_list(last)).alias("ends"))
        each = ends.select("text", "label", *stem, "ends", F.posexplode("ends").alias("at", last))
        return each.select("text", "label", *columns, F.explode(F.slice("ends", F.col("at") + 2, F.size("ends"))).alias(new))

    singles = frequent(words, "a")
    in_pairs = extended(words, singles, ["a"], "b")
    pairs = frequent(in_pairs, "a", "b")
    triples = frequent(extended(in_pairs, pairs, ["a", "b"], "c"), "a", "b", "c")
    found = None
    for size, (sets, columns) in enumerate([(singles, ["a"]), (pairs, ["a", "b"]), (triples, ["a", "b", "c"])], 1):
        rules = sets.select(F.concat_ws(" ", *columns).alias("rule"), F.lit(size).alias("n_words"), "n_spam", "n_ham")
        found = rules if found is None else found.unionByName(rules)
    n_all = F.col("n_spam") + F.col("n_ham")
    return found.where(F.col("n_spam") * 100 >= n_all * min_percent).withColumn("precision", F.col("n_spam") / n_all)
