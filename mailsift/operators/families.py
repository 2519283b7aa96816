"""Families of subjects that differ by a few words.

Two subjects are alike when the words they share are at least a given part of the words that
either holds. A family is what chains of alike subjects join.

In a campaign that varies its wording, nearly all pairs are alike, so listing pairs would
grow with the square of its size. Families are therefore found in two steps:

1. *Stars.* Subjects that are equal but for their rarest words are alike if these words are
   few enough, whatever the words are. All of them are linked to one of them.
2. *Pairs.* For subjects still apart, words are ordered by rarity. Two alike subjects of given
   sizes must share at least so many words, and hence two of the first words of each. Only
   subjects of different families that share such a pair of words are compared, and among
   those with a pair in common, the largest family isn't compared with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import new_run_folder
from mailsift.functions import text as T


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back, which ends their lineage."""
    target = new_run_folder(rows.sparkSession, "subject_families")
    rows.write.parquet(target)
    return rows.sparkSession.read.parquet(target)


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (the smallest node it can reach) of all linked nodes but the smallest ones.

    ``links`` has the columns ``a`` and ``b``. Every round hangs the neighbours of each node on
    the smallest of them, first the larger neighbours, then the smaller ones, until nothing
    changes. Each group is then a star.
    """

    def hang(pairs: DataFrame, own: bool) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.min("b").alias("to"))
        moved = pairs.join(smallest, "a").select("a", "b", F.least("a", "to").alias("to"))
        ends = moved.select("b", "to").union(moved.select("a", "to")) if own else moved.where("b > a").select("b", "to")
        return ends.where("b <> to").distinct().toDF("a", "b")

    tree = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        larger = hang(tree.union(tree.select("b", "a")), own=False)
        after = _stored(hang(larger, own=True))
        if after.count() == tree.count() and after.exceptAll(tree).isEmpty():
            return tree.toDF("node", "group")
        tree = after


def _rarest_first(sets: DataFrame) -> DataFrame:
    """Add the words of each set in the order of how many sets hold them."""
    words = sets.select("node", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    ordered = words.join(counts, "word").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ordered"))
    return ordered.select("node", F.col("ordered.word").alias("words"), F.size("ordered").alias("size"))


def _star_links(sets: DataFrame, percent: int) -> DataFrame:
    """Link the sets that are equal without their ``left_out`` rarest words to the smallest of them."""
    most = F.floor(F.col("size") * (100 - percent) / 100).cast("int")
    cut = sets.select("node", "size", "words", F.explode(F.sequence(F.lit(0), most)).alias("left_out"))
    shared = F.slice("words", F.col("left_out") + 1, F.col("size"))
    cut = cut.select("node", "left_out", (F.col("size") - F.col("left_out")).alias("shared"), F.md5(F.concat_ws(" ", shared)).alias("rest"))
    centres = cut.groupBy("rest").agg(F.min(F.struct("left_out", "node")).alias("centre"))
    alike = F.col("shared") * 100 >= (F.col("shared") + F.col("left_out") + F.col("centre.left_out")) * percent
    return cut.join(centres, "rest").where(alike).select(F.col("node").alias("a"), F.col("centre.node").alias("b"))


def _alike_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups (``a``, ``b``) that hold alike sets; ``sets`` has node, words, size and group."""
    size, other = F.col("size"), F.col("other")
    sizes = F.sequence(F.ceil(size * percent / 100).cast("int"), F.floor(size * 100 / percent).cast("int"))
    rows = sets.select("node", "group", "words", "size", F.explode(sizes).alias("other"))
    # So many words at least are in both of two alike sets of these sizes.
    common = F.ceil((size + other) * percent / (100 + percent)).cast("int")
    rows = rows.withColumn("common", common).where("common <= least(size, other) and (size <> other or common < size)")
    first = F.slice("words", F.lit(1), size - F.col("common") + 2)
    rows = rows.select("node", "group", "size", "other", first.alias("first"))
    rows = rows.select("*", F.posexplode("first").alias("at", "word"))
    rows = rows.select("node", "group", "size", "other", "word", F.explode(F.slice("first", F.col("at") + 2, F.size("first"))).alias("second"))
    keyed = _stored(rows.select("node", "group", "size", "other", F.xxhash64(F.least("size", "other"), F.greatest("size", "other"), "word", "second").alias("key")))
    groups = keyed.groupBy("key", "group").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("n_groups"))
    mixed = keyed.join(groups.where("n_groups > 1"), "key")
    left, right = mixed.alias("l"), mixed.where("group <> largest").alias("r")
    met = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.other") == F.col("r.size")) & (F.col("l.group") != F.col("r.group")))
    pairs = met.select(F.least("l.node", "r.node").alias("x"), F.greatest("l.node", "r.node").alias("y")).distinct()
    for end in ("x", "y"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("words").alias(f"{end}_words"), F.col("group").alias(f"{end}_group")), end)
    both = F.size(F.array_intersect("x_words", "y_words"))
    either = F.size("x_words") + F.size("y_words") - both
    return pairs.where(both * 100 >= either * percent).select(F.col("x_group").alias("a"), F.col("y_group").alias("b")).distinct()


def subject_families(subjects: DataFrame, percent: int = 70) -> DataFrame:
    """``subject``, ``family`` (its smallest subject) and ``n_messages`` for families of two or more.

    ``subjects`` has one row per distinct ``subject`` with its ``n_messages``. Order and repeats
    of words don't matter; subjects without words belong to no family.
    """
    words = F.array_sort(F.array_distinct(T.classification_words("subject")))
    named = _stored(subjects.select("subject", "n_messages", words.alias("words")).where(F.size("words") > 0).withColumn("node", F.md5(F.concat_ws(" ", "words"))))
    sets = _stored(_rarest_first(named.select("node", "words").dropDuplicates(["node"])))
    stars = linked_groups(_star_links(sets, percent))
    grouped = _stored(sets.join(stars, "node", "left").withColumn("group", F.coalesce("group", "node")))
    joined = linked_groups(_alike_groups(grouped, percent)).toDF("group", "whole")
    whole = grouped.join(joined, "group", "left").select("node", F.coalesce("whole", "group").alias("whole"))
    members = named.join(whole, "node").select("subject", "n_messages", "whole")
    families = members.groupBy("whole").agg(F.min("subject").alias("family"), F.count("*").alias("n")).where("n > 1")
    return members.join(families, "whole").select("subject", "family", "n_messages")
