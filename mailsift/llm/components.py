"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` holds undirected links in its columns ``a`` and ``b`` (bigint).
    Repeated links, loops and both directions of a link are fine; a link with a null
    end is ignored. Returns ``node`` and ``component`` for every node that has a
    link to another node and isn't itself the smallest of its component.

    Method: alternating star contraction. Each round points the larger neighbours
    of every node to its smallest neighbour, then does so for the smaller ones. The
    graph ends as one star per component, after about log(n) rounds. Minimums are
    taken by partial aggregation and joined back, so the centre of a large star is
    an ordinary skewed join key.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        far = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(near.select("e.*").filter("u <> v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
