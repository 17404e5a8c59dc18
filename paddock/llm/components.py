"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all linked nodes but those smallest ones.

    ``links`` has the columns ``a`` and ``b``. Rounds of two steps turn the
    links into stars: first each node hands its lowest neighbour to its higher
    ones, then to its lower ones. Only minima are gathered per node, so a node
    with very many links is no burden, and the number of rounds grows with the
    logarithm of the number of nodes.
    """

    def edges(df: DataFrame) -> DataFrame:
        low, high = F.least("a", "b"), F.greatest("a", "b")
        return df.where(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = freeze(edges(links))
    before, now = None, state(stars)
    while now != before:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("lowest"))
        up = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        up = edges(up)
        lowest = up.groupBy("a").agg(F.min("b").alias("lowest"))
        down = up.join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        stars = freeze(edges(down.union(lowest)))
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
