"""Connected components of a table of links, by large and small stars.

Each round ties the neighbours of every node to its smallest neighbour, so paths shrink to stars in
a few rounds.  A node's neighbours are only ever aggregated or joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Add to pairs (a, b) the smallest of a and all its b."""
    low = pairs.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
    return pairs.join(low, F.col("a") == F.col("of")).select("a", "b", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that links lead to, for every node in a table of links (a, b).

    Both columns are long.  A node linked only to itself, or to null, is not listed.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    now = stored(links.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b")).distinct()
        before = state
        both = now.union(now.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _to_smallest(large)
        now = stored(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .union(small.select("a", "low")).distinct())
