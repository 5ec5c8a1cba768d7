"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.reuse import materialize


def _distinct_links(links: DataFrame) -> DataFrame:
    """Links from the greater to the smaller node, each once."""
    return materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for every node of a link ``a``-``b``.

    Alternates two steps until nothing changes: every node links its greater
    neighbours to its least one, then its smaller neighbours.  The number of
    rounds grows with the logarithm of the longest path.  No task holds the
    neighbours of a node: the least one is an aggregate, and the join that
    hands it out can be split.
    """
    links = _distinct_links(links)
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        greater = both.where("b > a").join(materialize(least), "a")
        links = _distinct_links(greater.select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = materialize(links.groupBy("a").agg(F.min("b").alias("least")))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _distinct_links(smaller.union(least))
    # Now every node has one link, to the least node of its component.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
