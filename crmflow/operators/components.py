"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.operators.spread import spread_join
from crmflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member reachable from each linked node: ``a`` and its ``b`` < ``a``.

    ``links`` has distinct pairs (a, b) with a > b.  Each step hangs all
    neighbours of a node onto the smallest of them, first the larger ones, then
    the smaller ones, until nothing changes; the number of steps grows with the
    logarithm of the longest chain.  Each step is written to shared storage, so
    lineage stays short and joins see true sizes.  A node that most others hang
    on is joined in parts.
    """
    def least_neighbour(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")), "components", "least")

    def with_least(pairs: DataFrame, least: DataFrame) -> DataFrame:
        return spread_join(pairs, least.select("u", "m"), ["u"], sizes=least.select("u", "n"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(links, "components", "links")
    before = state(links)
    while before[0]:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        larger = with_least(both, least_neighbour(both)).filter("v > u").select(F.col("v").alias("a"), F.least("u", "m").alias("b"))
        larger = materialize(larger.distinct(), "components", "larger")
        down = larger.select(F.col("a").alias("u"), F.col("b").alias("v"))
        least = least_neighbour(down)
        smaller = with_least(down, least).filter("v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        links = materialize(smaller.union(least.select("u", "m")).distinct(), "components", "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links
