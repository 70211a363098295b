"""Connected components of links between rows, by repeated star contraction.

Every round links each node's larger neighbours to its smallest neighbour, and
then its smaller ones as well.  The number of links never grows, and after a
few rounds every component is a star around its smallest node.  Minima are
combined before the shuffle, so a node with very many links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.session import durable


def _towards_smallest(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``), the smallest of ``a`` and its ``b`` as ``least``."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))


def _round(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
    large = both.join(_towards_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    down = large.filter("a > b")
    small = down.join(_towards_smallest(down), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return small.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that a link (``a``, ``b``) joins to another.

    Links may point either way and repeat; links with a null or from a node to
    itself join nothing.
    """
    state = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        state = durable(state)
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
        state = _round(state)
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
