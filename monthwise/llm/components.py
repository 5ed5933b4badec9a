"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.session import materialise


def _smallest(pairs: DataFrame) -> DataFrame:
    """For every ``a``: the smallest of itself and its ``b``."""
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (``a, b``, longs): the smallest id that it can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The links shrink to one star per component within a few rounds, and no
    node's neighbours are ever gathered in one place.  Links may repeat or join
    a node to itself; rows with a null are left out.
    """
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    stars = materialise(links.where(a.isNotNull() & b.isNotNull())
                        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.unionAll(stars.select(b.alias("a"), a.alias("b")))
        larger = (both.join(_smallest(both), "a").where(b > a).select(b.alias("a"), least.alias("b"))
                  .unionAll(stars.where(a == b)).distinct())
        smaller = larger.join(_smallest(larger), "a")
        stars = materialise(smaller.select(b.alias("a"), least.alias("b"))
                            .unionAll(smaller.select("a", least.alias("b")))
                            .where(a >= b).distinct())
    return stars.groupBy(a.alias("id")).agg(F.min("b").alias("component"))
