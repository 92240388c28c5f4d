"""Connected components of a graph given by its links, each named after its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.sources.storage import materialize


def _star(links: DataFrame) -> DataFrame:
    """Every row (``a``, ``b``) as (``b``, least ``b`` of its ``a``), and each ``a`` with that least one."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of ``links`` (``a``, ``b``).

    Links are turned towards smaller ids again and again, first from each node's
    smaller neighbours, then from its larger ones, until each node points
    straight at the smallest it can reach.  Both steps keep components whole.
    """

    def tidy(rows: DataFrame) -> DataFrame:
        return rows.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(rows: DataFrame):
        return rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()

    links = materialize(tidy(links), "links")
    before, now = None, state(links)
    while before != now:
        down = tidy(_star(links))
        # Larger neighbours of a node go to the least of the node and all its neighbours.
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(tidy(up), "links")
        before, now = now, state(links)
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
