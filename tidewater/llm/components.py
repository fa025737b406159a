"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node around them.

    Large: every node hands its smallest neighbour (or itself) to its larger
    neighbours. Small: every node hands it to itself and its smaller neighbours.
    Each keeps the components as they are; by turns they flatten them to stars.
    """
    both = links.union(links.select("b", "a")).toDF("u", "v") if large else \
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    near = both.join(least, "u")
    new = near.where(F.col("v") > F.col("u")).select("v", "m") if large else \
        near.where(F.col("v") != F.col("m")).select("v", "m").union(least.select("u", "m"))
    return new.toDF("a", "b").where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link: the smallest node it is connected with.

    ``links`` has two columns of node ids. Direction, repeats and loops do not
    matter; nodes with no link to another node are not returned.
    """
    a, b = links.columns
    now = cut_lineage(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col(a) != F.col(b)).distinct(), "links")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.toDF("node", "component").union(now.select("b", "b").distinct())
        before, now = mark, cut_lineage(_star(_star(now, large=True), large=False), "links")
