"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Alternates two steps until every node points at its component's smallest
    one: nodes hand their larger neighbours, then their smaller ones, to the
    smallest neighbour they know. Neighbours meet in aggregates and joins, never
    in a list, so a node may have any number of them. Self links are allowed.
    """
    links = stored(_pointing_down(links.select("a", "b")))
    while True:
        # A node with smaller neighbours of its own passes its larger neighbours on to the smallest of them.
        least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        up = links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
        up = stored(up.distinct())
        # A node with several smaller neighbours links them to the smallest.
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = stored(_pointing_down(down.select("link.a", "link.b")))
        parents = links.select(F.col("b").alias("a")).distinct()
        if links.join(parents, "a", "left_semi").isEmpty() and links.groupBy("a").count().filter("count > 1").isEmpty():
            break
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _pointing_down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
