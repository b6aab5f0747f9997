"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stage


def _contract(links: DataFrame, upward: bool) -> DataFrame:
    """Point the neighbours of each node at the least of them.

    ``upward`` moves the greater neighbours, otherwise the lesser ones and the
    node itself. Only a minimum per node is aggregated, so a node with very many
    links costs one combined row per task.
    """
    both = links.union(links.select("b", "a")) if upward else links
    both = both.toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a")
    if upward:
        moved = moved.where("b > a").select("b", "least")
    else:
        moved = moved.select("b", "least").union(least.select("a", "least"))
    return moved.toDF("a", "b").where("a > b").distinct()


def components(links: DataFrame, name: str) -> DataFrame:
    """``(node, root)`` for every linked node but the roots themselves.

    ``links`` has two columns of node numbers. Alternating contractions turn
    each component into a star around its least node; the passes grow with the
    logarithm of the number of nodes. Each pass is written to shared storage.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b")
    links, before, k = stage(links.distinct(), f"{name}-0"), None, 0
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == before or not seen[0]:
            return links.toDF("node", "root")
        before, k = seen, k + 1
        links = stage(_contract(_contract(links, upward=True), upward=False), f"{name}-{k}")
