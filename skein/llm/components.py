"""Connected components of a graph given as a table of links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.workspace import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it knows."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them. Links run from a down to b."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    lower = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lower.union(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node, root`` for every linked node that isn't its component's smallest node.

    ``links`` has two columns of comparable ids; links to oneself and links with a
    null end are ignored. Large-star and small-star steps alternate until the links
    no longer change, which takes a number of steps that grows with the logarithm
    of the longest chain. Every step stores its links in ``work``.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    mark, step = None, 0
    while True:
        links = work.store(f"links-{step}", links)
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if step > 1:
            work.drop(f"links-{step - 2}")
        if seen == mark or not seen[0]:
            return links.toDF("node", "root")
        mark, step = seen, step + 1
        links = _small_star(_large_star(links))
