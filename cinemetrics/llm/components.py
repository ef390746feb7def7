"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.common import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest id among them and the node.

    ``larger_only``: link the larger neighbours (large-star), else the node and its smaller ones.
    """
    if larger_only:
        around = links.union(links.select("b", "a").toDF("a", "b"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        out = around.where("b > a").join(least, "a").select("b", "least")
    else:
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        out = links.join(least, "b").select(F.col("a").alias("b"), "least").union(least)
    return out.where("b > least").select(F.col("least").alias("a"), "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches.

    ``links`` has two long columns ``a`` and ``b``; self links and NULLs are ignored, direction and
    repeats do not matter.  Ids without a link do not appear.  Each step aggregates per node and
    joins back, so a node with very many links is split by the adaptive skew join.  The number of
    steps grows with the logarithm of the longest chain.
    """
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = stored(links.where("a != b").select(*ends).distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(roots)
