"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Returns (node, root) for every
    node that a link to another node touches. Direction, repeats, self-links and nulls don't matter.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then its smaller neighbours. Each step keeps the components and makes
    no more links than it gets, and the number of rounds grows with the logarithm of a component's size.
    """
    known = stored(_downward(links.select("a", "b")), "links")
    before = None
    while True:
        larger = _with_least(known.union(known.select(F.col("b"), F.col("a"))))
        known = _downward(larger.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        smaller = _with_least(known)
        known = stored(
            _downward(
                smaller.select("b", "least").union(smaller.select("a", "least")).toDF("a", "b"),
            ),
            "links",
        )
        state = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return known.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_least(links: DataFrame) -> DataFrame:
    """Add the smallest of a node and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))
